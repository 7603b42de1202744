"""Training-data operators over a corpus of documents, vectors and web pages."""
