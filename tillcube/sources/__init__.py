"""Table scans with fixed schemas, ingestion checks and file sinks."""
