"""Structured Streaming versions of the live figures and request handling."""
