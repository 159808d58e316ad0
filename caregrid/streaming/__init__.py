"""Continuous ingestion of measure files and running statistics over the
facts they produce (Structured Streaming)."""
