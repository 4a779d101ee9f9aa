"""Structured Streaming and incremental ingestion of crawler files."""
