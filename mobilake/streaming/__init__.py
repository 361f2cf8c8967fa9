"""Structured Streaming ingestion of landed files, with saved progress."""
