"""Structured Streaming versions of ingest and counting."""
