"""Incremental ingestion of delivered observation lines with Structured Streaming."""
