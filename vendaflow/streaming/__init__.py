"""Continuous ingestion of the upload queue with Structured Streaming."""
