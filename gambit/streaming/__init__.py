"""Incremental loads of raw games with Structured Streaming."""
