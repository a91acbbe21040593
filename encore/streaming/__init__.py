"""Structured Streaming: landed files and queue messages processed as they arrive."""
