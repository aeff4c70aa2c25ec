"""Structured Streaming jobs over landed files and the batch-keyed tables they keep current."""
