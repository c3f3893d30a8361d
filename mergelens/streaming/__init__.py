"""Structured Streaming jobs over arriving PR activity, and the incremental
feature table."""
