"""Structured Streaming jobs over the landed engagement batches."""
