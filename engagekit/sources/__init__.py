"""Readers and writers: declared raw schemas, export loading and output sinks."""
