"""Structured Streaming jobs that incrementally update labels and features as records arrive."""
