"""Structured Streaming jobs that process available data, stop, and resume on their next run."""
