"""Structured Streaming jobs that update the datamart incrementally as rows arrive."""
