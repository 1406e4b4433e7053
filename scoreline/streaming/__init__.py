"""Structured Streaming jobs that update tables as reports arrive."""
