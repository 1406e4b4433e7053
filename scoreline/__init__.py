"""Batch and streaming PySpark jobs for an archive of football tournaments."""

__version__ = "0.2.0"
