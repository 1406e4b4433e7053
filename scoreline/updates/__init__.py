"""Incremental updates to stored tables from corrections and new loads."""
