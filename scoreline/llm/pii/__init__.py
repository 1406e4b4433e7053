"""Finding and redacting personal data with SQL functions alone: no row passes through Python, and none is shuffled."""
