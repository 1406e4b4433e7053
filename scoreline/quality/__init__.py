"""Data quality checks for incoming files, invalid or conflicting reports, and mismatched totals."""
