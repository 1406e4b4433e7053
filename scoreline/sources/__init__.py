"""Reading and writing: schemas, CSV, Parquet layers, updatable tables and shared scratch space."""
