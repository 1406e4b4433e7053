"""The main ETL pipeline: extract source files, transform them into tables, and publish the dashboard."""
