"""Readers and writers for Parquet and CSV files, catalog and database tables, JSON and HTML."""
