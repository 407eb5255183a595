"""Readers and writers for CSV, Parquet and database tables, uploaded files and small reports."""
