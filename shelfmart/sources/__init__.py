"""Readers and writers: Parquet tables, the page archive, CSV files and scratch space."""
