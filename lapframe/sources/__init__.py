"""Readers and writers: Parquet feeds, CSV tables, season files and tables that are updated in place."""
