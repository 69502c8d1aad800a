"""Readers and writers for the paginated portal API, raw API pages, CSV files and Parquet tables."""
