"""Readers for CSV extracts, Parquet tables and streaming file sources."""
