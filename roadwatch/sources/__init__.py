"""Readers and writers: Parquet tables, nested JSON, TSV exports and feed bodies."""
