"""Readers: Parquet tables, landed CSV files, result parts and queue messages."""
