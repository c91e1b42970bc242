"""Readers and writers for HTTP sources, the landing store, Parquet tables and CSV reports."""
