"""Sinks: page files, Parquet tables and web archives."""
