"""Readers and writers for Parquet tables, source CSV files, published tables and scratch storage."""
