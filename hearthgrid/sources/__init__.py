"""Readers and writers for input tables, Stata files, CSV tables and Parquet datasets."""
