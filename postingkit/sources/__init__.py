"""Readers: Parquet tables by name, and CSV text (files or a column of file contents)."""
