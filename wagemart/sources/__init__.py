"""Readers for the raw inputs: Parquet tables, download folders and CSV exports."""
