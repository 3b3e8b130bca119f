"""Readers for raw Parquet tables and for the landed CSV and JSON files."""
