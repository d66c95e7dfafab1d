"""Readers for input tables, and writers for Parquet tables and CSV exports."""
