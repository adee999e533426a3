"""Readers for Parquet folders, incoming CSV files and the operational database."""
