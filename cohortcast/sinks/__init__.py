"""Atomic writers for Parquet tables, logs and the operational database."""
