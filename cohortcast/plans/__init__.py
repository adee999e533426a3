"""Fitting, scoring and data quality checks as named queries over a directory of tables.

In addition to the end-to-end pipelines, each step is exposed as its own query so that an
unexpected value can be traced back to its source rows. All queries are read-only.
"""
