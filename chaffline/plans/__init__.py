"""Batch jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

A job whose result can be expressed exactly in SQL is followed by a DuckDB reference query, in a
constant ending in ``_SQL``. The jobs never run these queries; the tests use them to verify results.
"""
