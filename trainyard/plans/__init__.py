"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, tables_dir)`` and returns a DataFrame. Queries that can be expressed in
plain SQL have an equivalent DuckDB statement next to them, and the tests compare the results.
"""
