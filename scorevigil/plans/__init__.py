"""Reports over the lending tables.

Each takes a session and a source (a directory of Parquet tables, or ``Tables``) and returns a DataFrame.
``sql/`` contains equivalent DuckDB queries, which the tests use as reference implementations.
"""
