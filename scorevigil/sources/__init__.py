"""Readers for the lending tables: files, catalogs, relational databases, SQL queries and file streams."""
