"""Batch jobs. Each takes ``(spark, data_dir)``, composes operators and returns a DataFrame.

A job's companion ``*_sql`` module holds equivalent DuckDB reference queries for the tests.
"""
