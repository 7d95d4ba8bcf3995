"""Batch jobs. Each takes a SparkSession and the input locations and returns a DataFrame.

Each ``x_sql`` module holds DuckDB reference queries for the jobs in ``x``. The tests compare job
output against these queries.
"""
