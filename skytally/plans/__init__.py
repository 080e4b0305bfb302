"""Named queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

For a module ``x``, ``x_sql`` contains the equivalent DuckDB queries that tests use as a reference.
"""
