"""Predefined queries over a data directory containing the standard tables.

Each query takes a SparkSession and the data directory and returns a DataFrame. Intermediate
output is written to a new path in the shared checkpoint directory; use `furrowcast.jobs` to
choose the location. The `*_sql` modules provide equivalent DuckDB SQL as a reference for tests.
"""
