"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

A query that wraps an entire job writes that job's outputs to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide independent reference implementations in
DuckDB SQL for the tests to compare against.
"""
