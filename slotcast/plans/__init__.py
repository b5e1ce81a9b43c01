"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that persist tables or models write to a new directory under ``spark.checkpoint.dir``.
Each module has a matching ``*_sql`` module with DuckDB reference queries for the tests.
"""
