"""Predefined queries over a directory of telemetry tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its tables to
a new directory under ``spark.checkpoint.dir`` and read their results from those tables.
"""
