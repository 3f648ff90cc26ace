"""Predefined queries, each a function of ``(spark, data_dir)``.

``data_dir`` contains one ``<name>.parquet`` table per input. A query that runs a job gives it a new
directory in the shared scratch space and returns the output written there. The ``*_sql`` modules
implement the same queries in DuckDB SQL, as an independent reference for the tests.
"""
