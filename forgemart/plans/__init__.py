"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Queries that write data use their own
temporary warehouse and never modify their input. Where a result can be expressed in plain SQL,
the query has a matching ``*_SQL`` reference query in DuckDB's dialect, and the tests compare
the two.
"""
