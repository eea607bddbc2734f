"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet extract per feed and the line archive ``feed_lines``. Each query
builds what it needs from those inputs and writes only to its own scratch warehouse, so
queries can run in any order and never touch a production warehouse.

The ``sql`` folder holds reference DuckDB SQL for most queries, which the tests compare against.
"""
