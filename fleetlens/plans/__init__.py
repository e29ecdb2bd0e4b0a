"""Queries and end-to-end jobs.

Every query is a function ``(spark, data_dir) -> DataFrame``, where ``data_dir`` holds one
Parquet file per table. Jobs (``run_*``) also take an output folder and write their tables
there; the queries that wrap them use a fresh run folder under the session's work area.
"""
