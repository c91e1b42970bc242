"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains the Parquet tables in :data:`series_lake.schemas.DATASETS` and is treated as read-only.
Queries that run a job use a new scratch lake in the cluster's shared directory.
"""
