"""Checkpoint the stages of a long-running job so that it can resume after an interruption."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from series_lake.execution import scratch_scope
from series_lake.sources.folders import Folder


def load_or_compute_stage(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the stage output under ``path``, computing it first unless a previous run completed it.

    Each attempt writes to a new ``attempt=<n>`` directory and marks it complete on success, so
    nothing is overwritten and partial writes are never read. Scratch tables created by ``compute``
    are removed as soon as the result is written.
    """
    stage_dir = Folder(spark, path)
    last_attempt = max(map(int, stage_dir.partition_values("attempt")), default=0)
    attempt_dir = stage_dir / f"attempt={last_attempt}"
    if not attempt_dir.is_complete():
        attempt_dir = stage_dir / f"attempt={last_attempt + 1}"
        with scratch_scope(spark):
            compute().write.parquet(attempt_dir.path)
        attempt_dir.mark_complete()
    return spark.read.parquet(attempt_dir.path)
