"""Incrementally update an observation table from the small files that cover recent years."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake import schemas
from series_lake.execution import materialize
from series_lake.operators.observations import CELL_KEYS, COLUMNS
from series_lake.operators.series_files import filter_with_year_and_period
from series_lake.sources.journal import begin_rewrite, commit_rewrite
from series_lake.sources.tables import read_table


def merge_release(release: DataFrame, path: str) -> DataFrame:
    """Upsert parsed lines into the year-partitioned table at ``path``; return the full table.

    The latest line for each cell key replaces all existing rows with that key. ``origin`` marks each row
    as ``updated``, ``inserted`` or ``kept``. The merge reads and rewrites only the affected partitions.
    An interrupted merge is completed by the next run.
    """
    spark = release.sparkSession
    journal_entry = begin_rewrite(spark, path)

    latest_value = F.max_by("value", F.struct("ingest_date", "feed", "line_no"))
    changes = materialize(
        filter_with_year_and_period(release)
        .groupBy(*CELL_KEYS)
        .agg(latest_value.alias("value"))
    )
    changed_years = [year for (year,) in changes.select("year").distinct().collect()]
    in_changed_year = F.col("year").isin(changed_years)

    affected = read_table(spark, path, schemas.OBSERVATIONS).filter(in_changed_year)
    staged = commit_rewrite(_apply_changes(affected, changes), journal_entry, path)

    stored = read_table(spark, path, schemas.OBSERVATIONS)
    unaffected = stored.filter(F.col("year").isNull() | ~in_changed_year)
    return staged.unionByName(unaffected.withColumn("origin", F.lit("kept")))


def _apply_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    unchanged = target.join(changes, CELL_KEYS, "left_anti").withColumn(
        "origin", F.lit("kept")
    )
    existing_keys = target.select(
        *CELL_KEYS, F.lit("updated").alias("origin")
    ).distinct()
    upserts = changes.join(existing_keys, CELL_KEYS, "left").fillna(
        {"origin": "inserted"}
    )
    return unchanged.unionByName(upserts).select(*COLUMNS, "origin")
