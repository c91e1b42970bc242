"""Maintenance jobs for the landing store and its manifest. None of them deletes objects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from series_lake import schemas
from series_lake.execution import materialize
from series_lake.functions.keys import HISTORY_FILE, RECENT_FILE, ingest_date_of
from series_lake.operators import landing_health, snapshots
from series_lake.operators.manifest import (
    ENTRY_COLUMNS,
    current_entries,
    build_repair_rows,
)
from series_lake.plans.lake import Lake, get_store_address
from series_lake.plans.problems import report_problems
from series_lake.sources.archive import read_numbered_lines
from series_lake.sources.listing import list_objects
from series_lake.sources.objects import with_file_checksums
from series_lake.sources.tables import read_table, write_table

EXPIRED_KEYS_TABLE = "expired_keys"
SERIES_LINES_TABLE = "series_lines"


def build_inventory(
    spark: SparkSession, lake: Lake, checksums: bool = False
) -> DataFrame:
    """List landed objects for the maintenance jobs, excluding marker, checksum and temporary files.

    With ``checksums``, every object is read and its SHA-256 is used as ``etag``; otherwise ``etag`` is null.
    """
    is_auxiliary = F.col("path").rlike(r"(?:^|/)(?:_temporary/|[_.][^/]*$)")
    objects = list_objects(spark, lake.landing).filter(~is_auxiliary)
    if checksums:
        objects = with_file_checksums(objects, lake.landing).withColumnRenamed(
            "sha256", "etag"
        )
    return objects.to(StructType.fromDDL(schemas.LANDING_OBJECTS))


def archive_series_files(
    spark: SparkSession, lake: Lake, since: date | None = None
) -> DataFrame:
    """Load the landed data files into the table of numbered lines used by the history jobs.

    Overwrites the partitions on or after ``since`` (all dates by default). Returns the full table.
    """
    files = snapshots.select_snapshot_files(
        list_objects(spark, lake.landing), HISTORY_FILE, RECENT_FILE
    )
    if since:
        files = files.filter(F.col("ingest_date") >= F.lit(since))
    lines = read_numbered_lines(files, lake.landing)
    dated_lines = lines.withColumn("ingest_date", ingest_date_of(F.col("object_key")))
    path = lake.table(SERIES_LINES_TABLE)
    writer = dated_lines.write.partitionBy("ingest_date").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)
    return read_table(spark, path, schemas.FILE_LINES)


def find_latest_snapshots(objects: DataFrame, lake: Lake) -> DataFrame:
    """Return each feed's latest snapshot folder. Feeds with no dated keys are excluded and reported."""
    latest_snapshots = materialize(snapshots.get_latest_snapshots(objects))
    is_undated = F.col("ingest_date").isNull()
    problems = latest_snapshots.filter(is_undated).withColumn(
        "problem", F.lit("no_dated_folder")
    )
    report_problems(problems, lake, "snapshots")
    return latest_snapshots.filter(~is_undated)


def replay_manifest_log(
    write_log: DataFrame, lake: Lake, n_batches: int = 3
) -> DataFrame:
    """Upsert a write log into the manifest in ``seq`` order; return the manifest.

    Each batch is committed independently and is idempotent.
    """
    manifest = lake.manifest_table(write_log.sparkSession)
    min_seq, max_seq = write_log.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is not None:
        batch_span = (max_seq - min_seq) // n_batches + 1
        for start in range(min_seq, max_seq + 1, batch_span):
            batch = write_log.filter(
                F.col("seq").between(start, min(start + batch_span - 1, max_seq))
            )
            manifest.upsert(current_entries(batch))
    return manifest.read().select(*ENTRY_COLUMNS)


def repair_manifest(objects: DataFrame, lake: Lake) -> DataFrame:
    """Upsert landed objects missing from the manifest; return the manifest with those rows flagged ``added``."""
    manifest = lake.manifest_table(objects.sparkSession)
    missing = materialize(
        build_repair_rows(
            objects, manifest.read(), get_store_address(lake.env), lake.env
        )
    )
    manifest.upsert(missing)
    added = missing.select("source_path", F.lit(True).alias("added"))
    repaired = (
        manifest.read().join(added, "source_path", "left").fillna({"added": False})
    )
    return repaired.select(*ENTRY_COLUMNS, "added")


def plan_expiry(objects: DataFrame, lake: Lake, keep_recent: int = 7) -> DataFrame:
    """Return the retention plan for all snapshots, and write the expired keys to a table for external cleanup."""
    retention_plan = materialize(landing_health.plan_retention(objects, keep_recent))
    write_table(
        landing_health.expired_keys(objects, retention_plan),
        lake.table(EXPIRED_KEYS_TABLE),
    )
    return retention_plan
