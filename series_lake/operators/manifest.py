"""Build the manifest, which has one row per landed object, and reconcile it with the store."""

from time import time_ns

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from series_lake.functions.times import read_time, format_timestamp
from series_lake.operators.snapshots import parse_snapshot_keys

SUCCESS = "SUCCESS"
ENTRY_COLUMNS = ["source_path", "status", "notes", "env", "updated_at"]


def build_manifest_rows(
    objects: DataFrame, store_uri: str, producer: str, env: str, updated_at: Column
) -> DataFrame:
    """Build one manifest write per object in the store at ``store_uri``.

    ``seq`` is the time of this call in nanoseconds, so ties on ``updated_at`` are resolved in
    favour of the later write.
    """
    return objects.select(
        F.lit(time_ns()).cast("bigint").alias("seq"),
        F.concat(F.lit(store_uri), "object_key").alias("source_path"),
        F.lit(SUCCESS).alias("status"),
        F.lit(producer).alias("notes"),
        F.lit(env).alias("env"),
        updated_at.alias("updated_at"),
    )


def latest_write_agg() -> Column:
    """Return an aggregate that selects the latest write as a struct, breaking ties by highest ``seq``.

    Writes with an unparseable timestamp rank last.
    """
    parsed_time = read_time(F.col("updated_at")).alias("time")
    return F.max(F.struct(parsed_time, "seq", "status", "notes", "env", "updated_at"))


def current_entries(writes: DataFrame) -> DataFrame:
    """Return the latest write for each path, regardless of row order or duplicates."""
    latest_writes = writes.groupBy("source_path").agg(latest_write_agg().alias("write"))
    return latest_writes.select("source_path", "write.*").select("seq", *ENTRY_COLUMNS)


def filter_writes_by_store(writes: DataFrame, store_uri: str) -> DataFrame:
    """Return the ``object_key`` and parsed ``written_at`` of each write for the store at ``store_uri``."""
    return writes.filter(F.col("source_path").startswith(store_uri)).select(
        F.substr("source_path", F.lit(len(store_uri) + 1)).alias("object_key"),
        read_time(F.col("updated_at")).alias("written_at"),
    )


def reconcile_objects(
    objects: DataFrame, writes: DataFrame, store_uri: str
) -> DataFrame:
    """Return store/manifest mismatches, classified as ``unrecorded``, ``outdated`` or ``missing_object``."""
    entries = (
        filter_writes_by_store(writes, store_uri)
        .groupBy("object_key")
        .agg(F.max("written_at").alias("recorded_at"), F.count("*").alias("n_writes"))
    )
    recorded_at = F.col("recorded_at")
    last_modified = F.col("last_modified")
    problem = (
        F.when(F.col("n_writes").isNull(), "unrecorded")
        .when(last_modified.isNull(), "missing_object")
        .when(recorded_at.isNull() | (recorded_at < last_modified), "outdated")
    )
    return (
        objects.join(entries, "object_key", "full")
        .select("object_key", problem.alias("problem"), last_modified, recorded_at)
        .filter(F.col("problem").isNotNull())
    )


def build_repair_rows(
    objects: DataFrame, entries: DataFrame, store_uri: str, env: str
) -> DataFrame:
    """Build writes for snapshot objects missing from the manifest, using ``last_modified`` truncated to seconds."""
    landed_at = F.substring_index(format_timestamp(F.col("last_modified")), ".", 1)
    manifest_rows = build_manifest_rows(
        parse_snapshot_keys(objects), store_uri, "repair", env, landed_at
    )
    return manifest_rows.join(entries.select("source_path"), "source_path", "left_anti")
