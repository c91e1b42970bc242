"""Completeness, freshness, storage usage and retention of the landing store, based on its inventory.

Window partitions and arrays here hold one entry per *day* for a feed or file, so their size is
bounded by the date range regardless of how many objects a feed has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from series_lake.execution import prepare_lookup, materialize
from series_lake.operators.snapshots import parse_snapshot_keys, compute_snapshot_sizes

_SNAPSHOT_KEYS = ["feed", "ingest_date"]


def find_incomplete_snapshots(objects: DataFrame) -> DataFrame:
    """Find snapshots missing a file that appears in more than half of their feed's snapshots."""
    snapshots = materialize(compute_snapshot_sizes(objects).drop("n_bytes"))
    feed_dates = snapshots.groupBy("feed").agg(
        F.collect_set("ingest_date").alias("feed_days")
    )
    expected_files = (
        parse_snapshot_keys(objects)
        .groupBy("feed", "name")
        .agg(F.collect_set("ingest_date").alias("days"))
        .join(prepare_lookup(feed_dates), "feed")
        .filter(F.size("days") * 2 > F.size("feed_days"))
    )
    missing_files = expected_files.select(
        "feed",
        "name",
        F.array_max("feed_days").alias("newest"),
        F.explode(F.array_except("feed_days", "days")).alias("ingest_date"),
    )
    missing_by_snapshot = missing_files.groupBy(*_SNAPSHOT_KEYS).agg(
        F.count("*").alias("n_missing"),
        F.array_join(F.sort_array(F.collect_list("name")), ",").alias("missing_names"),
        F.bool_and(F.col("ingest_date") == F.col("newest")).alias("is_newest"),
    )
    return snapshots.join(missing_by_snapshot, _SNAPSHOT_KEYS)


def compute_feed_freshness(feeds: DataFrame, objects: DataFrame) -> DataFrame:
    """Compute staleness and missed days for each configured feed, as of the store's latest snapshot."""
    snapshot_dates = materialize(
        parse_snapshot_keys(objects).select(*_SNAPSHOT_KEYS).distinct()
    )
    latest_day = snapshot_dates.agg(F.max(F.unix_date("ingest_date"))).first()[0]
    end_day_exclusive = F.lit(latest_day).cast("int") + 1
    ingest_day = F.unix_date("ingest_date")
    next_ingest_day = F.lead(ingest_day).over(
        Window.partitionBy("feed").orderBy("ingest_date")
    )
    feed_stats = (
        snapshot_dates.withColumn(
            "outage", F.coalesce(next_ingest_day, end_day_exclusive) - ingest_day - 1
        )
        .groupBy("feed")
        .agg(
            F.count("*").alias("n_snapshots"),
            F.min("ingest_date").alias("first_date"),
            F.max("ingest_date").alias("last_date"),
            F.max_by("outage", "ingest_date").alias("days_stale"),
            F.sum("outage").cast("int").alias("missed_days"),
            F.max("outage").alias("longest_outage"),
        )
    )
    return (
        feeds.select("feed").join(feed_stats, "feed", "left").fillna({"n_snapshots": 0})
    )


def compute_storage_usage(objects: DataFrame) -> DataFrame:
    """Compute how often each mirrored file changed and how many bytes duplicate the previous copy.

    A copy of the same size counts as neither changed nor duplicate if its ETag or the previous one is null.
    """
    file_window = Window.partitionBy("feed", "name").orderBy("ingest_date")
    size, etag = F.col("size_bytes"), F.col("etag")
    matches_previous = (size == F.lag(size).over(file_window)) & (
        etag == F.lag(etag).over(file_window)
    )
    is_duplicate = F.col("repeated")
    return (
        parse_snapshot_keys(objects)
        .withColumn("repeated", matches_previous)
        .groupBy("feed", "name")
        .agg(
            F.count("*").alias("n_copies"),
            F.sum(size).alias("total_bytes"),
            F.count_if(~is_duplicate).alias("n_changed"),
            F.max(F.when(~is_duplicate, F.col("ingest_date"))).alias("last_changed"),
            F.sum(F.when(is_duplicate, size).otherwise(0)).alias("repeated_bytes"),
        )
    )


def plan_retention(objects: DataFrame, keep_recent: int = 7) -> DataFrame:
    """Build a plan that keeps each feed's latest snapshots and the last of each week, and expires the rest."""
    recency_window = Window.partitionBy("feed").orderBy(F.desc("ingest_date"))
    week_start = F.trunc("ingest_date", "week")
    action = (
        F.when(F.row_number().over(recency_window) <= keep_recent, "keep_recent")
        .when(F.lag(week_start).over(recency_window) == week_start, "expire")
        .otherwise("keep_weekly")
    )
    return compute_snapshot_sizes(objects).withColumn("action", action)


def expired_keys(objects: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the object keys of the snapshots that the retention plan marks as expired."""
    expired_snapshots = prepare_lookup(
        plan.filter(F.col("action") == "expire").select(*_SNAPSHOT_KEYS)
    )
    return (
        parse_snapshot_keys(objects)
        .join(expired_snapshots, _SNAPSHOT_KEYS, "left_semi")
        .select("object_key")
    )
