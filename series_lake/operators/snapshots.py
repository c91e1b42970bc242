"""Group landing keys into snapshots and select the latest snapshot per feed.

A key is *dated* if its partition marker is followed by a date, possibly in short form. It is *regular*
if that date is complete and followed by a file name. A *snapshot* is the set of regular keys for one
feed and date. Every function takes any DataFrame with an ``object_key`` column.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from series_lake.execution import with_columns_no_pushdown
from series_lake.functions import keys


def parse_ingest_dates(objects: DataFrame) -> DataFrame:
    """Add ``feed``, ``ingest_date``, the snapshot ``prefix``, and whether the key is under it (``in_place``)."""
    key = F.col("object_key")
    parsed = with_columns_no_pushdown(
        objects, feed=keys.extract_feed(key), ingest_date=keys.ingest_date_of(key)
    )
    return parsed.withColumn(
        "prefix", keys.build_snapshot_prefix("feed", "ingest_date")
    ).withColumn("in_place", key.startswith(F.col("prefix")).eqNullSafe(True))


def parse_snapshot_keys(objects: DataFrame) -> DataFrame:
    """Keep the rows with a regular key, and add ``feed``, ``ingest_date`` and ``name``."""
    key = F.col("object_key")
    parsed = with_columns_no_pushdown(
        objects,
        feed=keys.extract_feed(key),
        ingest_date=keys.ingest_date_of(key),
        name=keys.extract_file_name(key),
    )
    return parsed.filter(F.col("ingest_date").isNotNull() & F.col("name").isNotNull())


def compute_snapshot_sizes(objects: DataFrame) -> DataFrame:
    """Aggregate an inventory to one row per snapshot, with ``n_objects`` and ``n_bytes``."""
    return (
        parse_snapshot_keys(objects)
        .groupBy("feed", "ingest_date")
        .agg(F.count("*").alias("n_objects"), F.sum("size_bytes").alias("n_bytes"))
    )


def get_latest_snapshots(objects: DataFrame) -> DataFrame:
    """Return each feed's latest prefix, object count and size. Feeds with no dated key have a null date."""
    prefix_stats = (
        parse_ingest_dates(objects)
        .filter(F.col("feed").isNotNull())
        .groupBy("feed", "ingest_date", "prefix")
        .agg(
            F.count_if("in_place").alias("n_objects"),
            F.sum(F.when(F.col("in_place"), F.col("size_bytes")).otherwise(0)).alias(
                "n_bytes"
            ),
        )
    )
    latest = F.max(F.struct("ingest_date", "prefix", "n_objects", "n_bytes"))
    return (
        prefix_stats.groupBy("feed")
        .agg(latest.alias("newest"))
        .select("feed", "newest.*")
    )


def select_latest_files(
    objects: DataFrame,
    file_name: str,
    other_kind: str | None = None,
    expected_feeds: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``object_key`` of ``file_name`` in each feed's latest snapshot, or else a ``problem``.

    Never falls back to an older snapshot, which would report stale data as current. Feeds that have
    a file named ``other_kind`` and have never had ``file_name`` are a different feed type and are
    excluded. Each of the ``expected_feeds`` gets a row even if it has no objects. The columns in
    ``keep`` are passed through from the selected file, and are null if there is none.
    """
    objects = objects.select("object_key", *keep)
    for feed in expected_feeds:
        placeholder = objects.sparkSession.range(0, 1, 1, 1).select(
            F.lit(feed + keys.PARTITION_MARKER).alias("object_key")
        )
        objects = objects.unionByName(placeholder, allowMissingColumns=True)
    key = F.col("object_key")
    is_target_file = key == F.concat("prefix", F.lit(file_name))
    is_other_kind = key.endswith(f"/{other_kind}") if other_kind else F.lit(False)
    feeds = (
        parse_ingest_dates(objects)
        .filter(F.col("feed").isNotNull())
        .groupBy("feed")
        .agg(
            F.max("ingest_date").alias("ingest_date"),
            F.max(F.when(is_target_file, F.col("ingest_date"))).alias("last_held"),
            F.bool_or(is_other_kind).alias("holds_other"),
            *(
                F.max_by(column, F.when(is_target_file, F.col("ingest_date"))).alias(
                    column
                )
                for column in keep
            ),
        )
    )
    problem = F.when(F.col("ingest_date").isNull(), "no_dated_folder").when(
        ~F.col("last_held").eqNullSafe(F.col("ingest_date")), "missing_file"
    )
    return feeds.filter(F.col("last_held").isNotNull() | ~F.col("holds_other")).select(
        "feed",
        "ingest_date",
        F.when(
            problem.isNull(),
            keys.build_landing_key("feed", "ingest_date", F.lit(file_name)),
        ).alias("object_key"),
        problem.alias("problem"),
        *(F.when(problem.isNull(), F.col(column)).alias(column) for column in keep),
    )


def select_snapshot_files(objects: DataFrame, *file_names: str) -> DataFrame:
    """Return the rows for the named files in every snapshot, with ``feed``, ``ingest_date`` and ``name``."""
    return parse_snapshot_keys(filter_by_key_suffix(objects, *file_names)).filter(
        F.col("name").isin(*file_names)
    )


def build_snapshot_calendar(objects: DataFrame, file_name: str) -> DataFrame:
    """Return one row per snapshot that contains ``file_name``. The input must have one row per key.

    Among a feed's snapshots with that file, ``next_date`` is the date of the next one, ``age`` is
    the number of later ones, and ``n_snapshots`` is the total count.
    """
    latest_first_window = Window.partitionBy("feed").orderBy(F.desc("ingest_date"))
    return select_snapshot_files(objects, file_name).select(
        "object_key",
        "feed",
        "ingest_date",
        F.lag("ingest_date").over(latest_first_window).alias("next_date"),
        (F.row_number().over(latest_first_window) - 1).alias("age"),
        F.count("*").over(Window.partitionBy("feed")).alias("n_snapshots"),
    )


def filter_by_key_suffix(objects: DataFrame, *file_names: str) -> DataFrame:
    """Pre-filter by file name with a cheap predicate that is pushed down to the Parquet scan."""
    return objects.filter(
        reduce(or_, (F.col("object_key").endswith(f"/{name}") for name in file_names))
    )
