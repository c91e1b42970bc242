"""Mirror web directories incrementally, storing only new and changed files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_lake.execution import materialize, broadcast_if_small, staging_folder
from series_lake.plans.ingest import land
from series_lake.plans.lake import Lake
from series_lake.plans.mirror import MirrorOptions, fetch_directories
from series_lake.sources.bodies import body_sha256
from series_lake.sources.folders import Folder
from series_lake.sources.tables import empty_table, read_table, write_table
from series_lake.sources.web import Web

PRODUCER = "directory_sync"
_CHANGE_TYPES_TO_STORE = ["added", "changed"]
_FILE_LIST_SCHEMA = "feed string, name string, sha256 string, stored_key string"


def sync_directories(
    feeds: DataFrame,
    run_date: date,
    lake: Lake,
    web: Web,
    options: MirrorOptions = MirrorOptions(),
) -> DataFrame:
    """Diff each fully fetched directory against its previous file list, and land new and changed files.

    Returns each file's ``change`` type and the ``stored_key`` of its current version. A feed that fails
    to fetch keeps its previous list. The new list is committed last, so a rerun diffs against the
    same baseline and reuses the files it has already stored.

    The dated folders of a synced lake contain only changes; use :func:`read_file_list` to locate files.
    """
    spark = feeds.sparkSession
    with staging_folder(spark, "downloads") as staging_path:
        runs, files = fetch_directories(feeds, run_date, web, options, staging_path)
        diff = materialize(
            _diff_file_lists(read_file_list(spark, lake, before=run_date), files, runs)
        )
        keys_to_store = diff.filter(
            F.col("change").isin(_CHANGE_TYPES_TO_STORE)
        ).select("object_key")
        files_to_store = files.join(
            broadcast_if_small(keys_to_store), "object_key", "left_semi"
        )
        land(files_to_store, lake, PRODUCER, keep_identical=True)

    folder = _get_file_lists_folder(spark, lake) / f"run_date={run_date}"
    current_files = diff.filter(F.col("stored_key").isNotNull())
    write_table(
        current_files.select("feed", "name", "sha256", "stored_key"), folder.path
    )
    folder.mark_complete()
    return diff.filter("ok").select("feed", "run_date", "name", "change", "stored_key")


def read_file_list(
    spark: SparkSession, lake: Lake, before: date = date.max
) -> DataFrame:
    """Read ``feed, name, sha256, stored_key`` from the latest completed sync dated earlier than ``before``."""
    file_lists_folder = _get_file_lists_folder(spark, lake)
    for run_date in reversed(file_lists_folder.partition_values("run_date")):
        folder = file_lists_folder / f"run_date={run_date}"
        if run_date < before.isoformat() and folder.is_complete():
            return read_table(spark, folder.path, _FILE_LIST_SCHEMA)
    return empty_table(spark, _FILE_LIST_SCHEMA)


def _diff_file_lists(
    previous_files: DataFrame, files: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the updated file list with each file's ``change`` type, null for feeds that were not fetched."""
    old_checksum = F.col("sha256")
    new_checksum = F.col("new_sha256")
    change_type = (
        F.when(old_checksum.isNull(), "added")
        .when(new_checksum.isNull(), "removed")
        .when(old_checksum == new_checksum, "unchanged")
        .otherwise("changed")
    )
    stored_key = (
        F.when(F.col("change").isin(_CHANGE_TYPES_TO_STORE), F.col("object_key"))
        .when(F.col("change") == "removed", None)
        .otherwise(F.col("stored_key"))
    )
    fetched_files = files.select(
        "feed", "name", body_sha256().alias("new_sha256"), "object_key"
    )
    return (
        previous_files.join(fetched_files, ["feed", "name"], "full")
        .join(runs.select("feed", "run_date", "ok"), "feed", "left")
        .withColumn("change", F.when(F.col("ok"), change_type))
        .withColumns(
            {"sha256": F.coalesce(new_checksum, old_checksum), "stored_key": stored_key}
        )
    )


def _get_file_lists_folder(spark: SparkSession, lake: Lake) -> Folder:
    return Folder(spark, lake.table("file_lists"))
