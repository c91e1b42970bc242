"""Queries on the landing store inventory and its manifest."""

from pyspark.sql import DataFrame, SparkSession

from series_lake.operators import landing_health, manifest, snapshots
from series_lake.plans import housekeeping
from series_lake.plans.lake import Lake, get_store_address
from series_lake.sources.datasets import read_dataset


def parse_ingest_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed and ingest date from each object key and check that it is in the expected folder."""
    return snapshots.parse_ingest_dates(
        _read_landing_objects(spark, data_dir).select("object_key")
    )


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each feed."""
    return housekeeping.find_latest_snapshots(
        _read_landing_objects(spark, data_dir), Lake.scratch(spark)
    )


def incomplete_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that are missing some of their feed's usual files after an aborted run."""
    return landing_health.find_incomplete_snapshots(
        _read_landing_objects(spark, data_dir)
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the staleness and number of missed daily runs for each configured feed."""
    feeds = read_dataset(spark, data_dir, "feeds")
    return landing_health.compute_feed_freshness(
        feeds, _read_landing_objects(spark, data_dir)
    )


def landing_storage_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each mirrored file changes and how many bytes duplicate the previous copy."""
    return landing_health.compute_storage_usage(_read_landing_objects(spark, data_dir))


def expire_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan snapshot retention, report the reclaimable space, and list the keys to expire."""
    return housekeeping.plan_expiry(
        _read_landing_objects(spark, data_dir), Lake.scratch(spark)
    )


def upsert_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the manifest log into a stored manifest in batches, with last-write-wins semantics."""
    return housekeeping.replay_manifest_log(
        _read_manifest_log(spark, data_dir), Lake.scratch(spark)
    )


def reconcile_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects with missing or stale manifest entries, and orphaned entries with no object."""
    return manifest.reconcile_objects(
        _read_landing_objects(spark, data_dir),
        _read_manifest_log(spark, data_dir),
        get_store_address(),
    )


def repair_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest and backfill the rows missing because of failed writes."""
    lake = Lake.scratch(spark)
    lake.manifest_table(spark).upsert(_read_manifest_log(spark, data_dir))
    return housekeeping.repair_manifest(_read_landing_objects(spark, data_dir), lake)


def _read_landing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "landing_objects")


def _read_manifest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "manifest_log")
