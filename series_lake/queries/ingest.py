"""Queries that replay the ingest jobs against the recorded HTTP responses in a data directory."""

import logging
from datetime import datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_lake.execution import new_scratch_path
from series_lake.operators import fetch_log
from series_lake.operators.listings import plan_downloads
from series_lake.plans import load
from series_lake.plans.api_snapshot import snapshot_apis
from series_lake.plans.daily import PopulationIngestFailed, run_daily_pipeline
from series_lake.plans.housekeeping import archive_series_files, build_inventory
from series_lake.plans.ingest import describe_downloads, download
from series_lake.plans.lake import Lake
from series_lake.plans.mirror import fetch_listings, mirror_directories
from series_lake.plans.sync import sync_directories
from series_lake.sources.datasets import read_dataset
from series_lake.sources.listing import list_latest_objects
from series_lake.sources.reports import BEST_YEAR_REPORT
from series_lake.sources.tables import empty_table
from series_lake.sources.web import FetchPolicy, RecordedWeb

logger = logging.getLogger(__name__)

_RUN_START_TIME = time(6)
_SYNC_CHANGES_SCHEMA = (
    "feed string, run_date date, name string, change string, stored_key string"
)


def fetch_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download every recorded URL for each of its run dates; failures are returned as rows."""
    _, web = _load_sources(spark, data_dir)
    policy = FetchPolicy()
    requests = web.responses.select("url", "run_date").distinct()
    downloads = download(requests, web, policy, new_scratch_path(spark, "downloads"))
    return describe_downloads(downloads, policy)


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every file in the directory listings with its URL and landing key."""
    feeds, web = _load_sources(spark, data_dir)
    return plan_downloads(fetch_listings(feeds, web.run_dates(), web))


def mirror_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror every directory for each run date, update the manifest, and return the status rows."""
    feeds, web = _load_sources(spark, data_dir)
    return mirror_directories(feeds, web.run_dates(), Lake.scratch(spark), web)


def snapshot_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every valid API response for each run date, update the manifest, and return the status rows."""
    feeds, web = _load_sources(spark, data_dir)
    return snapshot_apis(feeds, web.run_dates(), Lake.scratch(spark), web)


def list_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror every directory, then list the stored objects with their sizes and checksums."""
    inventory = build_inventory(
        spark, _build_mirrored_lake(spark, data_dir), checksums=True
    )
    return inventory.selectExpr("object_key", "size_bytes AS n_bytes", "etag AS sha256")


def archive_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror every directory, then load the landed data files into a table of numbered lines."""
    return archive_series_files(spark, _build_mirrored_lake(spark, data_dir))


def load_code_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror every directory, then load the latest reference files and code lists into one lookup table."""
    lake = _build_mirrored_lake(spark, data_dir)
    return load.load_code_files(list_latest_objects(spark, lake.landing), lake)


def sync_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync every directory for each run date in order, storing only new and changed files."""
    feeds, web = _load_sources(spark, data_dir)
    lake = Lake.scratch(spark)
    daily_changes = [
        sync_directories(feeds, day, lake, web.on(day)) for day in web.run_dates()
    ]
    return reduce(
        DataFrame.unionByName, daily_changes, empty_table(spark, _SYNC_CHANGES_SCHEMA)
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline for each run date in order, and return all published best-year reports."""
    feeds, web = _load_sources(spark, data_dir)
    lake = Lake.scratch(spark)
    published = empty_table(spark, f"run_date date, {BEST_YEAR_REPORT.schema}")
    for day in web.run_dates():
        try:
            reports = run_daily_pipeline(
                feeds, lake, web.on(day), datetime.combine(day, _RUN_START_TIME)
            ).reports
        except PopulationIngestFailed as exc:
            logger.warning("No reports: %s", exc)
        else:
            run_date = F.lit(day.isoformat()).cast("date")
            published = published.unionByName(
                reports.best_year.withColumn("run_date", run_date)
            )
    return published


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure, retry and latency metrics per source host and day."""
    return fetch_log.compute_fetch_reliability(
        read_dataset(spark, data_dir, "http_responses")
    )


def _build_mirrored_lake(spark: SparkSession, data_dir: str) -> Lake:
    feeds, web = _load_sources(spark, data_dir)
    lake = Lake.scratch(spark)
    mirror_directories(feeds, web.run_dates(), lake, web)
    return lake


def _load_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, RecordedWeb]:
    responses = read_dataset(spark, data_dir, "http_responses")
    return read_dataset(spark, data_dir, "feeds"), RecordedWeb(responses)
