"""Mirror web directories into dated landing folders."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.execution import materialize, broadcast_if_small, staging_folder
from series_lake.functions.keys import build_landing_key
from series_lake.operators.listings import (
    FILE_PATTERN,
    plan_downloads,
    with_listed_names,
)
from series_lake.plans.ingest import RunDates, download, feed_runs, land
from series_lake.plans.lake import Lake
from series_lake.sources.object_paths import is_storable
from series_lake.sources.web import FetchPolicy, Web

PRODUCER = "directory_mirror"
_RUN_KEYS = ["feed", "run_date"]


@dataclass(frozen=True)
class MirrorOptions:
    """Options for fetching directories. Many publishers reject requests without a ``User-Agent`` header."""

    headers: Mapping[str, str] = field(default_factory=dict)
    pattern: str = FILE_PATTERN
    listing_timeout_s: float = 30
    file_timeout_s: float = 60
    retries: int = 3


class FetchedDirectories(NamedTuple):
    """Directory fetch results: ``feed, run_date, names, ok`` per run, and the files of successful runs."""

    runs: DataFrame
    files: DataFrame


def fetch_listings(
    feeds: DataFrame,
    run_dates: RunDates,
    web: Web,
    options: MirrorOptions = MirrorOptions(),
) -> DataFrame:
    """Fetch each directory feed's listing page; return ``feed, run_date, url, ok, names``."""
    policy = FetchPolicy(options.headers, options.listing_timeout_s, options.retries)
    pages = web.fetch(feed_runs(feeds, "directory", run_dates), policy)
    return materialize(
        with_listed_names(pages, options.pattern).select(
            *_RUN_KEYS, "url", "ok", "names"
        )
    )


def fetch_directories(
    feeds: DataFrame,
    run_dates: RunDates,
    web: Web,
    options: MirrorOptions,
    staging_path: str,
) -> FetchedDirectories:
    """Fetch listings and download their files to ``staging_path``. Any failure marks its whole run as failed."""
    listings = fetch_listings(feeds, run_dates, web, options)
    requests = (
        plan_downloads(listings).drop("position").withColumnRenamed("file_url", "url")
    )
    policy = FetchPolicy(options.headers, options.file_timeout_s, options.retries)
    files = download(requests, web, policy, staging_path)

    is_failed = ~F.col("ok") | ~is_storable(F.col("object_key"))
    failure_counts = (
        files.filter(is_failed).groupBy(*_RUN_KEYS).agg(F.count("*").alias("n_failed"))
    )
    runs = materialize(
        listings.join(failure_counts, _RUN_KEYS, "left").select(
            *_RUN_KEYS, "names", (F.col("ok") & F.col("n_failed").isNull()).alias("ok")
        )
    )
    successful_run_files = files.join(
        broadcast_if_small(runs.filter("ok").select(*_RUN_KEYS)), _RUN_KEYS, "left_semi"
    )
    return FetchedDirectories(
        runs,
        successful_run_files.select(*_RUN_KEYS, "name", "object_key", "body", "spool"),
    )


def mirror_directories(
    feeds: DataFrame,
    run_dates: RunDates,
    lake: Lake,
    web: Web,
    options: MirrorOptions = MirrorOptions(),
) -> DataFrame:
    """Land a full snapshot of every directory feed; return one status row per feed and run date.

    Each feed is all-or-nothing: a failed download or a key that is not a valid path neither leaves
    a partial snapshot nor blocks other feeds.

    Rerunning a date overwrites its files and manifest rows. A file removed upstream between runs
    stays in that date's folder and in the manifest, as a record of what was published;
    the status row counts only the files of the current run.
    """
    with staging_folder(feeds.sparkSession, "downloads") as staging_path:
        runs, files = fetch_directories(feeds, run_dates, web, options, staging_path)
        landed = land(files, lake, PRODUCER)
    totals = landed.groupBy(*_RUN_KEYS).agg(
        F.count("*").alias("n_files"), F.sum("n_bytes").alias("n_bytes")
    )
    object_keys = F.transform(
        "names", lambda name: build_landing_key("feed", "run_date", name)
    )
    return (
        runs.join(totals, _RUN_KEYS, "left")
        .fillna({"n_files": 0, "n_bytes": 0})
        .select(
            *_RUN_KEYS,
            F.when(F.col("ok"), "ok").otherwise("failed").alias("status"),
            F.lit(lake.env).alias("env"),
            "n_files",
            "n_bytes",
            F.when(F.col("ok"), F.array_join(object_keys, ","))
            .otherwise("")
            .alias("uploaded_keys"),
        )
    )
