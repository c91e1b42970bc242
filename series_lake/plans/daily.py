"""The end-to-end daily pipeline, from source URLs to published reports."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.execution import run_concurrently
from series_lake.functions.times import to_naive_utc
from series_lake.plans.api_snapshot import fetch_api_responses, land_api_responses
from series_lake.plans.lake import NATIONAL_POPULATION_FEED, Lake
from series_lake.plans.mirror import MirrorOptions, mirror_directories
from series_lake.plans.problems import report_problems
from series_lake.plans.refresh import PublishResult, refresh_reports
from series_lake.sources.web import Web


class PopulationIngestFailed(RuntimeError):
    """Raised when the required population feed fails to ingest, so no reports are published for the run."""


class DailyRunResult(NamedTuple):
    """The published ``reports`` and the feeds that ``failed`` to ingest."""

    reports: PublishResult
    failed: DataFrame


def run_daily_pipeline(
    feeds: DataFrame,
    lake: Lake,
    web: Web,
    now: datetime | None = None,
    options: MirrorOptions = MirrorOptions(),
    population_feed: str = NATIONAL_POPULATION_FEED,
    single_file: bool = False,
) -> DailyRunResult:
    """Mirror the directories, snapshot the APIs, rebuild the tables and publish the reports.

    The run date is computed once, so it does not change if the run crosses midnight. A failed directory
    feed is reported and falls back to its last successful snapshot. If ``population_feed`` fails,
    landed files are retained and :class:`PopulationIngestFailed` is raised. Each step overwrites its
    previous output, so an interrupted run can be restarted from the beginning.
    """
    spark = feeds.sparkSession
    run_date = to_naive_utc(now).date()
    # Fetch the APIs concurrently with the directory mirror, and land their responses afterwards.
    mirror_results, api_results = run_concurrently(
        spark,
        lambda: mirror_directories(feeds, run_date, lake, web, options),
        lambda: fetch_api_responses(feeds, run_date, lake, web),
    )
    land_api_responses(api_results, lake)

    statuses = mirror_results.select("feed", "status").union(
        api_results.select("feed", "status")
    )
    failures = statuses.filter(F.col("status") != "ok").toDF("feed", "problem")

    def publish_reports() -> PublishResult:
        if api_results.filter(
            (F.col("feed") == population_feed) & (F.col("status") == "ok")
        ).isEmpty():
            raise PopulationIngestFailed(
                f"{population_feed} did not land on {run_date}"
            )
        return refresh_reports(spark, lake, run_date, population_feed, single_file)

    return DailyRunResult(
        *run_concurrently(
            spark,
            publish_reports,
            lambda: report_problems(failures, lake, f"ingest/run_date={run_date}"),
        )
    )
