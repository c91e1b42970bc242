"""The analytics job: rebuild the observation and population tables and publish their reports."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_lake.execution import run_concurrently, broadcast_if_small
from series_lake.operators.best_year import best_year
from series_lake.operators.enrichment import enrich_by_year
from series_lake.plans.lake import NATIONAL_POPULATION_FEED, Lake
from series_lake.plans.load import (
    LoadResult,
    load_observations,
    load_population,
    load_population_lines,
)
from series_lake.sources.listing import list_latest_objects
from series_lake.sources.reports import (
    BEST_YEAR_REPORT,
    JOINED_REPORT,
    Report,
    write_report,
)


class PublishResult(NamedTuple):
    """The rows of both published reports, and the feeds skipped during loading."""

    best_year: DataFrame
    joined: DataFrame
    skipped: DataFrame


def refresh_reports(
    spark: SparkSession,
    lake: Lake,
    run_date: date,
    population_feed: str = NATIONAL_POPULATION_FEED,
    single_file: bool = False,
    allow_empty: bool = False,
    json_lines: bool = False,
) -> PublishResult:
    """Publish the best-year and joined reports for ``run_date`` from the latest snapshots.

    The raw files are parsed once; both reports read the Parquet tables. Every write overwrites its
    target, so the job is safe to rerun after an interruption. Reports for other dates are never modified.

    An empty landing root usually indicates a wrong path. Unless ``allow_empty`` is set, it raises
    ``FileNotFoundError`` before any table is overwritten. Set ``json_lines`` if the population
    files are in JSON Lines format.
    """
    inventory = list_latest_objects(spark, lake.landing)
    if not allow_empty and inventory.isEmpty():
        raise FileNotFoundError(f"Nothing has landed in {lake.landing}")
    population_loader = load_population_lines if json_lines else load_population

    def publish_report(report: Report, df: DataFrame) -> DataFrame:
        return write_report(df, lake.reports, report, run_date, single_file)

    def refresh_series() -> tuple[LoadResult, DataFrame]:
        series = load_observations(inventory, lake)
        return series, publish_report(BEST_YEAR_REPORT, best_year(series.rows))

    def refresh_population() -> tuple[LoadResult, DataFrame]:
        population = population_loader(
            inventory, lake, expected_feeds=[population_feed]
        )
        return population, broadcast_if_small(
            population.rows.filter(F.col("feed") == population_feed)
        )

    (series, best_year_df), (population, population_lookup) = run_concurrently(
        spark, refresh_series, refresh_population
    )
    joined_df = publish_report(
        JOINED_REPORT, enrich_by_year(series.rows, population_lookup)
    )
    return PublishResult(
        best_year_df,
        joined_df,
        skipped=series.skipped.unionByName(population.skipped).distinct(),
    )
