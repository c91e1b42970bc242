"""Queries on the revision history of observations and reports."""

from pyspark.sql import DataFrame, SparkSession

from series_lake.operators import revisions
from series_lake.plans import curation
from series_lake.plans.lake import REPORTS_PREFIX, Lake
from series_lake.sources.datasets import read_dataset
from series_lake.sources.report_files import below, parse_report_contents, with_run_date
from series_lake.sources.reports import BEST_YEAR_REPORT


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations added, removed or revised between each feed's two latest snapshots."""
    return revisions.diff_latest_snapshots(_read_series_lines(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table that records each observation's value as of any date."""
    return curation.build_revision_history(
        _read_series_lines(spark, data_dir), Lake.scratch(spark)
    )


def revision_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each statistical office tends to revise initial and preliminary values up or down."""
    return revisions.compute_revision_bias(_read_series_lines(spark, data_dir))


def backfill_best_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the best-year report for every historical snapshot of each feed."""
    return curation.backfill_best_year(
        _read_series_lines(spark, data_dir), Lake.scratch(spark)
    )


def best_year_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that were added, were removed or changed best year between published reports."""
    report_files = below(read_dataset(spark, data_dir, "report_files"), REPORTS_PREFIX)
    report_rows = parse_report_contents(
        report_files, BEST_YEAR_REPORT.name, BEST_YEAR_REPORT.schema
    )
    return revisions.find_best_year_changes(
        report_rows, with_run_date(report_files, BEST_YEAR_REPORT.name)
    )


def _read_series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "series_lines")
