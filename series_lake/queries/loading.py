"""Run the file-based jobs on files restored from a data directory's archive tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_lake.execution import run_concurrently, new_scratch_path
from series_lake.functions.keys import RECENT_FILE
from series_lake.operators.series_files import parse_latest_release
from series_lake.plans import load, refresh
from series_lake.plans.lake import REPORTS_PREFIX, Lake
from series_lake.plans.merge import merge_release
from series_lake.sources import reports
from series_lake.sources.archive import restore_documents, restore_lines
from series_lake.sources.datasets import read_dataset
from series_lake.sources.listing import list_latest_objects
from series_lake.sources.tables import write_yearly_table

REPORT_DATE = date(2026, 1, 3)


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed's latest series file into the year-partitioned observation table."""
    lake = Lake.scratch(spark)
    restore_lines(read_dataset(spark, data_dir, "series_lines"), lake.landing)
    return load.load_observations(list_latest_objects(spark, lake.landing), lake).rows


def load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed's latest JSON document into the year-partitioned population table."""
    lake = Lake.scratch(spark)
    restore_documents(read_dataset(spark, data_dir, "population_docs"), lake.landing)
    return load.load_population(list_latest_objects(spark, lake.landing), lake).rows


def refresh_reports(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Rebuild both tables, publish both reports, and return the union of the published rows."""
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        lambda: restore_lines(
            read_dataset(spark, data_dir, "series_lines"), lake.landing
        ),
        lambda: restore_documents(
            read_dataset(spark, data_dir, "population_docs"), lake.landing
        ),
    )
    published = refresh.refresh_reports(spark, lake, run_date, allow_empty=True)
    best_year = published.best_year.toDF("series_id", "year", "value")
    return published.joined.select(F.lit("joined").alias("report"), "*").unionByName(
        best_year.withColumn("report", F.lit("best_year")), allowMissingColumns=True
    )


def merge_current_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the observation table and merge each feed's latest recent-years file into it."""
    path = Lake.scratch(spark).table(load.OBSERVATIONS_TABLE)
    write_yearly_table(read_dataset(spark, data_dir, "observations"), path)
    release = parse_latest_release(
        read_dataset(spark, data_dir, "series_lines"), RECENT_FILE
    )
    return merge_release(release, path)


def read_best_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest published best-year report into a typed DataFrame."""
    return reports.read_report(
        spark, _prepare_report_root(spark, data_dir), reports.BEST_YEAR_REPORT
    )


def union_joined_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all published joined reports by column name, including ``env`` where present."""
    report_with_env = replace(
        reports.JOINED_REPORT, schema=f"{reports.JOINED_REPORT.schema}, env string"
    )
    return reports.read_all_reports(
        spark, _prepare_report_root(spark, data_dir), report_with_env
    )


def _prepare_report_root(spark: SparkSession, data_dir: str) -> str:
    scratch_dir = new_scratch_path(spark, "reports")
    restore_documents(read_dataset(spark, data_dir, "report_files"), scratch_dir)
    return f"{scratch_dir}/{REPORTS_PREFIX}"
