"""Data-quality queries on landed lines and on the observation table."""

from pyspark.sql import DataFrame, SparkSession

from series_lake.operators import quality
from series_lake.operators.series_files import parse_all_releases
from series_lake.operators.summaries import estimate_landed_cardinality
from series_lake.plans.curation import dedupe_table, quarantine_lines
from series_lake.plans.lake import Lake
from series_lake.sources.datasets import read_dataset


def quarantine_series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that the lenient parser would drop or misparse, recording the reason."""
    lines = read_dataset(spark, data_dir, "series_lines")
    return quarantine_lines(lines, Lake.scratch(spark)).set_aside


def audit_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each landed history file and flag those that shrank sharply."""
    return quality.audit_series_files(read_dataset(spark, data_dir, "series_lines"))


def check_recent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that differ between a snapshot's recent-years file and its history file."""
    return quality.check_recent_files(read_dataset(spark, data_dir, "series_lines"))


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that are active in the catalog but whose data ends years before their feed's."""
    catalog = read_dataset(spark, data_dir, "series_catalog")
    return quality.find_stale_series(
        read_dataset(spark, data_dir, "observations"), catalog
    )


def approx_landed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and cell counts in the landing history, per day and overall."""
    return estimate_landed_cardinality(
        parse_all_releases(read_dataset(spark, data_dir, "series_lines"))
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series with data but no catalog entry, and active entries with no data."""
    catalog = read_dataset(spark, data_dir, "series_catalog")
    return quality.check_catalog_coverage(
        read_dataset(spark, data_dir, "observations"), catalog
    )


def check_annual_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find annual values that do not match the mean of their four quarters."""
    return quality.check_annual_rows(read_dataset(spark, data_dir, "observations"))


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by series, year and period, flagging conflicts and quarantining rows with missing keys."""
    return dedupe_table(
        read_dataset(spark, data_dir, "observations"), Lake.scratch(spark)
    ).clean
