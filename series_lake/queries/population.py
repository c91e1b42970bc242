"""Queries on the landed population documents of all areas."""

from pyspark.sql import DataFrame, SparkSession

from series_lake.operators import enrichment, population
from series_lake.operators.population_documents import (
    parse_latest_population,
    parse_population_history,
    profile_fields,
)
from series_lake.operators.series_files import parse_latest_release
from series_lake.sources.datasets import read_dataset


def profile_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and types in each feed's records, including when each was seen."""
    return profile_fields(_read_population_docs(spark, data_dir))


def population_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all revisions to population values across the landed snapshots."""
    return population.find_population_revisions(
        parse_population_history(_read_population_docs(spark, data_dir))
    )


def population_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each area's population: year range, mean, dispersion and annual growth."""
    return population.summarize_population(
        parse_latest_population(_read_population_docs(spark, data_dir))
    )


def project_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each area's population three years ahead, since population data lags the series."""
    return population.project_population(
        parse_latest_population(_read_population_docs(spark, data_dir))
    )


def enrich_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the joined report for all statistical offices, using the population of each office's area."""
    return enrichment.enrich_by_area(
        parse_latest_release(read_dataset(spark, data_dir, "series_lines")),
        read_dataset(spark, data_dir, "feeds"),
        parse_latest_population(_read_population_docs(spark, data_dir)),
    )


def _read_population_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "population_docs")
