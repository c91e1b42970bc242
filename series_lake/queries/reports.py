"""Reports and summaries of the processed observation table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from series_lake.functions.times import to_naive_utc
from series_lake.operators import best_year as best
from series_lake.operators import enrichment, ranking, sampling, summaries
from series_lake.plans.curation import publish_labelled_best_year
from series_lake.plans.lake import Lake
from series_lake.plans.load import OBSERVATIONS_TABLE
from series_lake.sources.datasets import read_dataset
from series_lake.sources.tables import write_yearly_table


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the values of each series by year."""
    return best.compute_yearly_totals(_read_observations(spark, data_dir))


def best_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year with the highest total for each series."""
    return best.best_year(_read_observations(spark, data_dir))


def best_complete_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' top three years, excluding annual rows, duplicates and incomplete years."""
    return best.select_best_complete_years(_read_observations(spark, data_dir))


def labelled_best_year(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Publish the best-year report with titles, labels and population. ``run_date`` defaults to today (UTC)."""
    return publish_labelled_best_year(
        _read_observations(spark, data_dir),
        _read_catalog(spark, data_dir),
        _read_population(spark, data_dir),
        Lake.scratch(spark),
        run_date or to_naive_utc().date(),
    )


def enrich_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to the population for its year."""
    return enrichment.enrich_by_year(
        _read_observations(spark, data_dir), _read_population(spark, data_dir)
    )


def enrich_as_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to the latest population available as of its year."""
    population = _read_population(spark, data_dir)
    return enrichment.enrich_as_of_year(_read_observations(spark, data_dir), population)


def value_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' yearly total per million inhabitants."""
    return enrichment.compute_value_per_capita(
        _read_observations(spark, data_dir), _read_population(spark, data_dir)
    )


def population_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each series and the population across years."""
    population = _read_population(spark, data_dir)
    return enrichment.compute_population_correlation(
        _read_observations(spark, data_dir), population
    )


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last year, observation count and mean value of each series."""
    return summaries.summarize_series(_read_observations(spark, data_dir))


def review_top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table partitioned by year, read it back, and return the top ten series by observation count."""
    path = Lake.scratch(spark).table(OBSERVATIONS_TABLE)
    stored_observations = write_yearly_table(_read_observations(spark, data_dir), path)
    return summaries.select_top_series(summaries.summarize_series(stored_observations))


def preview_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of the table."""
    return summaries.preview(_read_observations(spark, data_dir))


def sector_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each measure by sector and year, with subtotals."""
    return summaries.rollup_by_sector_year(
        _read_observations(spark, data_dir), _read_catalog(spark, data_dir)
    )


def rank_series_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank series by yearly total within each measure and year."""
    return ranking.rank_series_in_year(
        _read_observations(spark, data_dir), _read_catalog(spark, data_dir)
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate value quantiles per year and period."""
    return summaries.estimate_value_quantiles(_read_observations(spark, data_dir))


def sample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of whole series, stratified by sector."""
    return sampling.sample_series(
        _read_observations(spark, data_dir), _read_catalog(spark, data_dir)
    )


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "observations")


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "series_catalog")


def _read_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "yearly_population")
