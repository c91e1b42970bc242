"""Queries that reshape, compare and repair quarterly series."""

from pyspark.sql import DataFrame, SparkSession

from series_lake.operators import quarterly
from series_lake.operators.cycles import find_turning_points
from series_lake.operators.replacements import resolve_replacements, splice_series
from series_lake.queries.inputs import read_points
from series_lake.sources.datasets import read_dataset


def quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot quarters into columns, with one row per quarterly series and year."""
    return quarterly.pivot_quarters(read_dataset(spark, data_dir, "observations"))


def resample_to_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample monthly and quarterly series to a common quarterly frequency."""
    return quarterly.resample_to_quarters(read_dataset(spark, data_dir, "observations"))


def series_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-on-quarter and year-on-year growth for each point."""
    return quarterly.compute_growth_rates(read_points(spark, data_dir))


def sector_growth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked quarterly index per measure and sector, unaffected by series entry and exit."""
    catalog = read_dataset(spark, data_dir, "series_catalog")
    return quarterly.compute_sector_growth_index(read_points(spark, data_dir), catalog)


def rolling_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing four-quarter mean for each point."""
    return quarterly.rolling_mean(read_points(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing quarters within each series."""
    return quarterly.find_gaps(read_points(spark, data_dir))


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points, with short gaps filled by linear interpolation."""
    return quarterly.fill_gaps(read_points(spark, data_dir))


def rebase_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase all series to 2017 = 100 so that they are comparable."""
    return quarterly.rebase(read_points(spark, data_dir))


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers extreme enough to affect a series' best year."""
    return quarterly.detect_outliers(read_points(spark, data_dir))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' seasonal component and seasonally adjusted values."""
    return quarterly.adjust_for_seasonality(read_points(spark, data_dir))


def date_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' peaks and troughs, with the duration and amplitude of each expansion and contraction."""
    return find_turning_points(read_points(spark, data_dir))


def resolve_replaced_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each series ID to its current ID by following the replacement chain."""
    return resolve_replacements(read_dataset(spark, data_dir, "series_catalog"))


def splice_replaced_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splice each current series with its retired predecessors into a single history."""
    return splice_series(
        read_points(spark, data_dir), resolve_replaced_series(spark, data_dir)
    )
