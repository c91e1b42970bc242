"""Queries that fit statistical models."""

from pyspark.sql import DataFrame, SparkSession

from series_lake.models import (
    breaks,
    forecast,
    neighbors,
    revision_risk,
    shapes,
    trends,
    year_index,
)
from series_lake.models.benchmarking import align_to_annual
from series_lake.operators.revisions import build_cell_history
from series_lake.queries.inputs import read_points
from series_lake.sources.datasets import read_dataset


def fit_series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each quarterly series."""
    return trends.fit_linear_trends(read_points(spark, data_dir))


def trend_cycle_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate each series' long-run trend from the business cycle with a Hodrick-Prescott filter."""
    return trends.fit_hp_trends(read_points(spark, data_dir))


def align_quarters_to_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark quarterly values, as smoothly as possible, so their mean matches the published annual value."""
    return align_to_annual(read_dataset(spark, data_dir, "observations"))


def common_year_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's common effect across series, controlling for which series are present."""
    return year_index.fit_common_year_index(
        read_dataset(spark, data_dir, "observations")
    )


def similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' five nearest neighbors by the shape of its recent history."""
    return neighbors.find_nearest_neighbors(
        shapes.extract_recent_shapes(read_points(spark, data_dir))
    )


def cluster_series_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series into six clusters by the shape of their recent history."""
    return shapes.cluster_shapes(
        shapes.extract_recent_shapes(read_points(spark, data_dir))
    )


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts for a holdout year alongside the prior-year values and the actuals."""
    return forecast.forecast_year(read_points(spark, data_dir))


def predict_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each value is revised in its feed's latest snapshot, and the actual outcome."""
    cell_history = build_cell_history(read_dataset(spark, data_dir, "series_lines"))
    return revision_risk.predict_revisions(cell_history)


def detect_series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect quarters with a structural break in level or trend, which makes a series' best year misleading."""
    return breaks.detect_breaks(read_points(spark, data_dir))
