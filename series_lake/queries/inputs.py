"""Input DataFrames shared by several query modules."""

from pyspark.sql import DataFrame, SparkSession

from series_lake.operators.quarterly import aggregate_quarterly_points
from series_lake.sources.datasets import read_dataset


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations in ``data_dir`` and aggregate them into quarterly data points."""
    return aggregate_quarterly_points(read_dataset(spark, data_dir, "observations"))
