"""Common filters applied to ``series_id, period, year, value`` rows before computing statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.functions.numbers import is_finite

COLUMNS = ["series_id", "period", "year", "value"]
CELL_KEYS = ["series_id", "year", "period"]


def filter_with_series_id(observations: DataFrame) -> DataFrame:
    """Return rows with a non-null ``series_id``."""
    return observations.filter(F.col("series_id").isNotNull())


def filter_with_series_and_year(observations: DataFrame) -> DataFrame:
    """Return rows with a non-null ``series_id`` and ``year``."""
    return filter_with_series_id(observations).filter(F.col("year").isNotNull())


def filter_valid_observations(observations: DataFrame) -> DataFrame:
    """Return rows with a non-null ``series_id`` and ``year`` and a finite ``value``."""
    return filter_with_series_and_year(observations).filter(is_finite("value"))
