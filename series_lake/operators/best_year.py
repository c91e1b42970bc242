"""Yearly totals and the best year of each series.

Rows are aggregated by year first, so each window partition has at most one row per year of a series.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from series_lake.functions.quarters import QUARTERS
from series_lake.operators.quarterly import pivot_quarters


def compute_yearly_totals(observations: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``year_sum`` per series and year over all periods, including duplicates; null if all values are null."""
    return observations.groupBy(*group_cols, "series_id", "year").agg(
        F.sum("value").alias("year_sum")
    )


def select_best_year(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Select each series' largest total. NaN ranks first, null last, and ties go to the later year."""
    rank_window = Window.partitionBy(*group_cols, "series_id").orderBy(
        F.desc("year_sum"), F.desc("year")
    )
    return (
        totals.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") == 1)
        .select(
            *group_cols,
            "series_id",
            F.col("year").alias("best_year"),
            F.col("year_sum").alias("summed_value_for_best_year"),
        )
    )


def best_year(observations: DataFrame, *group_cols: str) -> DataFrame:
    """Return the year with the largest sum of values, per series and any additional ``group_cols``."""
    return select_best_year(
        compute_yearly_totals(observations, *group_cols), *group_cols
    )


def select_best_complete_years(observations: DataFrame, k: int = 3) -> DataFrame:
    """Select each series' top ``k`` years among those with all four quarters, counting each quarter once."""
    first_quarter, *other_quarters = (
        F.col(f"q{quarter}") for quarter in range(1, len(QUARTERS) + 1)
    )
    totals = pivot_quarters(observations).withColumn(
        "year_total", sum(other_quarters, first_quarter)
    )
    series_window = Window.partitionBy("series_id")
    rank_window = series_window.orderBy(F.desc("year_total"), F.desc("year"))
    ranked = totals.filter(F.col("year_total").isNotNull()).select(
        "series_id",
        F.row_number().over(rank_window).alias("position"),
        "year",
        "year_total",
        F.count("*").over(series_window).alias("n_complete_years"),
    )
    return ranked.filter(F.col("position") <= k)
