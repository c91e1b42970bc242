"""Benchmark quarterly values to published annual values using the additive Denton method."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from series_lake.operators.quarterly import pivot_quarters

_QUARTER_COLUMNS = ("q1", "q2", "q3", "q4")
# The first differences of the smoothest correction are linear within a year. With s(y) the difference
# at the end of year y, the annual gaps satisfy  5/8 s(y-1) + 11/4 s(y) + 5/8 s(y+1) = gap(y+1) - gap(y).
_BESIDE, _CENTRE = 5 / 8, 11 / 4
_SQRT_DISCRIMINANT = math.sqrt(_CENTRE**2 - 4 * _BESIDE**2)
_DECAY = (_SQRT_DISCRIMINANT - _CENTRE) / (2 * _BESIDE)
# A gap's influence decays about fourfold per year, so beyond this window it is below float precision.
_INFLUENCE_WINDOW_YEARS = 28


def align_to_annual(observations: DataFrame) -> DataFrame:
    """Return each quarter's ``value`` and an ``aligned`` value whose yearly mean equals the annual value.

    Only years with all four quarters and an annual value are included, grouped into runs of
    consecutive years. Within a run, the corrections minimise the sum of squared quarter-to-quarter
    changes. The system has a closed-form solution, so window functions over the years are enough.
    """
    run_window = Window.partitionBy("series_id", "run").orderBy("year")
    yearly_df = (
        pivot_quarters(observations)
        .dropna()
        .withColumn(
            "run",
            F.col("year").cast("bigint")
            - F.row_number().over(run_window.partitionBy("series_id")),
        )
        .withColumn(
            "gap", F.col("annual") - sum(F.col(name) / 4 for name in _QUARTER_COLUMNS)
        )
        .withColumns(
            {
                "place": F.row_number().over(run_window),
                "n_years": F.count("*").over(Window.partitionBy("series_id", "run")),
                "rise": F.lead("gap").over(run_window) - F.col("gap"),
            }
        )
    )
    gap_diffs = F.collect_list(
        F.when(F.col("rise").isNotNull(), F.struct("place", "rise"))
    )
    nearby_gap_diffs = gap_diffs.over(
        run_window.rowsBetween(-_INFLUENCE_WINDOW_YEARS, _INFLUENCE_WINDOW_YEARS)
    )
    year_end_diff = F.aggregate(
        "nearby",
        F.lit(0.0),
        lambda acc, x: acc + x["rise"] * _tridiagonal_inverse_entry(x["place"]),
    )
    diffs_df = (
        yearly_df.withColumn("nearby", nearby_gap_diffs)
        .withColumn("step_out", year_end_diff)
        .drop("nearby")
    )
    diffs_df = diffs_df.withColumn(
        "step_in", F.lag("step_out", default=0.0).over(run_window)
    )

    quarterly_diffs = (
        F.col("step_in") * (1 - weight) + F.col("step_out") * weight
        for weight in (0.25, 0.5, 0.75)
    )
    cumulative_diffs = list(accumulate(quarterly_diffs, initial=F.lit(0.0)))
    q1_correction = F.col("gap") - sum(cumulative_diffs) / 4
    quarter_structs = (
        F.struct(
            F.lit(quarter).alias("quarter"),
            F.col(name).alias("value"),
            (F.col(name) + q1_correction + cumulative_diff).alias("aligned"),
        )
        for quarter, (name, cumulative_diff) in enumerate(
            zip(_QUARTER_COLUMNS, cumulative_diffs), start=1
        )
    )
    return diffs_df.select("series_id", "year", F.inline(F.array(*quarter_structs)))


def _tridiagonal_inverse_entry(other_index: Column) -> Column:
    """Return an entry of the tridiagonal system's inverse, with zero differences at both ends of the run."""
    min_index = F.least("place", other_index)
    max_index = F.greatest("place", other_index)
    n_years = F.col("n_years")

    def boundary_factor(years: Column) -> Column:
        return 1 - F.pow(F.lit(_DECAY), 2 * years)

    return (
        F.pow(F.lit(_DECAY), max_index - min_index)
        * boundary_factor(min_index)
        * boundary_factor(n_years - max_index)
        / (_SQRT_DISCRIMINANT * boundary_factor(n_years))
    )
