"""Compute a year index from a two-way fixed-effects model fitted across all series."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.execution import materialize, materialize_as_table
from series_lake.operators.observations import filter_valid_observations
from series_lake.sources.tables import empty_table

_RESULT_SCHEMA = "year int, n_series bigint, year_index double"
_YEAR_EDGES_SCHEMA = "year int, other_year int, weight double"
# Maximum number of years in a dense matrix. Series with more years are not expanded into year pairs.
_MAX_DENSE_YEARS = 256
_RELATIVE_TOLERANCE = 1e-14


def fit_common_year_index(observations: DataFrame, base_year: int = 2017) -> DataFrame:
    """Fit log level = series effect + year effect, and index the years to ``base_year`` = 100.

    A simple yearly mean would jump whenever a large series starts or ends, so the model uses only
    within-series variation. Years not connected to the base year through shared series are excluded.

    Series effects are eliminated on the executors, leaving one linear equation per connected year.
    The system is sparse, so outlier years only add the cost of their own rows. The coefficients
    stay in Spark, and each solver iteration collects one value per year to the driver.
    """
    log_levels = (
        filter_valid_observations(observations)
        .filter(F.col("value") > 0)
        .groupBy("series_id", "year")
        .agg(F.log(F.avg("value")).alias("level"))
    )
    series = materialize(
        log_levels.groupBy("series_id").agg(
            F.sort_array(F.collect_list(F.struct("year", "level"))).alias("levels"),
            F.avg("level").alias("mean_level"),
        )
    )
    series = _filter_connected_series(series, base_year)
    # Correct the mean's rounding error, which would otherwise accumulate once per year of the series.
    residual_sum = F.aggregate(
        "levels.level",
        F.lit(0.0),
        lambda acc, level: acc + (level - F.col("mean_level")),
    )
    totals = (
        series.withColumn(
            "mean_level", F.col("mean_level") + residual_sum / F.size("levels")
        )
        .select(F.inline("levels"), "mean_level")
        .groupBy("year")
        .agg(
            F.count("*").alias("n_series"),
            F.sum(F.expr("level - mean_level")).alias("excess"),
        )
        .toArrow()
        .sort_by("year")
    )
    if not totals.num_rows:
        return empty_table(observations.sparkSession, _RESULT_SCHEMA)

    years, n_series, demeaned_sums = (column.to_numpy() for column in totals.columns)
    free_mask = years != base_year
    apply_overlap = _build_overlap_operator(series, years)
    effects = _solve_conjugate_gradient(
        lambda x: free_mask * (n_series * x - apply_overlap(x)),
        free_mask * demeaned_sums,
        n_series,
    )
    index_table = totals.drop_columns("excess").append_column(
        "year_index", [100 * np.exp(effects)]
    )
    return observations.sparkSession.createDataFrame(index_table, _RESULT_SCHEMA)


def _filter_connected_series(series: DataFrame, base_year: int) -> DataFrame:
    """Return the series in the base year's connected component, found by breadth-first search."""
    first_year = F.col("levels")[0]["year"]
    edges = series.select(
        first_year.alias("year"), F.explode("levels.year").alias("other_year")
    ).distinct()
    edges = materialize_as_table(
        edges.union(edges.select("other_year", "year")), "year-links"
    )
    visited = series.sparkSession.range(1).select(F.lit(base_year).alias("year"))
    n_visited = 1
    while True:
        neighbours = edges.join(visited, "year", "left_semi").select("other_year")
        visited = materialize_as_table(
            visited.union(neighbours).distinct(), "linked-years"
        )
        n_previous, n_visited = n_visited, visited.count()
        if n_visited == n_previous:
            return series.join(visited, first_year == visited["year"], "left_semi")


def _build_overlap_operator(
    series: DataFrame, years: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a linear operator that sums, per year, the mean year effect of each series with that year."""
    series_years = series.select("series_id", F.col("levels.year").alias("years"))
    is_wide = F.size("years") > _MAX_DENSE_YEARS
    edges = (
        series_years.filter(~is_wide)
        .select("years")
        .mapInArrow(_compute_batch_overlap, _YEAR_EDGES_SCHEMA)
        .groupBy("year", "other_year")
        .agg(F.sum("weight").alias("weight"))
    )
    edges = materialize_as_table(edges, "year-weights")
    wide_series = materialize_as_table(
        series_years.filter(is_wide).select(
            "series_id", F.explode("years").alias("year")
        ),
        "wide-series",
    )
    has_wide_series = not wide_series.isEmpty()

    def apply_overlap(effects: np.ndarray) -> np.ndarray:
        year_effects = F.broadcast(
            series.sparkSession.createDataFrame(
                pa.table({"year": years, "effect": effects})
            )
        )
        terms = edges.join(year_effects, "year").select(
            "other_year", F.col("weight") * F.col("effect")
        )
        if has_wide_series:
            means = _compute_mean_effects(wide_series.join(year_effects, "year"))
            terms = terms.union(
                wide_series.join(means, "series_id").select("year", "mean")
            )
        totals = (
            terms.toDF("year", "term")
            .groupBy("year")
            .agg(F.sum("term").alias("total"))
            .toArrow()
        )
        return np.bincount(
            np.searchsorted(years, totals["year"]),
            totals["total"].to_numpy(),
            len(years),
        )

    return apply_overlap


def _compute_mean_effects(effects: DataFrame) -> DataFrame:
    """Compute each series' ``mean`` effect in two passes so rounding error does not accumulate per year."""
    initial_means = effects.groupBy("series_id").agg(F.avg("effect").alias("rough"))
    corrected_mean = F.first("rough") + F.avg(F.col("effect") - F.col("rough"))
    return (
        effects.join(initial_means, "series_id")
        .groupBy("series_id")
        .agg(corrected_mean.alias("mean"))
    )


def _compute_batch_overlap(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum year-pair weights across series with a matrix product, instead of emitting each series' pairs."""
    for batch in batches:
        stack = [batch["years"]]
        while stack:
            year_lists = stack.pop()
            years, column_indices = np.unique(
                year_lists.flatten().to_numpy(), return_inverse=True
            )
            if len(years) > _MAX_DENSE_YEARS:
                stack += (
                    year_lists[: len(year_lists) // 2],
                    year_lists[len(year_lists) // 2 :],
                )
                continue
            lengths = year_lists.value_lengths().to_numpy()
            incidence = np.zeros((len(lengths), len(years)))
            incidence[np.repeat(np.arange(len(lengths)), lengths), column_indices] = 1
            weights = incidence.T @ (incidence / lengths[:, None])
            rows, cols = np.nonzero(weights)
            yield pa.record_batch(
                {
                    "year": years[rows],
                    "other_year": years[cols],
                    "weight": weights[rows, cols],
                }
            )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a symmetric positive definite system to rounding error, preconditioned by its approximate ``diagonal``."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > initial_error * _RELATIVE_TOLERANCE**2:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return solution
