"""Fit linear and Hodrick-Prescott trends to each quarterly series."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.functions.numbers import has_variation
from series_lake.functions.quarters import quarter_from_index, year_from_index
from series_lake.operators.quarterly import ordered_series_window

# The standard Hodrick-Prescott smoothing parameter (lambda) for quarterly data.
QUARTERLY_SMOOTHING = 1600.0


def fit_linear_trends(points: DataFrame, min_points: int = 8) -> DataFrame:
    """Fit a least-squares line per series and return its annual slope, last fitted value and ``r_squared``."""
    time_in_years = F.col("tick") / 4
    moments_df = points.groupBy("series_id").agg(
        F.count("*").alias("n_points"),
        F.avg("value").alias("mean_value"),
        (F.max(time_in_years) - F.avg(time_in_years)).alias("reach"),
        F.when(has_variation("value"), F.covar_pop("value", time_in_years))
        .otherwise(0.0)
        .alias("covariance"),
        F.var_pop(time_in_years).alias("time_variance"),
        F.when(has_variation("value"), F.var_pop("value")).alias("variance"),
    )
    slope = F.try_divide("covariance", "time_variance")
    return moments_df.filter(F.col("n_points") >= min_points).select(
        "series_id",
        "n_points",
        slope.alias("slope"),
        (F.col("mean_value") + slope * F.col("reach")).alias("fitted_last"),
        F.try_divide(slope * F.col("covariance"), "variance").alias("r_squared"),
    )


def fit_hp_trends(
    points: DataFrame, smoothing: float = QUARTERLY_SMOOTHING, min_points: int = 8
) -> DataFrame:
    """Fit a Hodrick-Prescott ``trend`` to each run of at least ``min_points`` consecutive quarters.

    Each run is collected into one array, whose size is bounded by the number of calendar quarters.
    Tasks then solve the runs in batches.
    """

    @F.arrow_udf("array<double>")
    def hp_trend_udf(runs: pa.Array) -> pa.Array:
        lengths = runs.value_lengths().to_numpy()
        values = runs.flatten().to_numpy()
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, values - compute_hp_cycles(values, lengths, smoothing)
        )

    runs_df = (
        points.withColumn(
            "run", F.col("tick") - F.row_number().over(ordered_series_window())
        )
        .groupBy("series_id", "run")
        .agg(
            F.min("tick").alias("start"),
            F.sort_array(F.collect_list(F.struct("tick", "value")))["value"].alias(
                "value"
            ),
        )
        .filter(F.size("value") >= max(min_points, 3))
        .withColumn("trend", hp_trend_udf("value"))
    )
    exploded_points = F.posexplode(F.arrays_zip("value", "trend")).alias(
        "step", "point"
    )
    quarter_index = F.col("start") + F.col("step")
    return runs_df.select("series_id", "start", exploded_points).select(
        "series_id",
        year_from_index(quarter_index).alias("year"),
        quarter_from_index(quarter_index).alias("quarter"),
        "point.*",
    )


def compute_hp_cycles(
    values: np.ndarray, lengths: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return value minus trend for concatenated runs. Runs of similar length are solved as one matrix."""
    cycles = np.empty_like(values)
    starts = np.cumsum(lengths) - lengths
    length_buckets = np.log2(lengths).astype(int)
    for bucket in np.unique(length_buckets):
        in_bucket = length_buckets == bucket
        positions = np.arange(lengths[in_bucket].max())[:, None]
        valid_mask = positions < lengths[in_bucket]
        flat_indices = (starts[in_bucket] + positions)[valid_mask]
        padded = np.zeros(valid_mask.shape)
        padded[valid_mask] = values[flat_indices]
        cycles[flat_indices] = _solve_padded_cycles(padded, valid_mask, smoothing)[
            valid_mask
        ]
    return cycles


def _solve_padded_cycles(
    values: np.ndarray, valid_mask: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute each column's cycle as D'(DD' + I / smoothing)^-1 D y, where D is the second difference.

    DD' has the constant bands 1, -4, 6, -4, 1, so the Cholesky factor for a short run is the leading
    submatrix of the factor for a longer one. One banded factor thus solves all columns in linear time.
    """
    solution = np.pad(np.diff(values, 2, axis=0), ((2, 2), (0, 0)))
    rows = range(2, len(values))
    diagonal = np.ones(len(solution))
    subdiag1 = np.zeros(len(solution))
    subdiag2 = np.zeros(len(solution))
    for row in rows:
        subdiag2[row] = 1 / diagonal[row - 2] if row > 3 else 0
        subdiag1[row] = (
            (-4 - subdiag2[row] * subdiag1[row - 1]) / diagonal[row - 1]
            if row > 2
            else 0
        )
        diagonal[row] = np.sqrt(
            6 + 1 / smoothing - subdiag1[row] ** 2 - subdiag2[row] ** 2
        )
        off_diagonal_sum = (
            subdiag1[row] * solution[row - 1] + subdiag2[row] * solution[row - 2]
        )
        solution[row] = (
            valid_mask[row] * (solution[row] - off_diagonal_sum) / diagonal[row]
        )
    for row in reversed(rows):
        off_diagonal_sum = (
            subdiag1[row + 1] * solution[row + 1]
            + subdiag2[row + 2] * solution[row + 2]
        )
        solution[row] = (solution[row] - off_diagonal_sum) / diagonal[row]
    return np.diff(solution, 2, axis=0)
