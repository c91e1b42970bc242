"""Forecast each series one year ahead with a global autoregressive model trained on all series."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.execution import materialize
from series_lake.functions.numbers import finite_or_null
from series_lake.operators.quarterly import ordered_series_window

_NUM_LAGS = 8
_HORIZON = 4
_RIDGE_PENALTY = 1.0

_LAG_COLUMNS = [f"past_{lag}" for lag in range(_NUM_LAGS)]
_TARGET_COLUMNS = [f"future_{step}" for step in range(1, _HORIZON + 1)]


def forecast_year(
    points: DataFrame, year: int = 2024, outlier_threshold: float = 8.0
) -> DataFrame:
    """Forecast the quarters of ``year`` for each series that has the eight preceding quarters.

    The model only uses points before ``year``. For evaluation, ``baseline`` is the seasonal naive
    forecast (the same quarter a year earlier) and ``actual`` is the held-out value.

    Every window of twelve consecutive quarters is a training example, standardised by its first
    eight so that series of any scale have equal weight. The target is the change from the last
    observed point. Examples with a target of ``outlier_threshold`` standard deviations or more
    indicate a spike or break and are excluded from training, though their series are still
    forecast. Pass infinity to keep them all.
    """
    history_df = points.filter(F.col("year") < year)
    windows_df = materialize(_windows(history_df))
    features = [
        f"coalesce(try_divide({name} - past_0, spread), 0)" for name in _LAG_COLUMNS[1:]
    ] + ["1"]
    targets = [f"try_divide({name} - past_0, spread)" for name in _TARGET_COLUMNS]
    is_inlier = F.forall(
        F.array(*map(F.expr, targets)), lambda target: F.abs(target) < outlier_threshold
    )
    weights = fit_ridge_regression(
        windows_df.filter("has_future").filter(is_inlier), features, targets
    )

    latest_df = windows_df.filter((F.col("year") == year - 1) & (F.col("quarter") == 4))
    quarter_structs = []
    for step, step_weights in enumerate(weights.T, start=1):
        change = F.expr(
            " + ".join(f"{w:.17e} * {x}" for w, x in zip(step_weights, features))
        )
        forecast = F.col("past_0") + F.zeroifnull(F.col("spread") * change)
        quarter_structs.append(
            F.struct(
                F.lit(step).alias("quarter"),
                forecast.alias("forecast"),
                F.col(_LAG_COLUMNS[_HORIZON - step]).alias("baseline"),
            )
        )
    actuals_df = points.filter(F.col("year") == year).select(
        "series_id", "quarter", F.col("value").alias("actual")
    )
    forecasts_df = latest_df.select("series_id", F.inline(F.array(*quarter_structs)))
    return forecasts_df.join(actuals_df, ["series_id", "quarter"], "left")


def fit_ridge_regression(
    df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> np.ndarray:
    """Fit a ridge regression and return weights with one row per feature and one column per target.

    ``features`` and ``targets`` are SQL expressions. A single aggregation builds the normal
    equations for all targets. Empty input yields all-zero weights.
    """
    terms = [*features, *targets]
    terms_df = df.selectExpr(
        *(f"double({term}) AS t{i}" for i, term in enumerate(terms))
    )
    upper_indices = np.triu_indices(len(features), m=len(terms))
    products = np.zeros((len(features), len(terms)))
    products[upper_indices] = terms_df.selectExpr(
        *(f"coalesce(sum(t{i} * t{j}), 0)" for i, j in zip(*upper_indices))
    ).first()
    gram, moments = np.hsplit(products, [len(features)])
    return np.linalg.solve(
        gram + np.triu(gram, 1).T + _RIDGE_PENALTY * np.eye(len(features)), moments
    )


def _windows(points: DataFrame) -> DataFrame:
    """Return one row per window of eight consecutive quarters, with those and the next four values as columns."""
    quarter_index = F.col("tick")
    mean_sql = f"({' + '.join(_LAG_COLUMNS)}) / {_NUM_LAGS}"
    sum_squares_sql = " + ".join(
        f"({name} - mean) * ({name} - mean)" for name in _LAG_COLUMNS
    )
    window = ordered_series_window()
    return (
        points.select(
            "series_id",
            "year",
            "quarter",
            (
                quarter_index - F.lag(quarter_index, _NUM_LAGS - 1).over(window)
                == _NUM_LAGS - 1
            ).alias("has_past"),
            (
                F.lead(quarter_index, _HORIZON).over(window) - quarter_index == _HORIZON
            ).alias("has_future"),
            *(
                F.lag("value", lag).over(window).alias(name)
                for lag, name in enumerate(_LAG_COLUMNS)
            ),
            *(
                F.lead("value", n).over(window).alias(name)
                for n, name in enumerate(_TARGET_COLUMNS, 1)
            ),
        )
        .filter("has_past")
        .withColumn("mean", F.expr(mean_sql))
        .withColumn("spread", F.expr(f"sqrt(({sum_squares_sql}) / {_NUM_LAGS})"))
        .withColumn("spread", finite_or_null("spread"))
    )
