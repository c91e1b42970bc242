"""Detect structural breaks in the level or trend of quarterly series."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from series_lake.operators.quarterly import (
    POINT_KEYS,
    ordered_series_window,
    lag_quarters,
    series_window,
)

_MIN_STEPS = 12
_NOISE_FLOOR = 1e-9
# The 75th percentile of the absolute value of a standard normal variable.
_NORMAL_ABS_UPPER_QUARTILE = 1.1503
# Set above 0.5 because a two-quarter spike retains half of its jump over the following year.
_MIN_PERSISTENCE_RATIO = 0.6


def detect_breaks(
    points: DataFrame,
    level_threshold: float = 6.0,
    trend_threshold: float = 4.5,
    trend_quarters: int = 20,
) -> DataFrame:
    """Return one row per break, dated at the first quarter of the new regime.

    A ``level`` break is an outlying first difference that persists over the following year, which
    excludes spikes. ``before`` and ``after`` are the median values of the year on each side.

    A ``trend`` break is where the mean difference changes most between the previous and the next
    ``trend_quarters``. ``before`` and ``after`` are the changes per year, in the series' unit.

    ``score`` is the size of the shift in standard deviations of its noise. Differences are
    seasonally adjusted, and use a log scale if the series is strictly positive. All windows are
    partitioned by series, so the points are shuffled only once.
    """
    diffs_df = _with_difference_moments(
        _with_differences(points), level_threshold, trend_quarters
    )
    level_break = F.col("level_break")
    trend_break = F.col("trend_break")
    candidates_df = diffs_df.withColumns(
        {
            "level_break": _detect_level_break(level_threshold),
            "trend_break": _detect_trend_break(trend_threshold, trend_quarters),
        }
    )
    peak_window = ordered_series_window().rangeBetween(-trend_quarters, trend_quarters)
    is_peak = F.max_by("tick", trend_break["score"]).over(peak_window) == F.col("tick")
    return (
        candidates_df.filter(level_break.isNotNull() | trend_break.isNotNull())
        .withColumn(
            "breaks",
            F.array_compact(F.array(level_break, F.when(is_peak, trend_break))),
        )
        .select(*POINT_KEYS, F.inline("breaks"))
    )


def _with_differences(points: DataFrame) -> DataFrame:
    """Add the log or raw value (``scale``), its seasonally adjusted difference (``step``) and ``noise``."""
    window = series_window()
    value = F.col("value")
    raw_diff = F.col("raw_step")
    seasonal_medians = F.array(
        *(
            F.median(F.when(F.col("quarter") == q, raw_diff)).over(window)
            for q in (1, 2, 3, 4)
        )
    )
    abs_diff = F.abs("step")
    # A percentile is robust to spikes, but is zero for a series that rarely changes.
    robust_stddev = (
        F.percentile(abs_diff, 0.75).over(window) / _NORMAL_ABS_UPPER_QUARTILE
    )
    noise = F.greatest(
        F.when(robust_stddev > 0, robust_stddev).otherwise(
            F.avg(abs_diff).over(window)
        ),
        _NOISE_FLOOR * F.max(F.abs("scale")).over(window),
    )
    return (
        points.withColumn("in_logs", F.min(value).over(window) > 0)
        .withColumn("scale", F.when(F.col("in_logs"), F.log(value)).otherwise(value))
        .withColumn("raw_step", F.col("scale") - lag_quarters("scale", 1))
        .withColumn("step", raw_diff - F.element_at(seasonal_medians, F.col("quarter")))
        .withColumns({"noise": noise, "n_steps": F.count("step").over(window)})
        .filter((F.col("n_steps") >= _MIN_STEPS) & (F.col("noise") > 0))
    )


def _detect_level_break(threshold: float) -> Column:
    before, after = (
        _window_median(ordered_series_window().rangeBetween(*bounds))
        for bounds in ((-4, -1), (0, 3))
    )
    score = F.abs("step") / F.col("noise")
    persistence_ratio = F.try_divide(after - before, "step")
    levels = (
        F.when(F.col("in_logs"), F.exp(median)).otherwise(median)
        for median in (before, after)
    )
    is_persistent = persistence_ratio > _MIN_PERSISTENCE_RATIO
    return F.when(
        (score > threshold) & is_persistent,
        _build_break_struct("level", *levels, score),
    )


def _window_median(window: WindowSpec) -> Column:
    """Return the median over a window of three or four points, or null if there are fewer."""
    total, low, high, n = (
        agg("scale").over(window) for agg in (F.sum, F.min, F.max, F.count)
    )
    return F.when(n > 2, (total - low - high) / (n - 2))


def _with_difference_moments(
    diffs_df: DataFrame, outlier_threshold: float, n_quarters: int
) -> DataFrame:
    """Add the count, sum and sum of squares of non-outlier differences before and from each point.

    These are derived from running totals, so the cost does not grow with the window size.
    """
    inlier_diff = F.when(
        F.abs("step") <= outlier_threshold * F.col("noise"), F.col("step")
    )
    moments = {
        "n": F.count(inlier_diff),
        "sum": F.sum(inlier_diff),
        "squares": F.sum(inlier_diff * inlier_diff),
    }
    preceding_window = ordered_series_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_totals = {
        name: F.coalesce(agg.over(preceding_window), F.lit(0))
        for name, agg in moments.items()
    }
    rolling_moments = {}
    for name, agg in moments.items():
        lead_total = F.coalesce(
            F.lead(name, n_quarters).over(ordered_series_window()),
            agg.over(series_window()),
        )
        rolling_moments[f"{name}_before"] = F.col(name) - F.lag(
            name, n_quarters, 0
        ).over(ordered_series_window())
        rolling_moments[f"{name}_after"] = lead_total - F.col(name)
    return diffs_df.withColumns(running_totals).withColumns(rolling_moments)


def _detect_trend_break(threshold: float, n_quarters: int) -> Column:
    def mean_and_sampling_variance(side: str) -> tuple[Column, Column]:
        mean, mean_square = (
            F.try_divide(f"{name}_{side}", f"n_{side}") for name in ("sum", "squares")
        )
        return mean, F.try_divide(mean_square - mean * mean, f"n_{side}")

    (mean_before, var_before), (mean_after, var_after) = map(
        mean_and_sampling_variance, ("before", "after")
    )
    std_error = F.sqrt(
        F.greatest(var_before + var_after, (F.col("noise") / n_quarters) ** 2)
    )
    score = F.try_divide(F.abs(mean_after - mean_before), std_error)

    drift = F.avg(F.col("raw_step") - F.col("step")).over(series_window())
    annual_factor = 4 * F.when(F.col("in_logs"), F.col("value")).otherwise(1.0)
    trend_break = _build_break_struct(
        "trend",
        annual_factor * (drift + mean_before),
        annual_factor * (drift + mean_after),
        score,
    )
    return F.when(
        (score > threshold) & (F.least("n_before", "n_after") * 2 > n_quarters),
        trend_break,
    )


def _build_break_struct(
    kind: str, before: Column, after: Column, score: Column
) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        before.alias("before"),
        after.alias("after"),
        score.alias("score"),
    )
