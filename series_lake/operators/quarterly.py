"""Time-series operations on quarterly data.

Most functions take *points*, the output of :func:`aggregate_quarterly_points`. It averages duplicates
with a partial aggregation before any shuffle, so a window holds at most one row per calendar quarter,
regardless of how many rows a series has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from series_lake.functions.numbers import finite_or_null, stable_mean
from series_lake.functions.quarters import (
    ANNUAL_MEAN_PERIOD,
    MONTHS,
    QUARTERS,
    period_number,
    quarter_from_index,
    to_quarter_index,
    year_from_index,
)
from series_lake.operators.observations import (
    filter_with_series_and_year,
    filter_valid_observations,
)

POINT_KEYS = ["series_id", "year", "quarter"]

# The 75th percentile of the standard normal distribution. Scales a score based on the median
# absolute deviation (MAD) so that it is comparable to a standard z-score.
NORMAL_QUARTILE = 0.6745


def aggregate_quarterly_points(observations: DataFrame) -> DataFrame:
    """Average each quarter's finite values, returning ``series_id, year, quarter, tick, value``."""
    return (
        filter_valid_observations(observations)
        .filter(F.col("period").isin(QUARTERS))
        .groupBy("series_id", "year", period_number("period").alias("quarter"))
        .agg(stable_mean("value").alias("value"))
        .select(
            *POINT_KEYS,
            to_quarter_index(F.col("year"), F.col("quarter")).alias("tick"),
            "value",
        )
    )


def series_window() -> WindowSpec:
    """Return a window partitioned by series."""
    return Window.partitionBy("series_id")


def ordered_series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered chronologically."""
    return series_window().orderBy("tick")


def lag_quarters(column: str, quarters: int) -> Column:
    """Lag ``column`` by ``quarters`` calendar quarters, returning null if that point is missing."""
    return F.max(column).over(
        ordered_series_window().rangeBetween(-quarters, -quarters)
    )


def pivot_quarters(observations: DataFrame) -> DataFrame:
    """Pivot to one row per series and year, with mean values in ``q1`` to ``q4`` and ``annual``."""
    period_by_column = dict(
        zip(["q1", "q2", "q3", "q4", "annual"], [*QUARTERS, ANNUAL_MEAN_PERIOD])
    )
    value = finite_or_null("value")
    means = (
        F.avg(F.when(F.col("period") == period, value)).alias(name)
        for name, period in period_by_column.items()
    )
    quarterly = filter_with_series_and_year(observations).filter(
        F.col("period").isin(*period_by_column.values())
    )
    return quarterly.groupBy("series_id", "year").agg(*means)


def resample_to_quarters(observations: DataFrame) -> DataFrame:
    """Return each quarter's published value, falling back to its monthly mean if all three months exist."""
    period_num = period_number("period")
    is_monthly = F.col("period").startswith("M")
    bucketed = (
        filter_valid_observations(observations)
        .filter(F.col("period").isin(*QUARTERS, *MONTHS))
        .withColumn(
            "quarter",
            F.when(is_monthly, F.ceil(period_num / 3).cast("int")).otherwise(
                period_num
            ),
        )
        .withColumn("part", F.when(is_monthly, period_num % 3 + 1).otherwise(0))
    )
    quarter_value, *month_values = (
        F.avg(F.when(F.col("part") == part, F.col("value"))) for part in range(4)
    )
    return (
        bucketed.groupBy(*POINT_KEYS)
        .agg(
            F.coalesce(quarter_value, sum(month_values) / 3).alias("value"),
            F.when(quarter_value.isNotNull(), "quarter")
            .otherwise("months")
            .alias("basis"),
        )
        .filter(F.col("value").isNotNull())
    )


def compute_growth_rates(points: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year percent change; null if the base is missing or 0."""

    def percent_change(quarters: int) -> Column:
        base = lag_quarters("value", quarters)
        return F.try_divide(100 * (F.col("value") - base), F.abs(base))

    return points.select(
        *POINT_KEYS,
        "value",
        percent_change(1).alias("qoq_pct"),
        percent_change(4).alias("yoy_pct"),
    )


def compute_sector_growth_index(
    points: DataFrame, catalog: DataFrame, signed_share: float = 0.05
) -> DataFrame:
    """Compute a chained index per measure and sector from the mean quarterly change of its series.

    Each series is compared only with its own previous quarter, so series entering or leaving a group
    do not shift the index. Series with no label or no catalog entry are grouped under a null label.

    When ``basis`` is ``ratio``, ``change`` is the geometric mean percent growth of the series that
    are positive in both quarters, and the index starts at 100. Ratios are not meaningful for a measure
    with more than ``signed_share`` of its points at or below zero, such as a rate. In that case
    ``change`` is the mean difference in the measure's unit, and the index is its cumulative sum from 0.

    A quarter with no comparable series breaks the chain and resets the index. ``base_year`` and
    ``base_quarter`` identify the base period of the current chain.
    """
    group_cols = ["measure", "sector"]
    value = F.col("value")
    previous = F.col("previous")
    is_signed = F.col("signed")

    def summarize_change(change: Column) -> Column:
        counts = F.count(change).alias("n_series"), F.count_if(change > 0).alias(
            "n_rising"
        )
        return F.struct(*counts, F.avg(change).alias("step"))

    measure_window = Window.partitionBy("measure")
    quarterly_changes = (
        points.withColumn("previous", lag_quarters("value", 1))
        .join(catalog.select("series_id", *group_cols), "series_id", "left")
        .groupBy(*group_cols, "year", "quarter", "tick")
        .agg(
            F.count("*").alias("n_points"),
            F.count_if(value <= 0).alias("n_signed"),
            summarize_change(value - previous).alias("differences"),
            summarize_change(F.log(value) - F.log(previous)).alias("ratios"),
        )
        .withColumn(
            "signed",
            F.sum("n_signed").over(measure_window)
            / F.sum("n_points").over(measure_window)
            > signed_share,
        )
        .withColumn(
            "chosen", F.when(is_signed, F.col("differences")).otherwise(F.col("ratios"))
        )
        .select(*group_cols, "year", "quarter", "tick", "signed", "chosen.*")
        .filter(F.col("n_series") > 0)
    )
    chain_id = F.col("tick") - F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("tick")
    )
    chain_window = Window.partitionBy(*group_cols, "chain").orderBy("tick")
    cumulative_change = F.sum("step").over(chain_window)
    base_index = F.min("tick").over(chain_window) - 1
    return quarterly_changes.withColumn("chain", chain_id).select(
        *group_cols,
        "year",
        "quarter",
        "n_series",
        "n_rising",
        F.when(is_signed, "difference").otherwise("ratio").alias("basis"),
        F.when(is_signed, F.col("step"))
        .otherwise(100 * F.expm1("step"))
        .alias("change"),
        F.when(is_signed, cumulative_change)
        .otherwise(100 * F.exp(cumulative_change))
        .alias("index_value"),
        year_from_index(base_index).alias("base_year"),
        quarter_from_index(base_index).alias("base_quarter"),
    )


def rolling_mean(points: DataFrame, quarters: int = 4) -> DataFrame:
    """Compute the mean over a trailing window of calendar quarters. Missing quarters reduce ``n_points``."""
    trailing_window = ordered_series_window().rangeBetween(1 - quarters, 0)
    return points.select(
        *POINT_KEYS,
        "value",
        F.count("*").over(trailing_window).cast("int").alias("n_points"),
        F.avg("value").over(trailing_window).alias("rolling_mean"),
    )


def find_gaps(points: DataFrame) -> DataFrame:
    """Return the ranges of missing quarters between consecutive points of each series."""
    candidate_gaps = points.select(
        "series_id",
        (F.col("tick") + 1).alias("first"),
        (F.lead("tick").over(ordered_series_window()) - 1).alias("last"),
    )
    return candidate_gaps.filter(F.col("first") <= F.col("last")).select(
        "series_id",
        year_from_index("first").alias("from_year"),
        quarter_from_index("first").alias("from_quarter"),
        year_from_index("last").alias("to_year"),
        quarter_from_index("last").alias("to_quarter"),
        (F.col("last") - F.col("first") + 1).alias("n_missing"),
    )


def fill_gaps(points: DataFrame, max_missing: int = 4) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_missing`` quarters, flagging added points as ``filled``."""
    quarter_index = F.col("tick")
    value = F.col("value")
    span = F.col("span")
    step = F.col("step")
    segments = points.withColumns(
        {
            "span": F.lead(quarter_index).over(ordered_series_window()) - quarter_index,
            "rise": F.lead(value).over(ordered_series_window()) - value,
        }
    )
    last_step = F.when(span <= max_missing + 1, span - 1).otherwise(0)
    return segments.withColumn(
        "step", F.explode(F.sequence(F.lit(0), last_step))
    ).select(
        "series_id",
        year_from_index(quarter_index + step).alias("year"),
        quarter_from_index(quarter_index + step).alias("quarter"),
        F.when(step == 0, value)
        .otherwise(value + F.col("rise") * step / span)
        .alias("value"),
        (step > 0).alias("filled"),
    )


def rebase(points: DataFrame, base_year: int = 2017) -> DataFrame:
    """Index each series to ``base_year`` = 100, dropping series without four positive points that year."""
    base_year_value = F.when(
        (F.col("year") == base_year) & (F.col("value") > 0), F.col("value")
    )
    has_complete_base = F.count(base_year_value).over(series_window()) == len(QUARTERS)
    return (
        points.withColumn(
            "base",
            F.when(has_complete_base, F.avg(base_year_value).over(series_window())),
        )
        .filter(F.col("base").isNotNull())
        .select(
            *POINT_KEYS, (100 * F.col("value") / F.col("base")).alias("index_value")
        )
    )


def detect_outliers(
    points: DataFrame, threshold: float = 3.5, min_points: int = 8
) -> DataFrame:
    """Return points whose absolute modified z-score (from the series' median and MAD) exceeds ``threshold``."""
    deviation = F.col("value") - F.col("median_value")
    return (
        points.withColumn("n_points", F.count("*").over(series_window()))
        .withColumn("median_value", F.median("value").over(series_window()))
        .withColumn("mad", F.median(F.abs(deviation)).over(series_window()))
        .withColumn("score", F.try_divide(NORMAL_QUARTILE * deviation, "mad"))
        .filter((F.col("n_points") >= min_points) & (F.abs("score") > threshold))
        .select(*POINT_KEYS, "value", "median_value", "mad", "score")
    )


def adjust_for_seasonality(points: DataFrame) -> DataFrame:
    """Seasonally adjust each series using classical additive decomposition.

    Subtracts each quarter's mean deviation from the trend, a centred four-quarter moving average.
    A series is dropped if any quarter of the year has no trend estimate.
    """
    value = F.col("value")
    is_contiguous = (
        F.lead("tick", 2).over(ordered_series_window())
        - F.lag("tick", 2).over(ordered_series_window())
        == 4
    )
    inner_sum, outer_sum = (
        F.sum(value).over(ordered_series_window().rowsBetween(-radius, radius))
        for radius in (1, 2)
    )
    detrended = points.withColumn(
        "residual", F.when(is_contiguous, value - (inner_sum + outer_sum) / 8)
    )
    seasonal_effects = [
        F.avg(F.when(F.col("quarter") == quarter, F.col("residual"))).over(
            series_window()
        )
        for quarter in (1, 2, 3, 4)
    ]
    mean_effect = sum(F.col("effects")[index] for index in range(4)) / 4
    return (
        detrended.withColumn("effects", F.array(*seasonal_effects))
        .withColumn("seasonal", F.element_at("effects", F.col("quarter")) - mean_effect)
        .filter(F.col("seasonal").isNotNull())
        .select(
            *POINT_KEYS,
            value,
            "seasonal",
            (value - F.col("seasonal")).alias("adjusted"),
        )
    )
