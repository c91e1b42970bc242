"""Detect peaks and troughs in quarterly series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from series_lake.operators.quarterly import POINT_KEYS, ordered_series_window


def find_turning_points(points: DataFrame, radius: int = 2) -> DataFrame:
    """Find the alternating peaks and troughs in each run of consecutive quarters.

    A candidate is strictly above, or strictly below, the ``radius`` points on either side. Among
    consecutive candidates of the same kind, only the most extreme is kept; ties go to the earliest.
    ``phase_quarters`` and ``phase_change`` are the duration and change since the run's previous turning point.
    """
    value, kind = F.col("value"), F.col("kind")
    run_window = Window.partitionBy("series_id", "run").orderBy("tick")
    neighbours = [
        F.lag("value", offset).over(run_window)
        for offset in range(-radius, radius + 1)
        if offset
    ]
    extremum_kind = F.when(value > F.greatest(*neighbours), "peak").when(
        value < F.least(*neighbours), "trough"
    )
    candidates = (
        points.withColumn(
            "run", F.col("tick") - F.row_number().over(ordered_series_window())
        )
        .withColumn(
            "kind",
            F.when(
                neighbours[0].isNotNull() & neighbours[-1].isNotNull(), extremum_kind
            ),
        )
        .filter(kind.isNotNull())
    )
    sort_key = F.when(kind == "peak", -value).otherwise(value)
    streak_window = Window.partitionBy("series_id", "run", "streak").orderBy(
        sort_key, "tick"
    )
    turning_points = (
        candidates.withColumn("turns", kind != F.lag("kind").over(run_window))
        .withColumn("streak", F.count_if("turns").over(run_window))
        .withColumn("place", F.row_number().over(streak_window))
        .filter(F.col("place") == 1)
    )
    return turning_points.select(
        *POINT_KEYS,
        "kind",
        "value",
        (F.col("tick") - F.lag("tick").over(run_window))
        .cast("int")
        .alias("phase_quarters"),
        (value - F.lag("value").over(run_window)).alias("phase_change"),
    )
