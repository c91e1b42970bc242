"""Top-N selection and exact, skew-resistant ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from series_lake.execution import prepare_lookup, materialize
from series_lake.operators.observations import filter_valid_observations


def top_n_rows(df: DataFrame, n: int, *sort_cols: Column) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top ``n``."""
    # With a single partition, the generated ids are consecutive and start at zero.
    top_rows = (
        df.orderBy(*sort_cols).limit(n).coalesce(1).sortWithinPartitions(*sort_cols)
    )
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )


def rank_descending(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    unique: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Add ``position``, the descending rank within the group, and ``n_peers``, the group size.

    A window partitioned by group would sort a large group in a single task. Instead, the data is
    range-partitioned evenly in rank order and each partition is ranked locally. A small lookup with
    one row per partition and group then supplies the rank offsets. The ``unique`` column lets tied
    rows be split across partitions. The group and value columns must not be null.
    """
    sort_cols = [*group_cols, F.desc(value_col), unique]
    # Materialize both the input and the partitioning: a recomputed floating-point sum could differ
    # in its last bit and cross a partition boundary, and the boundaries come from sampling.
    range_partitioned = materialize(df).repartitionByRange(
        *([n_partitions] if n_partitions else []), *sort_cols
    )
    with_partition_id = materialize(
        range_partitioned.withColumn("slice", F.spark_partition_id())
    )
    local_window = Window.partitionBy(*group_cols, "slice").orderBy(F.desc(value_col))
    ranked = with_partition_id.withColumn("local_rank", F.rank().over(local_window))

    partition_stats = ranked.groupBy(*group_cols, "slice").agg(
        F.count("*").alias("n_rows"),
        F.min(value_col).alias("lowest"),
        F.max("local_rank").alias("lowest_rank"),
    )
    group_window = Window.partitionBy(*group_cols)
    ordered_window = group_window.orderBy("slice")
    partition_stats = partition_stats.withColumn(
        "before", F.sum("n_rows").over(ordered_window) - F.col("n_rows")
    )
    # Ties that span a partition boundary take their rank from the partition where they start.
    tie_start = F.min(F.col("before") + F.col("lowest_rank")).over(
        Window.partitionBy(*group_cols, "lowest")
    )
    offsets = partition_stats.withColumn("tie_start", tie_start).select(
        *group_cols,
        "slice",
        "before",
        F.lag("lowest").over(ordered_window).alias("carried_value"),
        F.lag("tie_start").over(ordered_window).alias("carried_position"),
        F.sum("n_rows").over(group_window).alias("n_peers"),
    )
    position = F.when(
        F.col(value_col) == F.col("carried_value"), F.col("carried_position")
    ).otherwise(F.col("before") + F.col("local_rank"))
    return ranked.join(prepare_lookup(offsets), [*group_cols, "slice"]).select(
        *df.columns, position.alias("position"), "n_peers"
    )


def rank_series_in_year(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank each series' yearly total among the series of the same measure."""
    measures = catalog.filter(F.col("measure").isNotNull()).select(
        "series_id", "measure"
    )
    totals = (
        filter_valid_observations(observations)
        .groupBy("series_id", "year")
        .agg(F.sum("value").alias("year_sum"))
        .join(measures, "series_id")
        .select("series_id", "year", "measure", "year_sum")
    )
    return rank_descending(totals, ["measure", "year"], "year_sum", unique="series_id")
