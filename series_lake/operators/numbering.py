"""Assign consecutive row numbers without shuffling each group into a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from series_lake.execution import materialize_as_table

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID above them.
_ROW_ID_BITS = 33


def assign_row_numbers(
    df: DataFrame, group_key: Column, *order_cols: Column
) -> DataFrame:
    """Materialize ``df`` and return each row as the struct ``row`` with its zero-based ``number`` in its group.

    Numbers follow the existing partition order, then ``order_cols`` within each partition, so
    range-partitioned rows get their rank. Each task numbers its own rows, and the cumulative sum
    uses only one count per group and task. The IDs are materialized with the rows, so a task retry
    cannot produce duplicate numbers.
    """
    rows_with_ids = df.sortWithinPartitions(group_key, *order_cols).select(
        F.struct("*").alias("row"),
        group_key.alias("group"),
        F.monotonically_increasing_id().alias("serial"),
    )
    materialized = materialize_as_table(rows_with_ids, "numbered").withColumn(
        "task", F.shiftright("serial", _ROW_ID_BITS)
    )
    partition_stats = materialized.groupBy("group", "task").agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    n_preceding = F.sum("size").over(
        Window.partitionBy("group").orderBy("task")
    ) - F.col("size")
    offsets = materialize_as_table(
        partition_stats.select(
            "group", "task", (n_preceding - F.col("first")).alias("shift")
        ),
        "shifts",
    )
    return materialized.join(offsets, ["group", "task"]).select(
        "row", (F.col("serial") + F.col("shift")).alias("number")
    )
