"""Deduplicate rows that were delivered more than once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key in a static DataFrame or across a whole stream. Null keys compare equal.

    Spark deduplicates static data map-side before the shuffle, but sends all of a stream's duplicates
    to the single task that owns their key. To limit skew, streams are first deduplicated within each
    Arrow batch, so a row redelivered millions of times reaches that task only once per batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_names = [f"key{i}" for i in range(len(keys))]
        for batch in batches:
            indexed_keys = pa.table(
                [*batch.select(keys).columns, np.arange(len(batch))],
                [*key_names, "row"],
            )
            first_indices = indexed_keys.group_by(
                key_names, use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_indices["row_min"].to_numpy())

    pre_deduplicated = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return pre_deduplicated.dropDuplicates(list(keys))
