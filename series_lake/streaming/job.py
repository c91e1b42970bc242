"""Checkpointed base class and upsert sink shared by the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from series_lake.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in ``folder`` and resumes on restart."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer from its input streams without starting it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result of all micro-batches processed so far."""

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        self.writer(*streams).trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def _checkpointed(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )

    def _on_update(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        return (
            self._checkpointed(stream).outputMode("update").foreachBatch(process_batch)
        )


class UpsertTable:
    """A streaming sink table that keeps the row from the latest micro-batch for each key.

    Upserts are idempotent: a batch replayed after a restart writes the same rows with the same
    batch ID.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, *keys: str):
        def get_latest_per_key(df: DataFrame) -> DataFrame:
            row_number = F.row_number().over(
                Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
            )
            return df.withColumn("place", row_number).filter("place = 1").drop("place")

        self._table = KeyedTable(
            spark, path, f"{schema}, batch_id bigint", get_latest_per_key
        )

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the rows changed by a micro-batch. ``updates`` must have one row per key."""
        self._table.upsert(
            updates.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    def read(self, key_filter: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a DataFrame with a subset of the key columns."""
        return self._table.read(key_filter).drop("batch_id")
