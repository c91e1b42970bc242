"""Maintain the current manifest from a stream of writes that may be late or redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from series_lake.operators.manifest import ENTRY_COLUMNS, latest_write_agg
from series_lake.operators.redelivery import deduplicate_by_keys
from series_lake.streaming.job import StreamJob, UpsertTable

_MANIFEST_ENTRIES_SCHEMA = (
    "source_path string, status string, notes string, env string, updated_at string, "
    "n_writes bigint"
)


class ManifestJob(StreamJob):
    """Maintains the latest write and the distinct write count for each source path."""

    def writer(self, writes: DataFrame) -> DataStreamWriter:
        entries = (
            deduplicate_by_keys(writes, "seq")
            .groupBy("source_path")
            .agg(latest_write_agg().alias("write"), F.count("*").alias("n_writes"))
            .select("source_path", "write.*", "n_writes")
            .select(*ENTRY_COLUMNS, "n_writes")
        )
        return self._on_update(entries, self._entries().upsert)

    def read(self) -> DataFrame:
        return self._entries().read()

    def _entries(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.folder}/entries",
            _MANIFEST_ENTRIES_SCHEMA,
            "source_path",
        )
