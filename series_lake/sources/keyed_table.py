"""Merge-on-read upserts for plain Parquet: changes are appended on write and merged on read."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from series_lake.sources.folders import Folder
from series_lake.sources.tables import empty_table


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key. Concurrent writers are not supported.

    ``merge`` reduces rows to one per key. It must be commutative, associative and idempotent, so
    that batches can arrive late or be replayed after a restart, and the cost of an upsert depends
    only on the size of its batch.

    Once the read cost of the changes exceeds that of the base, both are compacted into the base of
    a new generation. Earlier generations remain for active readers until the store's retention
    policy deletes them. A base without changes is already deduplicated and is read without merging.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    min_compaction_bytes: int = 64 << 20

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, merged: bool = False
    ) -> None:
        """Upsert a batch into the table. Batches with many rows per key should be merged first.

        Streaming callers pass ``batch_id`` so that a replayed batch overwrites its own files.
        If ``merged`` is also set, the table's first batch is written directly as its base.
        """
        generation = self._generation(self._current())
        base_dir = generation / "base"
        changes_dir = generation / "changes"
        if batch_id is None:
            df.write.mode("append").parquet(changes_dir.path)
        else:
            batch_partition = f"batch={batch_id}"
            is_base = merged and (
                not generation.exists() or (base_dir / batch_partition).exists()
            )
            target_dir = base_dir if is_base else changes_dir
            df.write.mode("overwrite").parquet((target_dir / batch_partition).path)
        if changes_dir.read_cost() > max(
            base_dir.read_cost(), self.min_compaction_bytes
        ):
            self.compact()

    def read(
        self, keys_df: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``keys_df`` on a subset of the key columns.

        ``where`` is pushed down to the scan, before the merge. It must not keep a stale row while
        filtering out the row that superseded it.
        """
        generation = self._generation(self._current())
        has_changes = (generation / "changes").exists()
        # Scanning only the base excludes any changes that are written concurrently.
        source_dir = generation if has_changes else generation / "base"
        if source_dir.exists():
            reader = self.spark.read.schema(self.schema).option(
                "recursiveFileLookup", True
            )
            df = reader.parquet(source_dir.path)
        else:
            df = empty_table(self.spark, self.schema)
        if where is not None:
            df = df.filter(where)
        if keys_df is not None:
            join_condition = [
                df[key].eqNullSafe(keys_df[key]) for key in keys_df.columns
            ]
            df = df.join(keys_df, join_condition, "left_semi")
        return self.merge(df) if has_changes else df

    def compact(self) -> None:
        """Compact the current rows into a new generation. Readers switch to it once it is complete."""
        next_generation = self._generation(self._current() + 1)
        self.read().write.mode("overwrite").parquet((next_generation / "base").path)
        next_generation.mark_complete()

    def _current(self) -> int:
        generation_ids = map(
            int, Folder(self.spark, self.path).partition_values("generation")
        )
        complete_ids = (
            n
            for n in sorted(generation_ids, reverse=True)
            if self._generation(n).is_complete()
        )
        return next(complete_ids, 0)

    def _generation(self, generation_id: int) -> Folder:
        return Folder(self.spark, f"{self.path}/generation={generation_id}")
