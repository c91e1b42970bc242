"""Sessionize the stream of manifest writes into ingest runs per feed."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from series_lake.execution import materialize, broadcast_if_small
from series_lake.functions.keys import extract_feed
from series_lake.functions.times import read_time, time_bucket
from series_lake.sources.keyed_table import KeyedTable
from series_lake.streaming.job import StreamJob

_WRITES_SCHEMA = "feed_path string, slot bigint, seq bigint, source_path string"
_RUNS_SCHEMA = (
    "feed_path string, started_at timestamp_ntz, ended_at timestamp_ntz, n_writes bigint, "
    "n_paths bigint"
)
_SPAN_COLUMNS = ["feed_path", "started_at", "ended_at"]


@dataclass(frozen=True)
class IngestRunsJob(StreamJob):
    """Maintains one row per ingest run: consecutive writes to a feed at most ``max_gap`` apart.

    Streaming session windows would drop late writes and cannot count distinct paths. Instead,
    writes are bucketed into time slots of length ``max_gap``. All writes in a slot belong to the
    same run, so only slots need merging, regardless of how many writes a feed has. Each micro-batch
    extends or merges stored runs. Counts are recomputed only for the changed runs, using the stored
    writes in their day partitions.
    """

    max_gap: timedelta = timedelta(minutes=5)

    def writer(self, writes: DataFrame) -> DataStreamWriter:
        parsed_writes = writes.select(
            extract_feed(F.col("source_path")).alias("feed_path"),
            read_time(F.col("updated_at")).alias("written_at"),
            "seq",
            "source_path",
        ).dropna()
        bucketed_writes = parsed_writes.withColumn(
            "slot", time_bucket(F.col("written_at"), self.max_gap)
        )
        return self._on_update(bucketed_writes, self._update_runs)

    def read(self) -> DataFrame:
        return self._runs().read()

    def _update_runs(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        min_ts, max_ts = batch.agg(
            F.min("written_at").cast("string"), F.max("written_at").cast("string")
        ).first()
        if min_ts is None:
            return
        self._store_writes(batch, batch_id)

        new_spans = batch.groupBy("feed_path", "slot").agg(
            F.min("written_at").alias("started_at"),
            F.max("written_at").alias("ended_at"),
        )
        min_ts, max_ts = (F.lit(ts).cast("timestamp_ntz") for ts in (min_ts, max_ts))
        gap = F.lit(self.max_gap)
        is_within_gap = (F.col("ended_at") >= min_ts - gap) & (
            F.col("started_at") <= max_ts + gap
        )
        existing_spans = self._runs().read(
            batch.select("feed_path").distinct(), is_within_gap
        )
        spans = existing_spans.select(
            *_SPAN_COLUMNS, F.lit(False).alias("is_new")
        ).union(new_spans.select(*_SPAN_COLUMNS, F.lit(True)))
        first_slot, last_slot = (
            time_bucket(F.col(name), self.max_gap)
            for name in ("started_at", "ended_at")
        )
        changed_run_slots = materialize(
            _merge_spans(spans, self.max_gap)
            .filter("is_new")
            .select(
                *_SPAN_COLUMNS,
                F.explode(F.sequence(first_slot, last_slot)).alias("slot"),
            )
        )

        updated_runs = (
            self._writes_around(changed_run_slots)
            .join(broadcast_if_small(changed_run_slots), ["feed_path", "slot"])
            .distinct()
            .groupBy(*_SPAN_COLUMNS)
            .agg(
                F.count("*").alias("n_writes"),
                F.count_distinct("source_path").alias("n_paths"),
            )
        )
        self._runs().upsert(updated_runs, batch_id)

    def _day(self) -> Column:
        return F.floor(F.col("slot") / max(timedelta(days=1) // self.max_gap, 1))

    def _store_writes(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's writes idempotently: a replayed batch overwrites its own partitions."""
        output_df = batch.drop("written_at").withColumns(
            {"day": self._day(), "batch": F.lit(batch_id)}
        )
        writer = (
            output_df.hint("rebalance", "day")
            .write.partitionBy("day", "batch")
            .mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{self.folder}/writes"
        )

    def _writes_around(self, slots: DataFrame) -> DataFrame:
        """Read the stored writes in the range of ``slots``, listing only those slots' day partitions."""
        days, min_slot, max_slot = slots.agg(
            F.collect_set(self._day()), F.min("slot"), F.max("slot")
        ).first()
        reader = self.spark.read.schema(_WRITES_SCHEMA).option(
            "recursiveFileLookup", True
        )
        writes = reader.parquet(*(f"{self.folder}/writes/day={day}" for day in days))
        return writes.filter(F.col("slot").between(min_slot, max_slot))

    def _runs(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/runs", _RUNS_SCHEMA, _drop_superseded_runs
        )


def _merge_spans(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge the spans of a feed that overlap or lie within ``max_gap`` of each other."""
    feed_window = Window.partitionBy("feed_path").orderBy("started_at", "is_new")
    prev_max_end = F.max("ended_at").over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_gap", F.col("started_at") > prev_max_end + F.lit(max_gap)
        )
        .withColumn("run", F.count_if("after_gap").over(feed_window))
        .groupBy("feed_path", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.bool_or("is_new").alias("is_new"),
        )
    )


def _drop_superseded_runs(runs: DataFrame) -> DataFrame:
    """Drop runs contained in another run. Runs only grow, so these are exactly the stale ones."""
    feed_window = Window.partitionBy("feed_path").orderBy(
        "started_at", F.desc("ended_at"), F.desc("n_writes")
    )
    prev_max_end = F.max("ended_at").over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_covered = (prev_max_end >= F.col("ended_at")).eqNullSafe(True)
    return (
        runs.withColumn("covered", is_covered).filter(~F.col("covered")).drop("covered")
    )
