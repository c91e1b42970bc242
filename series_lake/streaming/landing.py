"""Streaming jobs that process objects arriving in the landing store."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from series_lake.functions.keys import HISTORY_FILE, POPULATION_FILE, RECENT_FILE
from series_lake.functions.times import time_bucket
from series_lake.operators.manifest import filter_writes_by_store
from series_lake.operators.redelivery import deduplicate_by_keys
from series_lake.operators.snapshots import parse_snapshot_keys
from series_lake.streaming.job import StreamJob, UpsertTable

# The files that a snapshot of each kind needs before reports can be built from it.
REQUIRED_FILES = {
    "directory": ("pr.class", RECENT_FILE, HISTORY_FILE, "pr.series"),
    "api": (POPULATION_FILE,),
}

_READY_SNAPSHOTS_SCHEMA = (
    "feed string, ingest_date date, kind string, ready_at timestamp_ntz, n_bytes bigint"
)
_OBJECT_STATUS_SCHEMA = "object_key string, last_modified timestamp_ntz, size_bytes bigint, recorded boolean"


class ReadySnapshotsJob(StreamJob):
    """Emits a snapshot in the micro-batch in which its last required, non-empty file arrives.

    Redelivered objects are deduplicated first, so a complete snapshot is never updated again and
    is emitted only once.
    """

    def writer(self, objects: DataFrame) -> DataStreamWriter:
        kind = F.coalesce(
            *(
                F.when(F.col("name").isin(*names), kind)
                for kind, names in REQUIRED_FILES.items()
            )
        )
        n_required = F.coalesce(
            *(
                F.when(F.col("kind") == kind, len(names))
                for kind, names in REQUIRED_FILES.items()
            )
        )
        required_objects = (
            parse_snapshot_keys(objects.filter(F.col("size_bytes") > 0))
            .select(
                "object_key",
                "feed",
                "ingest_date",
                "last_modified",
                "size_bytes",
                kind.alias("kind"),
            )
            .filter(F.col("kind").isNotNull())
        )
        ready_snapshots = (
            deduplicate_by_keys(required_objects, "object_key")
            .groupBy("feed", "ingest_date", "kind")
            .agg(
                F.max("last_modified").alias("ready_at"),
                F.sum("size_bytes").alias("n_bytes"),
                F.count("*").alias("n_files"),
            )
            .filter(F.col("n_files") == n_required)
            .drop("n_files")
        )
        return self._on_update(ready_snapshots, self._announcements().upsert)

    def read(self) -> DataFrame:
        return self._announcements().read()

    def _announcements(self) -> UpsertTable:
        path = f"{self.folder}/announcements"
        return UpsertTable(
            self.spark, path, _READY_SNAPSHOTS_SCHEMA, "feed", "ingest_date", "kind"
        )


@dataclass(frozen=True)
class UnrecordedObjectsJob(StreamJob):
    """Finds objects in the store at ``address`` with no manifest write within ``grace`` of landing.

    A stream-stream outer join would require a watermark and therefore drop late writes. Instead,
    events are bucketed into time slots of length ``grace``. A write within the grace period falls
    in the object's slot or the next one, so it is enough to track the last write in the former and
    the first in the latter. State per slot is constant regardless of how often a path is written,
    and a late-arriving write can still mark an object as recorded.
    """

    address: str
    grace: timedelta = timedelta(minutes=5)

    def writer(self, objects: DataFrame, writes: DataFrame) -> DataStreamWriter:
        landed_at = F.col("last_modified")
        written_at = F.col("written_at")
        bucketed_objects = objects.select(
            "object_key",
            time_bucket(landed_at, self.grace).alias("slot"),
            landed_at,
            "size_bytes",
        )
        bucketed_writes = (
            filter_writes_by_store(writes, self.address)
            .filter(written_at.isNotNull())
            .withColumn("slots_back", F.explode(F.lit([0, 1])))
            .withColumn(
                "slot", time_bucket(written_at, self.grace) - F.col("slots_back")
            )
        )
        is_recorded = (F.col("last_in_slot") >= landed_at) | (
            F.col("first_in_next") <= landed_at + F.lit(self.grace)
        )
        object_statuses = (
            bucketed_objects.unionByName(bucketed_writes, allowMissingColumns=True)
            .groupBy("object_key", "slot")
            .agg(
                F.max(landed_at).alias("last_modified"),
                F.max_by("size_bytes", landed_at).alias("size_bytes"),
                F.max(F.when(F.col("slots_back") == 0, written_at)).alias(
                    "last_in_slot"
                ),
                F.min(F.when(F.col("slots_back") == 1, written_at)).alias(
                    "first_in_next"
                ),
            )
            .filter(landed_at.isNotNull())
            .select(
                "object_key",
                landed_at,
                "size_bytes",
                is_recorded.eqNullSafe(True).alias("recorded"),
            )
        )
        return self._on_update(object_statuses, self._verdicts().upsert)

    def read(self) -> DataFrame:
        return self._verdicts().read().filter(~F.col("recorded")).drop("recorded")

    def _verdicts(self) -> UpsertTable:
        path = f"{self.folder}/verdicts"
        return UpsertTable(
            self.spark, path, _OBJECT_STATUS_SCHEMA, "object_key", "last_modified"
        )
