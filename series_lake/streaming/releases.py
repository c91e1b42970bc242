"""Streaming jobs that process the lines of incoming series files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from series_lake import schemas
from series_lake.operators.revisions import FEED_CELL_KEYS
from series_lake.operators.series_files import (
    parse_all_releases,
    filter_with_year_and_period,
)
from series_lake.sources.keyed_table import KeyedTable
from series_lake.sources.tables import read_table
from series_lake.streaming.job import StreamJob

_RELEASES_SCHEMA = f"feed string, ingest_date date, line_no bigint, {schemas.OBSERVATIONS}, footnote string"
_LATEST_VALUES_SCHEMA = (
    "feed string, series_id string, year int, period string, value double, ingest_date date, "
    "line_no bigint, first_seen date"
)


class ReleaseLogJob(StreamJob):
    """Appends the observations of every snapshot to one table, partitioned by ingest date.

    The file sink logs the files of each micro-batch, so output is exactly-once across restarts.
    """

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        writer = self._checkpointed(parse_all_releases(lines)).format("parquet")
        return writer.partitionBy("ingest_date").option(
            "path", f"{self.folder}/releases"
        )

    def read(self) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/releases", _RELEASES_SCHEMA)


class LatestValuesJob(StreamJob):
    """Maintains each cell's latest published value, even if snapshots arrive out of order.

    There are as many cells as observations, so they are kept in the table instead of the state store.
    """

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return self._on_update(lines, self._upsert)

    def read(self) -> DataFrame:
        return self._values().read().drop("line_no")

    def _upsert(self, lines: DataFrame, batch_id: int) -> None:
        cells = filter_with_year_and_period(parse_all_releases(lines)).withColumn(
            "first_seen", F.col("ingest_date")
        )
        self._values().upsert(_get_latest_per_cell(cells), batch_id, merged=True)

    def _values(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/values",
            _LATEST_VALUES_SCHEMA,
            _get_latest_per_cell,
        )


def _get_latest_per_cell(rows: DataFrame) -> DataFrame:
    cells = rows.groupBy(*FEED_CELL_KEYS).agg(
        F.max(F.struct("ingest_date", "line_no", "value")).alias("latest"),
        F.min("first_seen").alias("first_seen"),
    )
    return cells.select(
        *FEED_CELL_KEYS,
        "latest.value",
        "latest.ingest_date",
        "latest.line_no",
        "first_seen",
    )
