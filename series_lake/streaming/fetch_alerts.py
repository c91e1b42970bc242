"""Streaming job that flags source hosts with frequently failing fetch attempts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from series_lake.operators.fetch_log import compute_failure_windows
from series_lake.streaming.job import StreamJob, UpsertTable

_ALERT_WINDOWS_SCHEMA = "host string, window_start timestamp_ntz, n_requests bigint, n_failed bigint, alert boolean"


class FetchAlertsJob(StreamJob):
    """Counts requests and failures per host in 10-minute windows, deduplicating redelivered attempts."""

    def writer(self, responses_df: DataFrame) -> DataStreamWriter:
        return self._on_update(
            compute_failure_windows(responses_df), self._windows().upsert
        )

    def read(self) -> DataFrame:
        return self._windows().read()

    def _windows(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.folder}/windows",
            _ALERT_WINDOWS_SCHEMA,
            "host",
            "window_start",
        )
