"""Run the streaming jobs on a data directory's tables until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from series_lake.execution import new_scratch_path
from series_lake.operators.series_files import file_chunk_key
from series_lake.plans.lake import get_store_address
from series_lake.sources.datasets import stream_dataset
from series_lake.streaming.best_year import BestYearJob
from series_lake.streaming.fetch_alerts import FetchAlertsJob
from series_lake.streaming.ingest_runs import IngestRunsJob
from series_lake.streaming.landing import ReadySnapshotsJob, UnrecordedObjectsJob
from series_lake.streaming.manifest import ManifestJob
from series_lake.streaming.releases import LatestValuesJob, ReleaseLogJob


def stream_series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse series files as they land and append them to a table of all releases."""
    job = ReleaseLogJob(spark, new_scratch_path(spark, "releases"))
    return job.catch_up(
        stream_dataset(spark, data_dir, "series_lines", spread_by=file_chunk_key())
    )


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest published value of each observation, handling out-of-order snapshots."""
    job = LatestValuesJob(spark, new_scratch_path(spark, "latest-values"))
    return job.catch_up(stream_dataset(spark, data_dir, "series_lines"))


def stream_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current manifest, handling late and redelivered writes."""
    job = ManifestJob(spark, new_scratch_path(spark, "manifest"))
    return job.catch_up(stream_dataset(spark, data_dir, "manifest_log"))


def stream_ready_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each snapshot once all its required files have landed."""
    job = ReadySnapshotsJob(spark, new_scratch_path(spark, "ready-snapshots"))
    return job.catch_up(stream_dataset(spark, data_dir, "landing_objects"))


def stream_best_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the best-year report as observations arrive."""
    job = BestYearJob(spark, new_scratch_path(spark, "best-year"))
    return job.catch_up(stream_dataset(spark, data_dir, "observations"))


def stream_fetch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a source host fails repeatedly within a ten-minute window."""
    job = FetchAlertsJob(spark, new_scratch_path(spark, "fetch-alerts"))
    return job.catch_up(stream_dataset(spark, data_dir, "http_responses"))


def stream_unrecorded_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landed objects that were not recorded in the manifest within five minutes."""
    job = UnrecordedObjectsJob(
        spark, new_scratch_path(spark, "unrecorded"), get_store_address()
    )
    return job.catch_up(
        stream_dataset(spark, data_dir, "landing_objects"),
        stream_dataset(spark, data_dir, "manifest_log"),
    )


def stream_ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize manifest writes into ingest runs per feed, reporting duration and reruns."""
    job = IngestRunsJob(spark, new_scratch_path(spark, "ingest-runs"))
    return job.catch_up(stream_dataset(spark, data_dir, "manifest_log"))
