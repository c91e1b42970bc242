"""Tests that streaming job results are independent of arrival order, batching and restarts."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from series_lake import schemas
from series_lake.queries.expected import build_expected_sql
from series_lake.session import ROCKSDB_STATE_STORE_CONF
from series_lake.streaming.best_year import BestYearJob
from series_lake.streaming.fetch_alerts import FetchAlertsJob
from series_lake.streaming.ingest_runs import IngestRunsJob
from series_lake.streaming.landing import (
    REQUIRED_FILES,
    ReadySnapshotsJob,
    UnrecordedObjectsJob,
)
from series_lake.streaming.manifest import ManifestJob
from series_lake.streaming.releases import LatestValuesJob, ReleaseLogJob
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_executed_plan,
    january,
    key,
    make_line_rows,
    run_sql,
)

STORE_URI = "lake://landing-dev/"
START_TIME = datetime(2026, 1, 1, 23, 53)
ONE_MICROSECOND = timedelta(microseconds=1)

JOBS = {
    "stream_series_lines": (ReleaseLogJob, [], ["series_lines"]),
    "stream_latest_values": (LatestValuesJob, [], ["series_lines"]),
    "stream_manifest": (ManifestJob, [], ["manifest_log"]),
    "stream_ready_snapshots": (ReadySnapshotsJob, [], ["landing_objects"]),
    "stream_best_year": (BestYearJob, [], ["observations"]),
    "stream_fetch_alerts": (FetchAlertsJob, [], ["http_responses"]),
    "stream_unrecorded_objects": (
        UnrecordedObjectsJob,
        [STORE_URI],
        ["landing_objects", "manifest_log"],
    ),
    "stream_ingest_runs": (IngestRunsJob, [], ["manifest_log"]),
}


class StreamInputDir:
    """Input directory for one table's Parquet file stream."""

    def __init__(self, spark, parent_dir, table_name):
        self.folder = parent_dir / table_name
        self.schema = schemas.DATASETS[table_name]
        self.folder.mkdir()
        self.stream = spark.readStream.schema(self.schema).parquet(str(self.folder))

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(rows, self.schema), self.folder / f"{file_index}.parquet"
        )


def minutes_after_start(minutes):
    return START_TIME + timedelta(minutes=minutes)


def write(seq, object_key, timestamp):
    return seq, STORE_URI + object_key, "SUCCESS", None, "dev", timestamp.isoformat()


def delete_checkpoint_commit(job_dir, batch_id):
    """Simulate a crash after a batch's output is written but before it is committed to the checkpoint."""
    for file_name in (f"{batch_id}", f".{batch_id}.crc"):
        (job_dir / "checkpoint" / "commits" / file_name).unlink()


def test_latest_values_reads_first_batch_without_shuffle_and_applies_later_updates(
    spark, tmp_path
):
    job = LatestValuesJob(spark, str(tmp_path / "job"))
    source = StreamInputDir(spark, tmp_path, "series_lines")
    # Synthetic lines: duplicate cells, an unparseable value, and lines missing a year or period.
    older_lines = ["A 2020 Q01 1", "B 2020 Q01 2", "C 2020 Q01 3"]
    newer_lines = [
        "A 2020 Q01 5",
        "A 2020 Q01 4",
        "B 2020 Q01 -",
        "D - Q01 6",
        "E 2020",
        "",
        None,
    ]
    source.deliver(
        make_line_rows(
            {key("f", 2): older_lines, key("f", 3): newer_lines, None: older_lines}
        )
        * 2
    )

    def make_row(series_id, value, day, first_day):
        return "f/", series_id, 2020, "Q01", value, january(day), january(first_day)

    for _ in range(2):
        latest_df = job.catch_up(source.stream)
        assert_same_rows(
            latest_df,
            [
                make_row("A", 4.0, 3, 2),
                make_row("B", None, 3, 2),
                make_row("C", 3.0, 2, 2),
            ],
        )
        assert "Exchange" not in get_executed_plan(latest_df)
        delete_checkpoint_commit(tmp_path / "job", 0)

    source.deliver(
        make_line_rows({key("f", 1): ["A 2020 Q01 9"], key("f", 4): ["C 2020 Q01 7"]})
    )
    assert_same_rows(
        job.catch_up(source.stream),
        [make_row("A", 4.0, 3, 1), make_row("B", None, 3, 2), make_row("C", 7.0, 4, 2)],
    )


def test_latest_values_handles_header_only_first_batch(spark, tmp_path):
    job = LatestValuesJob(spark, str(tmp_path / "job"))
    source = StreamInputDir(spark, tmp_path, "series_lines")
    initial_df = job.read()
    source.deliver(make_line_rows({key("f", 1): ["series_id year period value"]}))
    assert initial_df.isEmpty() and job.catch_up(source.stream).isEmpty()
    source.deliver(make_line_rows({key("f", 2): ["A 2020 Q01 1"]}))
    latest_df = job.catch_up(source.stream)
    assert_same_rows(latest_df, [("f/", "A", 2020, "Q01", 1.0, january(2), january(2))])
    assert latest_df.schema == initial_df.schema


def test_best_year_reverts_after_negative_value_with_rocksdb_state_store(
    spark, tmp_path, set_conf
):
    for conf_entry in ROCKSDB_STATE_STORE_CONF.items():
        set_conf(*conf_entry)
    job = BestYearJob(spark, str(tmp_path / "job"))
    source = StreamInputDir(spark, tmp_path, "observations")
    source.deliver(
        [(None, "Q01", 2019, 2.0), (None, "Q01", 2020, 3.0), ("B", "Q01", None, None)]
    )
    assert_same_rows(
        job.catch_up(source.stream), [(None, 2020, 3.0), ("B", None, None)]
    )
    source.deliver([(None, "Q02", 2020, -2.0)])
    assert_same_rows(
        job.catch_up(source.stream), [(None, 2019, 2.0), ("B", None, None)]
    )


def test_ready_snapshot_is_emitted_exactly_once_when_last_file_arrives(spark, tmp_path):
    job = ReadySnapshotsJob(spark, str(tmp_path / "job"))
    source = StreamInputDir(spark, tmp_path, "landing_objects")
    file_names = REQUIRED_FILES["directory"]
    late_row, *other_rows = [
        (key("f", 1, name), 5, None, minutes_after_start(-i))
        for i, name in enumerate(file_names)
    ]
    source.deliver(
        [
            *other_rows,
            other_rows[0],
            (key("f", 1, "population.json"), 0, None, START_TIME),
        ]
    )
    assert job.catch_up(source.stream).isEmpty()

    for _ in range(2):
        source.deliver([late_row])
        assert_same_rows(
            job.catch_up(source.stream),
            [("f/", january(1), "directory", START_TIME, 20)],
        )
        delete_checkpoint_commit(tmp_path / "job", 1)
    assert pq.read_table(tmp_path / "job" / "announcements").num_rows == 1


@pytest.mark.parametrize(
    ("name", "counted"),
    [
        ("stream_manifest", "true"),
        (
            "stream_ready_snapshots",
            "object_key LIKE '%ingest_dt=____/__/__/pr.class' AND size_bytes > 0",
        ),
        ("stream_fetch_alerts", "body IS NULL"),
    ],
)
def test_heavily_duplicated_row_is_pre_deduplicated_before_state_store(
    spark, data_root, tmp_path, name, counted
):
    job_cls, _, (table_name,) = JOBS[name]
    job = job_cls(spark, str(tmp_path / "job"))
    source = StreamInputDir(spark, tmp_path, table_name)
    data_dir = str(data_root / "sf0.001")
    rows = run_sql(data_dir, f"FROM {table_name}")[1]
    (duplicate_row,) = run_sql(data_dir, f"FROM {table_name} WHERE {counted} LIMIT 1")[
        1
    ]
    source.deliver([*set(rows), *[duplicate_row] * 30_000])

    query = job.writer(source.stream).trigger(availableNow=True).start()
    query.awaitTermination()
    (dedupe_op,) = (
        op
        for op in query.recentProgress[0].stateOperators
        if op.operatorName == "dedupe"
    )
    assert 0 < dedupe_op.customMetrics["numDroppedDuplicateRows"] < 30
    assert_same_rows(job.read(), run_sql(data_dir, build_expected_sql(name))[1])


def test_unrecorded_objects_matches_writes_by_event_time_not_arrival_time(
    spark, tmp_path
):
    job = UnrecordedObjectsJob(spark, str(tmp_path / "job"), STORE_URI)
    objects, writes = (
        StreamInputDir(spark, tmp_path, table)
        for table in ("landing_objects", "manifest_log")
    )
    write_times = {
        "at once": [START_TIME - ONE_MICROSECOND, START_TIME],
        "just in time": [minutes_after_start(5), minutes_after_start(6)],
        "around the window": [
            START_TIME - ONE_MICROSECOND,
            minutes_after_start(5) + ONE_MICROSECOND,
        ],
        "never": [],
    }
    objects.deliver([(object_key, 1, None, START_TIME) for object_key in write_times])
    assert job.catch_up(objects.stream, writes.stream).count() == len(write_times)

    writes.deliver(
        [
            write(0, object_key, ts)
            for object_key in write_times
            for ts in write_times[object_key]
        ]
    )
    unrecorded_df = job.catch_up(objects.stream, writes.stream)
    assert_same_rows(
        unrecorded_df, [("around the window", START_TIME, 1), ("never", START_TIME, 1)]
    )


def test_late_write_merges_two_ingest_runs_across_midnight(spark, tmp_path):
    job = IngestRunsJob(spark, str(tmp_path / "job"))
    source = StreamInputDir(spark, tmp_path, "manifest_log")
    write_times = [
        minutes_after_start(0),
        minutes_after_start(10),
        minutes_after_start(15) + ONE_MICROSECOND,
    ]
    writes = [write(seq, key("f", 1), ts) for seq, ts in enumerate(write_times)]
    source.deliver(writes)
    assert job.catch_up(source.stream).count() == 3

    source.deliver([writes[0], write(3, key("f", 2), minutes_after_start(5))])
    assert_same_rows(
        job.catch_up(source.stream).drop("feed_path"),
        [
            (write_times[0], write_times[1], 3, 2),
            (write_times[2], write_times[2], 1, 1),
        ],
    )


def test_ingest_runs_batch_reads_only_affected_day_partitions(spark, tmp_path):
    job = IngestRunsJob(spark, str(tmp_path / "job"))
    source = StreamInputDir(spark, tmp_path, "manifest_log")
    write_times = [START_TIME + timedelta(days=day) for day in range(3)]
    source.deliver([write(seq, key("f", 1), ts) for seq, ts in enumerate(write_times)])
    job.catch_up(source.stream)
    _, middle_day_file, _ = sorted(tmp_path.glob("job/writes/*/*/*.parquet"))
    # Corrupt the file so that any attempt to read it fails.
    middle_day_file.write_bytes(b"no parquet")

    source.deliver(
        [write(3, key("f", 1), write_times[0]), write(4, key("f", 1), write_times[2])]
    )
    assert_same_rows(
        job.catch_up(source.stream).select("started_at", "n_writes"),
        zip(write_times, (2, 1, 2)),
    )
