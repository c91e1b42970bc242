"""Tests that task count, rather than task size, grows with the input. Lines and their padding are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from series_lake import execution, schemas
from series_lake.models.revision_risk import predict_revisions
from series_lake.operators import quality, revisions
from series_lake.plans import curation, load, refresh
from series_lake.sources.datasets import read_dataset, stream_dataset
from series_lake.sources.listing import list_latest_objects
from series_lake.streaming.releases import ReleaseLogJob
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_executed_plan,
    january,
    key,
    make_line_rows,
    write_files,
)

N_SERIES = 2000
OBJECT_KEYS = [key("f", 1), key("f", 2), key("f", 2, "pr.data.0.Current")]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write about 24 MB of lines in which each series has a different value in each file."""
    output_dir = tmp_path_factory.mktemp("padded")
    files = {
        object_key: [
            f"S{series} 2020 Q01 {value} P {'x' * 4000}" for series in range(N_SERIES)
        ]
        for value, object_key in enumerate(OBJECT_KEYS, start=1)
    }
    table = make_arrow_table(make_line_rows(files), schemas.FILE_LINES)
    pq.write_table(
        table,
        output_dir / "series_lines.parquet",
        row_group_size=50,
        compression="none",
        use_dictionary=False,
    )
    return str(output_dir)


@pytest.fixture(autouse=True)
def one_task_by_default(set_conf):
    """Simulate a table that is far too large for the session's default partition counts."""
    set_conf("spark.sql.files.minPartitionNum", "1")
    set_conf("spark.sql.shuffle.partitions", "1")


@pytest.fixture
def lines(spark, data_dir):
    return read_dataset(spark, data_dir, "series_lines")


def count_rows_by(df, group_col):
    return [
        row["count"]
        for row in df.select(group_col.alias("part")).groupBy("part").count().collect()
    ]


def assert_series_spread_across_tasks(df, rows_per_series=1):
    counts = count_rows_by(execution.materialize(df), F.spark_partition_id())
    assert sum(counts) == N_SERIES * rows_per_series and max(counts) < sum(counts) / 4


def test_quarantine_lines_uses_small_splits(lines, lake):
    counts = count_rows_by(
        curation.quarantine_lines(lines, lake).clean, F.input_file_name()
    )
    assert sum(counts) == len(OBJECT_KEYS) * N_SERIES and max(counts) < 0.6 * N_SERIES


def test_small_split_reads_inherit_session_conf_without_modifying_it(
    spark, tmp_path, set_conf
):
    Path(tmp_path, "series_lines.parquet").write_bytes(b"made up, and no Parquet file")
    set_conf("spark.sql.files.ignoreCorruptFiles", "true")
    original_conf = spark.conf.getAll
    lines = read_dataset(spark, str(tmp_path), "series_lines")
    assert lines.collect() == []
    assert lines.sparkSession is spark and spark.conf.getAll == original_conf
    assert not [
        view for view in spark.catalog.listTables("global_temp") if view.namespace
    ]


def test_predict_revisions_uses_small_tasks(lines):
    assert_series_spread_across_tasks(
        predict_revisions(revisions.build_cell_history(lines))
    )


def test_cell_history_uses_shuffled_hash_join_when_calendar_is_too_large_to_broadcast(
    lines, monkeypatch
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 0)
    plan = get_executed_plan(revisions.build_cell_history(lines))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_repartition_dense_falls_back_to_session_partition_count_when_size_is_unknown(
    spark,
):
    df = spark.createDataFrame(spark.sparkContext.parallelize([(1,), (2,)]), "id int")
    assert count_rows_by(
        execution.repartition_dense(df, df, "id"), F.spark_partition_id()
    ) == [2]


def test_check_recent_files_uses_small_tasks(lines):
    assert_series_spread_across_tasks(quality.check_recent_files(lines))


def test_revision_history_uses_small_tasks_and_one_shuffle(lines):
    assert_series_spread_across_tasks(
        revisions.revision_history(lines), rows_per_series=2
    )
    assert (
        get_executed_plan(revisions.revision_history(lines)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_diff_latest_snapshots_uses_small_tasks(lines):
    assert_series_spread_across_tasks(revisions.diff_latest_snapshots(lines))


def test_release_log_job_appends_in_small_splits(spark, data_dir, tmp_path):
    stream = stream_dataset(spark, data_dir, "series_lines")
    counts = count_rows_by(
        ReleaseLogJob(spark, str(tmp_path)).catch_up(stream), F.input_file_name()
    )
    assert sum(counts) == 2 * N_SERIES and max(counts) < 0.6 * N_SERIES
    assert stream.sparkSession is spark


def test_audit_series_files_aggregates_in_small_tasks(lines):
    audit_df = quality.audit_series_files(lines)
    *_, n_tasks, pre_shuffle_plan = re.split(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_executed_plan(audit_df)
    )
    assert int(n_tasks) > 4 and "Aggregate" not in pre_shuffle_plan
    assert [
        (row.n_rows, row.n_series, row.n_repeats) for row in audit_df.collect()
    ] == [(N_SERIES, N_SERIES, 0)] * 2


def test_revision_bias_uses_small_tasks_and_one_shuffle_by_cell(lines):
    bias_df = revisions.compute_revision_bias(lines)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*series_id.*, (\d+)\)", get_executed_plan(bias_df)
    )
    assert len(partition_counts) == 1 and int(partition_counts[0]) > 4
    assert [(row.n_raised, row.median_revision_pct) for row in bias_df.collect()] == [
        (N_SERIES, 100)
    ]


def count_last_shuffle_rows(df):
    node = df._jdf.queryExecution().executedPlan().executedPlan().plan()
    while node.nodeName() != "ShuffleQueryStage":
        node = node.children().head()
    return node.getRuntimeStatistics().rowCount().get()


@pytest.mark.parametrize("n_feeds", [1, 50])
def test_sketch_count_is_bounded_by_feeds_plus_tasks_and_large_feed_spans_tasks(
    spark, tmp_path, n_feeds
):
    n_series, n_tasks = N_SERIES // n_feeds, 6
    files = {
        key(f"f{feed}", day): [
            f"S{series} 2020 Q01 {day} P {'x' * 6000}" for series in range(n_series)
        ]
        for feed in range(n_feeds)
        for day in (1, 2)
    }
    table = make_arrow_table(make_line_rows(files), schemas.FILE_LINES)
    pq.write_table(
        table,
        tmp_path / "series_lines.parquet",
        compression="none",
        use_dictionary=False,
    )
    bias_df = revisions.compute_revision_bias(
        read_dataset(spark, str(tmp_path), "series_lines")
    )
    assert [(row.n_raised, row.median_revision_pct) for row in bias_df.collect()] == [
        (n_series, 100)
    ] * n_feeds
    assert n_tasks <= count_last_shuffle_rows(bias_df) < n_feeds + n_tasks


@pytest.fixture
def landed_rows(lake) -> list[tuple]:
    """Write about 24 MB of lines for one year, with incompressible IDs, plus a few edge cases to the landing zone."""
    rng = random.Random(0)
    ids = [rng.randbytes(6000).hex() for _ in range(N_SERIES)]
    edge_case_lines = [
        "series_id year period value",
        "",
        "A 2019 Q01 2",
        "A 2019 Q01 2",
        "B - Q01 3",
        "C",
    ]
    history_text = "\n".join(
        [*edge_case_lines, *(f"{series_id} 2020 Q01 1" for series_id in ids)]
    )
    write_files(lake.landing, {key("f", 1): history_text, key("empty", 1): ""})
    edge_case_rows = [
        ("A", "Q01", 2019, 2.0),
        ("A", "Q01", 2019, 2.0),
        ("B", "Q01", None, 3.0),
        ("C", None, None, None),
    ]
    return [*edge_case_rows, *((series_id, "Q01", 2020, 1.0) for series_id in ids)]


def test_load_observations_writes_in_small_tasks(spark, lake, landed_rows):
    stored_df = load.load_observations(
        list_latest_objects(spark, lake.landing), lake
    ).rows
    assert_same_rows(stored_df, [("f/", *row) for row in landed_rows])
    assert max(count_rows_by(stored_df, F.input_file_name())) < 0.6 * N_SERIES


def test_refresh_writes_observations_in_small_tasks_and_reports_all_rows(
    spark, lake, landed_rows
):
    write_files(
        lake.landing,
        {key("people", 1, "population.json"): '{"Year": 2019, "Population": 7}'},
    )
    original_conf = spark.conf.getAll
    reports = refresh.refresh_reports(
        spark, lake, january(1), population_feed="people/"
    )
    assert spark.conf.getAll == original_conf

    best_year_rows = [
        (series_id, 2020, 1.0) for series_id, _, year, _ in landed_rows if year == 2020
    ]
    assert_same_rows(
        reports.best_year,
        [*best_year_rows, ("A", 2019, 4.0), ("B", None, 3.0), ("C", None, None)],
    )
    assert_same_rows(
        reports.joined, [(*row, 7 if row[2] == 2019 else None) for row in landed_rows]
    )
    stored_df = spark.read.parquet(lake.table(load.OBSERVATIONS_TABLE))
    assert max(count_rows_by(stored_df, F.input_file_name())) < 0.6 * N_SERIES


@pytest.mark.parametrize(
    ("own", "within"), [(None, str(4 << 20)), ("128m", str(4 << 20)), ("16k", "16k")]
)
def test_dense_shuffles_caps_advisory_partition_size_and_restores_conf_on_error(
    spark, set_conf, own, within
):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if own:
        set_conf(conf_key, own)
    with pytest.raises(InterruptedError), execution.dense_shuffles(spark):
        assert spark.conf.get(conf_key) == within
        raise InterruptedError
    assert spark.conf.get(conf_key, None) == own
