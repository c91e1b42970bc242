"""Tests for year-partitioned tables, keyed tables and merging recent releases."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from series_lake import schemas
from series_lake.plans import merge
from series_lake.plans.compaction import compact_table
from series_lake.sources import journal
from series_lake.sources.keyed_table import KeyedTable
from series_lake.sources.tables import read_table, write_yearly_table
from tests.support import (
    NAN,
    assert_same_rows,
    get_executed_plan,
    make_df,
    january,
    observations,
    read_files,
)

RELEASE_SCHEMA = (
    f"feed string, ingest_date date, line_no bigint, {schemas.OBSERVATIONS}"
)
STORED_ROWS = [
    ("A", "Q01", 2020, 1.0),
    ("A", "Q01", 2024, 2.0),
    ("A", "Q01", 2024, 3.0),
    ("A", "Q02", 2024, NAN),
    (None, None, 2024, 4.0),
    ("A", "Q01", None, 5.0),
]
CHANGE_ROWS = [
    ("z/", january(1), 9, "A", "Q01", 2024, 6.0),
    ("a/", january(2), 9, "A", "Q01", 2024, 7.0),
    ("b/", january(2), 1, "A", "Q01", 2024, 8.0),
    ("b/", january(2), 2, "A", "Q01", 2024, None),
    ("b/", january(2), 3, "B", "Q01", 2025, 9.0),
    ("b/", january(2), 4, "A", "Q01", None, 0.0),
]
MERGED_ROWS = [
    STORED_ROWS[0],
    *STORED_ROWS[3:],
    ("A", "Q01", 2024, None),
    ("B", "Q01", 2025, 9.0),
]


def test_overwrite_drops_stale_year_partitions_and_preserves_types(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    path = str(tmp_path / "table")
    for rows in (STORED_ROWS, STORED_ROWS[1:], []):
        stored_df = write_yearly_table(observations(spark, rows), path)
        assert_same_rows(stored_df, rows)
        assert stored_df.dtypes == observations(spark, []).dtypes


def test_year_filter_prunes_partitions(spark, tmp_path):
    stored_df = write_yearly_table(
        observations(spark, STORED_ROWS), str(tmp_path / "table")
    )
    assert "PartitionFilters: [isnotnull(year" in get_executed_plan(
        stored_df.filter("year = 2020")
    )


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "table")
    write_yearly_table(observations(spark, STORED_ROWS), path)
    original_files = read_files(Path(path, "year=2020"))

    merged_df = merge.merge_release(make_df(spark, CHANGE_ROWS, RELEASE_SCHEMA), path)
    origins = ["kept"] * 4 + ["updated", "inserted"]
    assert_same_rows(
        merged_df, [(*row, origin) for row, origin in zip(MERGED_ROWS, origins)]
    )
    assert_same_rows(read_table(spark, path, schemas.OBSERVATIONS), MERGED_ROWS)

    merge.merge_release(make_df(spark, CHANGE_ROWS, RELEASE_SCHEMA), path)
    assert_same_rows(read_table(spark, path, schemas.OBSERVATIONS), MERGED_ROWS)
    assert read_files(Path(path, "year=2020")) == original_files


def test_interrupted_merge_recovers_deleted_partition_on_retry(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "table")
    write_yearly_table(observations(spark, STORED_ROWS), path)

    def delete_partition_and_fail(rows, table):
        shutil.rmtree(tmp_path / "table" / "year=2024")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(journal, "replace_years", delete_partition_and_fail)
        merge.merge_release(make_df(spark, CHANGE_ROWS, RELEASE_SCHEMA), path)
    merge.merge_release(make_df(spark, CHANGE_ROWS, RELEASE_SCHEMA), path)
    assert_same_rows(read_table(spark, path, schemas.OBSERVATIONS), MERGED_ROWS)


def test_interrupted_merge_is_discarded_when_table_is_rebuilt(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "table")
    write_yearly_table(observations(spark, STORED_ROWS), path)

    def raise_interrupted(rows, table):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(journal, "replace_years", raise_interrupted)
        merge.merge_release(make_df(spark, CHANGE_ROWS, RELEASE_SCHEMA), path)
    rebuilt_rows = [("C", "Q01", 2024, 1.0)]
    write_yearly_table(observations(spark, rebuilt_rows), path)
    merge.merge_release(make_df(spark, [], RELEASE_SCHEMA), path)
    assert_same_rows(read_table(spark, path, schemas.OBSERVATIONS), rebuilt_rows)


def highest(rows):
    return rows.groupBy("id").agg(F.max("n").alias("n"))


def test_keyed_table_is_unchanged_by_replayed_upserts_and_compaction(spark, tmp_path):
    schema = "id string, n int"
    table = KeyedTable(
        spark, str(tmp_path / "table"), schema, highest, min_compaction_bytes=0
    )
    assert table.read().isEmpty()
    batches = [[("a", 2), (None, 1)], [("a", 1), ("b", 5), (None, 3)]]
    for batch in batches * 2:
        table.upsert(make_df(spark, batch, schema))

    assert (tmp_path / "table" / "generation=1" / "_COMPLETE").exists()
    assert_same_rows(table.read(), [("a", 2), ("b", 5), (None, 3)])
    keys_df = make_df(spark, [("b",), (None,)], "id string")
    assert_same_rows(table.read(keys_df), [("b", 5), (None, 3)])


def test_keyed_table_ignores_incomplete_compaction(spark, tmp_path):
    schema = "id string, n int"
    table = KeyedTable(spark, str(tmp_path), schema, highest)
    table.upsert(make_df(spark, [("a", 1), ("b", 2)], schema))
    make_df(spark, [("a", 1)], schema).write.parquet(
        str(tmp_path / "generation=1" / "base")
    )

    table.upsert(make_df(spark, [("c", 3)], schema))
    assert_same_rows(table.read(), [("a", 1), ("b", 2), ("c", 3)])
    table.compact()
    assert_same_rows(table.read(), [("a", 1), ("b", 2), ("c", 3)])


def test_keyed_table_skips_merge_for_premerged_first_batch_or_compacted_base(
    spark, tmp_path
):
    schema = "id string, n int"
    table = KeyedTable(spark, str(tmp_path), schema, highest, min_compaction_bytes=0)
    table.upsert(make_df(spark, [("a", 2), (None, 1)], schema), 0, merged=True)
    assert not (
        tmp_path / "generation=1"
    ).exists() and "Exchange" not in get_executed_plan(table.read())
    assert_same_rows(table.read(make_df(spark, [(None,)], "id string")), [(None, 1)])
    assert_same_rows(table.read(where=F.col("id") == "a"), [("a", 2)])

    table.upsert(make_df(spark, [(None, 3)], schema), 1, merged=True)
    assert_same_rows(table.read(), [("a", 2), (None, 3)])
    table.compact()
    assert "Exchange" not in get_executed_plan(table.read())
    table.upsert(make_df(spark, [(None, 3)], schema), 1, merged=True)
    assert_same_rows(table.read(), [("a", 2), (None, 3)])


@pytest.mark.parametrize("batch_id", [None, 0])
def test_keyed_table_merges_duplicate_keys_in_first_batch(spark, tmp_path, batch_id):
    schema = "id string, n int"
    table = KeyedTable(spark, str(tmp_path), schema, highest)
    table.upsert(
        make_df(spark, [("a", 1), ("a", 2), (None, 1), (None, 1)], schema), batch_id
    )
    assert_same_rows(table.read(), [("a", 2), (None, 1)])


def test_compaction_writes_full_files_sorted_by_series_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    table_dir = tmp_path / "table"
    ids = [*"hhhhhhabZé😀", None, None]
    years = [2020, 2024, 2024, None]
    values = [NAN, None, *map(float, range(9))]
    rows = [
        (rng.choice(ids), "Q01", rng.choice(years), rng.choice(values))
        for _ in range(400)
    ]
    observations(spark, rows).repartition(8).write.partitionBy("year").parquet(
        str(table_dir)
    )

    def delete_partition_and_fail(*args):
        shutil.rmtree(table_dir / "year=2024")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(journal, "replace_year_files", delete_partition_and_fail)
        compact_table(spark, str(table_dir), 25)
    file_stats = compact_table(spark, str(table_dir), 30).orderBy("file_no").collect()

    assert_same_rows(read_table(spark, str(table_dir), schemas.OBSERVATIONS), rows)
    for year in set(years):
        sorted_ids = sorted(
            (row[0] for row in rows if row[2] == year),
            key=lambda series_id: (series_id is None, series_id),
        )
        expected = [
            sorted_ids[start : start + 30] for start in range(0, len(sorted_ids), 30)
        ]
        files = table_dir.glob(f"year={year or '__HIVE_DEFAULT_PARTITION__'}/*.parquet")
        assert_same_rows(
            [pq.ParquetFile(file).read()["series_id"].to_pylist() for file in files],
            expected,
        )
        assert [(f.n_rows, f.first_id) for f in file_stats if f.year == year] == [
            (len(chunk), chunk[0]) for chunk in expected
        ]
