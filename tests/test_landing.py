"""Tests for landing zone, manifest and fetch log health checks. All data is synthetic."""

from datetime import datetime

from series_lake import schemas
from series_lake.operators import fetch_log, landing_health, manifest
from series_lake.plans import housekeeping
from tests.support import assert_same_rows, make_df, january, key

STORE_URI = "lake://landing-dev/"
LANDED_AT = datetime(2026, 1, 2, 6, 0, 0, 900_000)


def make_inventory_df(spark, keys):
    return make_df(
        spark,
        [(object_key, 10, None, LANDED_AT) for object_key in keys],
        schemas.LANDING_OBJECTS,
    )


def log(spark, writes):
    """Build a manifest log from ``(seq, source_path, updated_at)`` tuples, recording ``seq`` in ``notes``."""
    rows = [
        (seq, path, None, f"write {seq}", None, updated_at)
        for seq, path, updated_at in writes
    ]
    return make_df(spark, rows, schemas.MANIFEST_LOG)


def test_latest_snapshots_include_partial_dates_and_report_undated_feeds(spark, lake):
    keys = [
        *(key("a", 1), key("a", 2), key("a", 2, "nested/x"), "a/ingest_dt=2026/01/02x"),
        *(
            key("short", 1),
            "short/ingest_dt=2026/02/x",
            "undated/ingest_dt=2026/13/01/x",
            "manual/x",
        ),
    ]
    result_df = housekeeping.find_latest_snapshots(make_inventory_df(spark, keys), lake)
    assert_same_rows(
        result_df.select("prefix", "n_objects", "n_bytes"),
        [("a/ingest_dt=2026/01/02/", 2, 20), ("short/ingest_dt=2026/02/01/", 0, 0)],
    )
    problems_df = spark.read.parquet(lake.table("problems/snapshots"))
    assert_same_rows(problems_df, [("undated/", "no_dated_folder")])


def test_file_is_expected_when_present_in_more_than_half_of_snapshots(spark):
    days_by_file = {"b": [1, 2, 3], "B": [1, 2, 3], "half": [1, 2], "late": [2, 3, 4]}
    keys = [key("f", day, name) for name, days in days_by_file.items() for day in days]
    assert_same_rows(
        landing_health.find_incomplete_snapshots(make_inventory_df(spark, keys)),
        [
            ("f/", january(1), 3, 1, "late", False),
            ("f/", january(4), 1, 2, "B,b", True),
        ],
    )


def test_freshness_is_measured_against_latest_snapshot_across_all_feeds(spark):
    keys = [
        *(key("f", day) for day in (1, 5, 8)),
        key("dropped", 10),
        "never/ingest_dt=2027/x",
    ]
    feeds_df = make_df(spark, [("f/",), ("never/",)], "feed string")
    assert_same_rows(
        landing_health.compute_feed_freshness(feeds_df, make_inventory_df(spark, keys)),
        [
            ("f/", 3, january(1), january(8), 2, 7, 3),
            ("never/", 0, None, None, None, None, None),
        ],
    )


def test_object_without_etag_counts_as_neither_changed_nor_duplicate(spark):
    metadata_by_day = {
        1: (5, "a"),
        3: (5, "a"),
        4: (5, None),
        5: (6, None),
        6: (6, "b"),
        7: (6, "c"),
    }
    rows = [
        (key("f", day, "x"), size, etag, LANDED_AT)
        for day, (size, etag) in metadata_by_day.items()
    ]
    result_df = landing_health.compute_storage_usage(
        make_df(spark, rows, schemas.LANDING_OBJECTS)
    )
    assert_same_rows(result_df, [("f/", "x", 6, 33, 2, january(7), 5)])


def test_retention_keeps_recent_and_weekly_snapshots_and_lists_expired_keys(
    spark, lake
):
    # 4 and 11 January 2026 are Sundays.
    expected_actions = {
        2: "expire",
        4: "keep_weekly",
        5: "expire",
        11: "keep_recent",
        20: "keep_recent",
    }
    inventory_df = make_inventory_df(
        spark, [*(key("f", day) for day in expected_actions), "f/ingest_dt=2026/01/02x"]
    )
    plan_df = housekeeping.plan_expiry(inventory_df, lake, keep_recent=2)
    assert {
        row.ingest_date.day: row.action for row in plan_df.collect()
    } == expected_actions
    expired_df = spark.read.parquet(lake.table(housekeeping.EXPIRED_KEYS_TABLE))
    assert_same_rows(expired_df, [(key("f", 2),), (key("f", 5),)])


def test_last_write_wins_regardless_of_batching_or_duplicates(spark, lake):
    writes = [
        (1, "late", "2026-01-02T06:00:00.5"),
        (8, "late", "2026-01-02T06:00:00.25"),
        (9, "late", "9999 unreadable"),
        (2, "tie", "2026-01-02T06:00:00.0"),
        (7, "tie", "2026-01-02T06:00:00"),
        (3, "timeless", "unknown"),
        (4, "timeless", None),
    ]
    for n_batches in (3, 1):
        manifest_df = housekeeping.replay_manifest_log(
            log(spark, writes * 2), lake, n_batches
        )
        assert_same_rows(
            manifest_df.select("source_path", "notes"),
            [("late", "write 1"), ("tie", "write 7"), ("timeless", "write 4")],
        )


def test_reconcile_classifies_each_mismatch_type(spark):
    writes = [
        (1, f"{STORE_URI}fine", "2026-01-02T06:00:00.9"),
        (2, f"{STORE_URI}early", "2026-01-02T06:00:00"),
        (3, f"{STORE_URI}timeless", None),
        (4, f"{STORE_URI}gone", None),
        (5, "lake://landing-test/elsewhere", "2026-01-03T00:00:00"),
    ]
    inventory_df = make_inventory_df(spark, ["fine", "early", "timeless", "elsewhere"])
    assert_same_rows(
        manifest.reconcile_objects(inventory_df, log(spark, writes), STORE_URI).select(
            "object_key", "problem"
        ),
        [
            ("early", "outdated"),
            ("timeless", "outdated"),
            ("gone", "missing_object"),
            ("elsewhere", "unrecorded"),
        ],
    )


def test_manifest_repair_is_idempotent(spark, lake):
    recorded_key = key("f", 2, "known")
    unrecorded_key = key("f", 2, "missed")
    lake.manifest_table(spark).upsert(log(spark, [(1, STORE_URI + recorded_key, None)]))
    inventory_df = make_inventory_df(
        spark, [recorded_key, unrecorded_key, "f/ingest_dt=latest/x"]
    )
    for expect_added in (True, False):
        assert_same_rows(
            housekeeping.repair_manifest(inventory_df, lake),
            [
                (STORE_URI + recorded_key, None, "write 1", None, None, False),
                (
                    STORE_URI + unrecorded_key,
                    "SUCCESS",
                    "repair",
                    "dev",
                    "2026-01-02T06:00:00",
                    expect_added,
                ),
            ],
        )


def test_fetch_reliability_deduplicates_attempts_and_computes_exact_percentile(spark):
    attempts = [(f"x://A.example/{n}", 1, n, 200) for n in range(1, 19)]
    attempts += [
        ("x://a.example/second", 1, 19, None),
        ("x://a.example/second", 2, None, 200),
    ]
    attempts += [("x://a.example/fifth", 5, 20, 200), ("no host", 1, None, 304)]
    rows = [
        (url, january(4), attempt, LANDED_AT, elapsed_ms, status, None, None)
        for url, attempt, elapsed_ms, status in attempts * 2
    ]
    assert_same_rows(
        fetch_log.compute_fetch_reliability(
            make_df(spark, rows, schemas.HTTP_RESPONSES)
        ).drop("run_date"),
        [("a.example", 21, 1, 20, 1, 1, 19), (None, 1, 1, 1, 1, 0, None)],
    )
