"""Test data quality checks and revision tracking. The malformed lines are synthetic."""

from series_lake import schemas
from series_lake.operators import quality, revisions
from series_lake.plans import curation
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_df,
    january,
    key,
    make_line_rows,
    observations,
    make_quarterly_rows,
)

RECENT_FILE_NAME = "pr.data.0.Current"
RELEASES = {
    key("f", 1): [
        "BACK 2020 Q01 1",
        "EDIT 2020 Q01 10 P",
        "BLANK 2020 Q01 -",
        "NAN 2020 Q01 NaN",
    ],
    key("f", 2, "pr.class"): ["no history file on this day"],
    key("f", 3): [
        "EDIT 2020 Q01 10",
        "BLANK 2020 Q01",
        "NAN 2020 Q01 nan",
        "GONE 2020 Q01 -",
    ],
    key("f", 5): [
        "BACK 2020 Q01 1",
        "EDIT 2020 Q01 10",
        "EDIT 2020 Q01 12 R",
        "BLANK 2020 Q01 ...",
        "NAN 2020 Q01 NaN",
        "UNDATED n/a Q01 1",
    ],
    key("lone", 5): ["ONLY 2020 Q01 1"],
}


def lines(spark, files):
    return make_df(spark, make_line_rows(files), schemas.FILE_LINES)


def test_invalid_lines_are_quarantined_with_first_failure_reason(spark, lake):
    reason_by_line = {
        " series_id year": "not_data",
        "\ufeffseries_id year": "not_data",
        "\u00a0": "not_data",
        "A n/a Q01 ": "short",
        "A n/a Q9 -": "bad_year",
        "A 2020 M14 -": "bad_period",
        "A 2020 A01 -Inf": "bad_value",
    }
    files = {
        key("f", 1, RECENT_FILE_NAME): [
            "A 2020.5 M13 1 P",
            "series_id year",
            "",
            " \t",
            *reason_by_line,
        ],
        key("f", 1, "pr.txt"): ["# prose is not checked"],
    }
    valid_df, quarantined_df = curation.quarantine_lines(lines(spark, files), lake)
    assert_same_rows(quarantined_df.select("line", "reason"), reason_by_line.items())
    assert_same_rows(
        valid_df, [(key("f", 1, RECENT_FILE_NAME), 1, "A", "M13", 2020, 1.0, "P")]
    )


def test_audit_flags_row_count_drop_over_ten_percent(spark):
    malformed_lines = ["# note", "A", "A", "B 2020 Q01 NaN"]
    files = {
        key("f", 1): malformed_lines + [f"C {year} Q01 1" for year in range(7)],
        key("f", 2): ["C 2020 Q01 1"] * 9,
        key("f", 4): ["series_id year period value"],
    }
    assert_same_rows(
        quality.audit_series_files(lines(spark, files)).drop("feed"),
        [
            (january(1), 11, 10, 3, 2, 2, 1, None, False),
            (january(2), 9, 9, 1, 0, 0, 8, 10, False),
            (january(4), 1, 0, 0, 0, 0, 0, 9, True),
        ],
    )


def test_recent_file_is_reconciled_with_history_file_in_same_snapshot(spark):
    files = {
        key("f", 1): [
            "OLD 1990 Q01 1",
            "SAME 2025 Q01 1.0",
            "EDIT 2025 Q01 1",
            "LOST 2025 Q01 3",
        ],
        key("f", 1, RECENT_FILE_NAME): [
            "SAME 2025 Q01 9",
            "SAME 2025 Q01 1",
            "EDIT 2025 Q01 -",
            "NEW 2025 Q01 2",
        ],
        key("f", 2, RECENT_FILE_NAME): ["ALONE 2025 Q01 1"],
    }
    mismatches_df = quality.check_recent_files(lines(spark, files))
    assert_same_rows(
        mismatches_df.select("series_id", "recent_value", "history_value", "problem"),
        [
            ("EDIT", None, 1.0, "differs"),
            ("NEW", 2.0, None, "not_in_history"),
            ("LOST", None, 3.0, "not_in_recent"),
        ],
    )


def test_recent_year_range_ignores_outlier_years_and_detects_missing_latest_year(spark):
    recent_lines = ["A 201 Q01 1", "A 2024 Q01 1", "B 2024 Q01 1", "A 9999 Q01 1"]
    files = {
        key("f", 1): [*recent_lines, "A 1990 Q01 1", "A 2023 Q01 1", "A 2025 Q01 1"],
        key("f", 1, RECENT_FILE_NAME): recent_lines,
    }
    mismatches_df = quality.check_recent_files(lines(spark, files))
    assert_same_rows(mismatches_df.select("year", "problem"), [(2025, "not_in_recent")])


def test_dedupe_flags_conflicts_and_quarantines_null_keys(spark, lake):
    null_key_rows = [
        (None, "Q01", 2020, 1.0),
        ("A", None, 2020, 1.0),
        ("A", "Q01", None, 1.0),
    ]
    values_by_period = {
        "Q01": [1.0, 1.0, 4.0],
        "Q02": [0.0, -0.0, INF],
        "Q03": [NAN, None],
    }
    rows = [
        ("A", period, 2020, value)
        for period, values in values_by_period.items()
        for value in values
    ]
    deduplicated_df, quarantined_df = curation.dedupe_table(
        observations(spark, rows + null_key_rows), lake
    )
    assert_same_rows(
        deduplicated_df.drop("series_id", "year"),
        [("Q01", 2.0, 3, True), ("Q02", 0.0, 3, False), ("Q03", None, 2, False)],
    )
    assert_same_rows(quarantined_df, null_key_rows)


def test_annual_row_check_requires_all_four_quarters(spark):
    rows = make_quarterly_rows("A", 2020, [1, 2, 3, 4] * 2 + [1, 2, 3])
    rows += [("A", "Q05", 2020, 2.55), ("A", "Q05", 2021, 2.0), ("A", "Q05", 2022, 9.0)]
    assert_same_rows(
        quality.check_annual_rows(observations(spark, rows)),
        [("A", 2021, 2.0, 2.5, -0.5)],
    )


def test_catalog_checks_skip_retired_series(spark):
    last_years = {
        "a": 2024,
        "b": 2024,
        "c": 2023,
        "typo": 9999,
        "stopped": 2019,
        "retired": 2000,
    }
    rows = [(name, "Q01", year, 1.0) for name, year in last_years.items()]
    rows += [
        ("stopped", "Q01", 2024, None),
        ("blank", "Q01", 2024, NAN),
        ("A", None, None, 1.0),
    ]
    catalog_rows = [
        (name, "f/", None, None, None, "a" if name.startswith("retired") else None)
        for name in (*last_years, "blank", "unused", "retired unused")
    ]
    observations_df = observations(spark, rows)
    catalog_df = make_df(spark, catalog_rows, schemas.SERIES_CATALOG)
    assert_same_rows(
        quality.check_catalog_coverage(observations_df, catalog_df),
        [
            ("A", "uncatalogued", 1, 1),
            ("blank", "no_values", 1, 0),
            ("unused", "no_values", 0, 0),
        ],
    )
    assert_same_rows(
        quality.find_stale_series(observations_df, catalog_df),
        [("stopped", "f/", 2019, 2024, 5)],
    )


def test_diff_compares_numerically_and_distinguishes_missing_rows_from_nulls(spark):
    assert_same_rows(
        revisions.diff_latest_snapshots(lines(spark, RELEASES)).drop(
            "feed", "year", "period"
        ),
        [
            ("BACK", "added", None, 1.0),
            ("EDIT", "revised", 10.0, 12.0),
            ("GONE", "removed", None, None),
        ],
    )


def test_history_starts_new_version_after_update_or_reinsert(spark, lake):
    history_df = curation.build_revision_history(lines(spark, RELEASES), lake)
    assert_same_rows(
        history_df.drop("feed", "year", "period"),
        [
            ("BACK", 1, 1.0, january(1), january(3)),
            ("BACK", 2, 1.0, january(5), None),
            ("EDIT", 1, 10.0, january(1), january(5)),
            ("EDIT", 2, 12.0, january(5), None),
            ("BLANK", 1, None, january(1), None),
            ("NAN", 1, NAN, january(1), None),
            ("GONE", 1, None, january(3), january(5)),
            ("ONLY", 1, 1.0, january(5), None),
        ],
    )


def test_revision_bias_is_grouped_by_preliminary_flag(spark):
    assert_same_rows(
        revisions.compute_revision_bias(lines(spark, RELEASES)),
        [
            ("f/", True, 1, 1, 0, 20.0, 20.0, 20.0),
            ("f/", False, 1, 0, 0, None, 0.0, 0.0),
        ],
    )


def test_median_revision_is_robust_to_single_outlier(spark):
    values_by_day = {1: [100] * 6, 2: [98, 99, 1e9, 100, 100, 100]}
    files = {
        key("f", day): [
            f"S{n} 2025 Q01 {value}" for n, value in enumerate(values_by_day[day])
        ]
        for day in values_by_day
    }
    assert (
        revisions.compute_revision_bias(lines(spark, files)).first().median_revision_pct
        == -1
    )
