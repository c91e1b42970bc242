"""Test parsing of series lines, population documents and listing pages. The malformed inputs are synthetic."""

import json

from series_lake import schemas
from series_lake.operators import listings, population_documents, snapshots
from series_lake.operators.series_files import parse_latest_release, parse_lines
from tests.support import NAN, assert_same_rows, make_df, january, key, make_line_rows

SERIES_LINE_CASES = {
    "series_id   \tyear\tperiod\t   value\tfootnote_codes": None,
    "\ufeffseries_id\tyear\tperiod\tvalue": None,
    "AAA001      \t2018\tQ01\t     1.5\t": ("AAA001", "Q01", 2018, 1.5, None),
    "aaa001 2019.7  Q02 NaN R further words": ("aaa001", "Q02", 2019, NAN, "R"),
    "BBB002\t201701010000\tQ01\t1,5": ("BBB002", "Q01", None, None, None),
    "CCC003\t2019\t": ("CCC003", None, 2019, None, None),
    "DDD004\t2020\tQ01\t\tR": ("DDD004", "Q01", 2020, None, None),
    "E\u00a0É\x0b2020\x0cM13 -4": ("E\u00a0É", "M13", 2020, -4.0, None),
    "series_id2 2020 A01 1": ("series_id2", "A01", 2020, 1.0, None),
    " FFF006\t2018\tQ01\t7.0": None,
    "Éa 2018 Q01 1": None,
    "# note": None,
    "": None,
}


def test_lines_are_parsed_leniently(spark):
    lines_df = make_df(
        spark, [(line,) for line in SERIES_LINE_CASES] * 2, "line string"
    )
    assert_same_rows(
        parse_lines(lines_df), [row for row in SERIES_LINE_CASES.values() if row] * 2
    )


def test_header_can_be_kept_as_a_row(spark):
    lines_df = make_df(spark, [("series_id year period value",)], "line string")
    assert_same_rows(
        parse_lines(lines_df, keep_header=True),
        [("series_id", "period", None, None, None)],
    )


def test_latest_release_does_not_fall_back_to_older_file(spark):
    files = {
        key("fresh", 1): ["OLD 2020 Q01 1"],
        key("fresh", 2): ["NEW 2020 Q01 2"],
        key("fresh", 2, "backup/pr.data.1.AllData"): ["COPY 2020 Q01 3"],
        "fresh/ingest_dt=2026/13/01/pr.data.1.AllData": ["IMPOSSIBLE 2020 Q01 4"],
        key("aborted", 1): ["STALE 2020 Q01 5"],
        key("aborted", 2, "pr.class"): ["code label"],
        key("short", 1): ["STALE 2020 Q01 6"],
        "short/ingest_dt=2026/02/pr.data.1.AllData": ["MISPLACED 2020 Q01 7"],
    }
    release_df = parse_latest_release(
        make_df(spark, make_line_rows(files), schemas.FILE_LINES)
    )
    assert_same_rows(release_df.select("feed", "series_id"), [("fresh/", "NEW")])


def test_snapshot_selection_reports_failure_reason_per_feed(spark):
    object_keys = [
        key("good", 2),
        key("aborted", 1),
        key("aborted", 2, "pr.class"),
        "undated/ingest_dt=latest/pr.data.1.AllData",
        key("api", 2, "population.json"),
        "no/marker",
    ]
    objects_df = make_df(
        spark, [(object_key,) for object_key in object_keys], "object_key string"
    )
    latest_files_df = snapshots.select_latest_files(
        objects_df, "pr.data.1.AllData", other_kind="population.json"
    )
    assert_same_rows(
        latest_files_df,
        [
            ("good/", january(2), key("good", 2), None),
            ("aborted/", january(2), None, "missing_file"),
            ("undated/", None, None, "no_dated_folder"),
        ],
    )


def test_population_records_are_parsed_from_varied_json_structures(spark):
    cases = {
        '{"data":[{"Year":2018,"Population":1},{"Year":2018,"Population":1}]}': [
            (2018, 1)
        ]
        * 2,
        ' [{"YEAR":" 2018 ","population":"3.2E8"},{"year":"n/a","Population":10.9}]': [
            (2018, 320_000_000),
            (None, 10),
        ],
        '{"Year":2019,"Population":9007199254740993}': [(2019, 9_007_199_254_740_993)],
        '{"year":null,"Year":2019,"population":1,"Population":2}': [(None, 1)],
        '{"Year":1,"Year":2,"Population":1e30}': [(1, None)],
        '{"Y\\u0065ar":7,"note":"a \\"Year\\": 8\\\\","Population":true}': [(7, None)],
        '{"data":[null,5,[{"Year":1}],"{\\"Year\\":1}",{"Year":[1]}]}': [(None, None)]
        * 5,
        '{"Data":[{"Year":2019}]}': [(None, None)],
        "{}": [(None, None)],
    }
    empty_docs = [
        '{"data":[]}',
        '{"data":null}',
        '{"data":{"Year":1}}',
        '{"data":"[1]"}',
        '"[1]"',
        "5",
    ]
    invalid_docs = ['{"Year":2019', '{"Year":2019} ok', "{'Year':2019}", ""]
    documents = [(content, content) for content in (*cases, *empty_docs, *invalid_docs)]
    parsed_df = population_documents.parse_documents(
        make_df(spark, documents, "id string, content string")
    )
    assert_same_rows(
        parsed_df, [(case, *row) for case, rows in cases.items() for row in rows]
    )


def test_very_long_strings_do_not_invalidate_a_document(spark):
    content = json.dumps(
        {"plain": "x" * 21_000_000, "escaped": '"\\é' * 100_000, "Year": 2019}
    )
    parsed_df = population_documents.parse_documents(
        make_df(spark, [(content,)], "content string")
    )
    assert_same_rows(parsed_df, [(2019, None)])


def test_field_profile_reports_schema_drift(spark):
    documents = [
        (
            key("a", 1, "population.json"),
            '[{"Year":1,"x y":null},{"Year":2,"Year":"2"},7]',
        ),
        (
            key("a", 2, "population.json"),
            '{"Year":"3","x y":[],"year":{},"ok":false,"":"true"}',
        ),
        (key("a", 3, "population.json"), '{"data":[{"Year":4.5}]}'),
        (key("a", 4, "other.json"), '{"ignored":1}'),
    ]
    assert_same_rows(
        population_documents.profile_fields(
            make_df(spark, documents, schemas.FILE_CONTENTS)
        ),
        [
            ("a/", "Year", "number", 3, january(1), january(3)),
            ("a/", "Year", "string", 1, january(2), january(2)),
            ("a/", "x y", "null", 1, january(1), january(1)),
            ("a/", "x y", "array", 1, january(2), january(2)),
            ("a/", "year", "object", 1, january(2), january(2)),
            ("a/", "ok", "boolean", 1, january(2), january(2)),
            ("a/", "", "string", 1, january(2), january(2)),
        ],
    )


def test_listed_file_names_are_matched_unanchored_deduplicated_and_sorted(spark):
    page_body = b'<a href="/x/pr.series">pr.series</a> \xff pr.Z see pr.txt. expr.js PR.x pr.a-b'
    pages_df = make_df(
        spark,
        [
            ("f/", january(4), "https://a.example/d/index.html?x=/y", page_body),
            ("g/", january(4), "u", None),
        ],
        "feed string, run_date date, url string, body binary",
    )
    expected_names = ["pr.Z", "pr.a", "pr.js", "pr.series", "pr.txt."]
    assert_same_rows(
        listings.plan_downloads(listings.with_listed_names(pages_df)),
        [
            (
                "f/",
                january(4),
                name,
                position,
                f"https://a.example/d/{name}",
                key("f", 4, name),
            )
            for position, name in enumerate(expected_names, start=1)
        ],
    )
