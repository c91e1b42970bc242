"""Test writing CSV reports and reading them back. The malformed files are synthetic."""

import csv
from pathlib import Path

from series_lake import schemas
from series_lake.operators.revisions import find_best_year_changes
from series_lake.plans.curation import BACKFILL_FOLDER, backfill_best_year
from series_lake.sources import reports
from series_lake.sources.report_files import parse_report_contents, with_run_date
from series_lake.sources.reports import BEST_YEAR_REPORT, LABELLED_BEST_YEAR_REPORT
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_df,
    january,
    key,
    make_line_rows,
    write_files,
)

HEADER = "series_id,best_year,summed_value_for_best_year"


def part(day, file_name):
    return f"run_date=2026-01-{day:02d}/report_best_year.csv/{file_name}"


FILES = {
    part(1, "part-0.csv"): f"{HEADER}\nOLD,2000,1\n",
    part(
        2, "part-0.csv"
    ): f'{HEADER}\r\n"A,""1""",2019.7,1.5E7\r\n\r\nB,n/a,NaN\r\n{HEADER}\r\n',
    part(2, "part-1.csv"): '\nextra,"best_year",series_id\nx,2020,C\nx,2020,C\n,,\ny\n',
    part(2, "part-2.csv"): "",
    part(2, "part-3.csv"): f"{HEADER}\n",
    part(2, "part-4.csv"): "other,columns\n1,2\n3,4",
    part(2, "_SUCCESS"): "",
    part(2, ".part-0.csv.crc"): "crc",
    part(2, "_temporary/0/part-9.csv"): f"{HEADER}\nTEMPORARY,1,1\n",
    part(3, "_SUCCESS"): "",
    part(32, "part-0.csv"): f"{HEADER}\nIMPOSSIBLE,1,1\n",
    "run_date=2026-01-04/report_joined.csv/part-0.csv": "series_id\nOTHER\n",
}
LATEST_RUN_ROWS = [
    (january(2), 'A,"1"', 2019, 1.5e7),
    (january(2), "B", None, NAN),
    (january(2), "series_id", None, None),
    *[(january(2), "C", 2020, None)] * 2,
    *[(january(2), None, None, None)] * 4,
]
EARLIER_RUN_ROWS = [(january(1), "OLD", 2000, 1.0)]


def test_each_part_file_is_parsed_with_its_own_header(
    spark, tmp_path, either_range_size
):
    write_files(tmp_path, FILES)
    root = str(tmp_path)
    assert_same_rows(
        reports.read_report(spark, root, BEST_YEAR_REPORT), LATEST_RUN_ROWS
    )
    assert_same_rows(
        reports.read_report(spark, root, BEST_YEAR_REPORT, january(1)), EARLIER_RUN_ROWS
    )
    assert_same_rows(
        reports.read_all_reports(spark, root, BEST_YEAR_REPORT),
        EARLIER_RUN_ROWS + LATEST_RUN_ROWS,
    )


def test_archived_contents_parse_to_same_rows_as_files_on_disk(spark):
    files_df = make_df(spark, FILES.items(), schemas.FILE_CONTENTS)
    assert_same_rows(
        parse_report_contents(files_df, BEST_YEAR_REPORT.name, BEST_YEAR_REPORT.schema),
        EARLIER_RUN_ROWS + LATEST_RUN_ROWS,
    )


def test_root_without_reports_returns_empty_df_with_schema(spark, tmp_path):
    result_df = reports.read_report(spark, str(tmp_path), BEST_YEAR_REPORT)
    assert result_df.isEmpty() and result_df.columns == ["run_date", *HEADER.split(",")]


def test_special_characters_round_trip_through_spark_and_stdlib_csv(spark, tmp_path):
    titles = [
        ' "a", b ',
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "\\",
        '\\"',
        "#1",
        "\t",
        "é州",
        "null",
    ]
    rows = [(title, title, None, " ", 2020, 0.1 + 0.2, 2**62) for title in titles]
    rows += [("", None, None, None, None, value, None) for value in (NAN, -INF, None)]
    report_df = make_df(spark, rows, LABELLED_BEST_YEAR_REPORT.schema)
    published_df = reports.write_report(
        report_df, str(tmp_path), LABELLED_BEST_YEAR_REPORT, january(3), True
    )
    assert_same_rows(published_df, rows)
    assert_same_rows(published_df.select("population"), [row[-1:] for row in rows])
    assert published_df.count() == len(rows)

    (csv_path,) = tmp_path.glob("run_date=2026-01-03/*.csv/*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert sorted(row["title"] for row in csv.DictReader(csv_file)) == sorted(
            titles + [""] * 3
        )


def test_backfill_overwrites_only_recomputed_partitions(spark, lake):
    def run_backfill(files):
        return backfill_best_year(
            make_df(spark, make_line_rows(files), schemas.FILE_LINES), lake
        )

    run_backfill(
        {key("a", 1): ["S 2019 Q01 1"], key("a", 2): ["S 2020 Q01 2", "T 2020 Q01 2"]}
    )
    published_df = run_backfill({key("a", 2): ["S 2021 Q01 3"]})
    assert_same_rows(
        published_df,
        [("a/", january(1), "S", 2019, 1.0), ("a/", january(2), "S", 2021, 3.0)],
    )
    (csv_path,) = Path(lake.reports, BACKFILL_FOLDER).glob("run_date=2026-01-02/*.csv")
    assert (
        csv_path.read_text() == f"feed,ingest_date,{HEADER}\na/,2026-01-02,S,2021,3.0\n"
    )


def test_best_year_changes_include_empty_runs(spark):
    contents = {
        part(1, "p"): f"{HEADER}\nSAME,1,1\nMOVES,1,1\nBLANKED,1,1\nGOES,,1\n,1,1\n",
        part(
            3, "p"
        ): f"{HEADER}\nSAME,1,2\nSAME,0,2\nMOVES,2,1\nBLANKED,,1\nCOMES,,1\n",
        part(7, "p"): "",
    }
    files_df = make_df(spark, contents.items(), schemas.FILE_CONTENTS)
    report_df = parse_report_contents(
        files_df, BEST_YEAR_REPORT.name, BEST_YEAR_REPORT.schema
    )
    previous_best_years = {"SAME": 1, "MOVES": 2, "BLANKED": None, "COMES": None}
    assert_same_rows(
        find_best_year_changes(
            report_df, with_run_date(files_df, BEST_YEAR_REPORT.name)
        ),
        [
            (january(3), "MOVES", "moved", 1, 2),
            (january(3), "BLANKED", "moved", 1, None),
            (january(3), "GOES", "dropped", None, None),
            (january(3), "COMES", "added", None, None),
            *[
                (january(7), name, "dropped", year, None)
                for name, year in previous_best_years.items()
            ],
        ],
    )
