"""Tests for column expressions. All malformed inputs are synthetic."""

import csv
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from series_lake.functions import json_text, keys, numbers, quarters, text, times, urls
from tests.support import INF, NAN, assert_same_rows, make_df

TEXT_SCHEMA = "text string"


def assert_expression_results(spark, expression, cases):
    """Assert that ``expression`` maps each input string in ``cases`` to its expected value."""
    df = make_df(spark, [(case,) for case in cases], TEXT_SCHEMA)
    assert_same_rows(df.select("text", expression(F.col("text"))), cases.items())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_integer_truncates_toward_zero_and_returns_null_on_overflow(
    spark, set_conf, ansi
):
    set_conf("spark.sql.ansi.enabled", ansi)
    cases = {
        "2019": 2019,
        " +2019\t": 2019,
        "2019.7": 2019,
        "2019.99999999999999999999": 2019,
        "-2.9": -2,
        "-.5": 0,
        "5.": 5,
        "2.019E3": 2019,
        "20195e-1": 2019,
        "0e999999999999": 0,
        "1e-999999999999": 0,
        "0000000000000000000000007": 7,
        "2147483647.9": 2147483647,
        "-2147483648": -2147483648,
    }
    invalid = [
        "2147483648",
        "1e99999999999",
        "",
        ".",
        "-",
        "1,5",
        "1e",
        "NaN",
        "٢٠١٩",
        None,
    ]
    assert_expression_results(spark, numbers.to_integer, cases | dict.fromkeys(invalid))


def test_bigint_parsing_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    literals = {
        f"{rng.randint(-10**19, 10**19)}.{rng.randint(0, 10**22)}e{rng.randint(-22, 2)}"
        for _ in range(500)
    }
    exact_values = {literal: int(Decimal(literal)) for literal in literals}
    cases = {
        literal: n if -(2**63) <= n < 2**63 else None
        for literal, n in exact_values.items()
    }
    assert_expression_results(
        spark, lambda column: numbers.to_integer(column, "bigint"), cases
    )


def test_to_double_accepts_only_standard_formats(spark):
    cases = {
        "1.5E7": 1.5e7,
        " -.5 ": -0.5,
        "+88.5": 88.5,
        "nAn": NAN,
        "-INF": -INF,
        "Infinity": INF,
    }
    invalid = [
        "1d",
        "2f",
        "0x1p3",
        "-NaN",
        "1_000",
        "1,5",
        "-",
        "...",
        "1-2",
        "3.1(p)",
        "1\u2028",
        None,
    ]
    assert_expression_results(spark, numbers.to_double, cases | dict.fromkeys(invalid))


def test_stable_mean_of_identical_values_is_exact(spark):
    df = make_df(spark, [(0.1,)] * 3, "value double")
    assert df.agg(
        numbers.stable_mean("value"), numbers.has_variation("value")
    ).first() == (0.1, False)


def test_ingest_date_defaults_incomplete_parts_and_is_null_for_invalid_dates(spark):
    cases = {
        "a/ingest_dt=2025/11/20/f": date(2025, 11, 20),
        "a/ingest_dt=2025/11/f": date(2025, 11, 1),
        "a/ingest_dt=2025-11-20/f": date(2025, 1, 1),
        "a/ingest_dt=20251204/f": date(2025, 1, 1),
        "a/ingest_dt=2026/1/2/f": date(2026, 1, 1),
        "a/ingest_dt=2024/02/29": date(2024, 2, 29),
        "a/ingest_dt=2025/02/29/f": None,
        "a/ingest_dt=2025/13/01/f": None,
        "a/ingest_dt=0000/01/01/f": None,
        "a/ingest_dt=latest/ingest_dt=2025/01/01/f": None,
        "a/INGEST_DT=2025/01/01/f": None,
    }
    assert_expression_results(spark, keys.ingest_date_of, cases)


def test_extracts_feed_and_file_name_from_object_key(spark):
    cases = {
        "größe/ingest_dt=2025/11/20/old/ü": ("größe/", "old/ü"),
        "ingest_dt=2025/11/20/x/ingest_dt=2026/01/01/y": (
            "",
            "x/ingest_dt=2026/01/01/y",
        ),
        "a/ingest_dt=2025/11/20/": ("a/", None),
        "a/ingest_dt=2025/11/f": ("a/", None),
        "a/manual/f": (None, None),
    }
    df = make_df(spark, [(case,) for case in cases], TEXT_SCHEMA)
    result_df = df.select(
        "text", keys.extract_feed(F.col("text")), keys.extract_file_name(F.col("text"))
    )
    assert_same_rows(result_df, [(case, *parts) for case, parts in cases.items()])


def test_extracts_hosts_and_builds_sibling_urls(spark):
    host_cases = {
        "HTTPS://A.Example:81/x": "a.example:81",
        "x://h?u=y://z": "h",
        "x://": "",
        "a/b": None,
    }
    assert_expression_results(spark, urls.host_of, host_cases)
    page_urls = [
        "https://a.example/p/",
        "https://a.example/p/list?dir=/q/r#s",
        "https://a.example/p/#a/b",
    ]
    sibling_cases = dict.fromkeys(page_urls, "https://a.example/p/pr.x")
    assert_expression_results(
        spark,
        lambda page_url: urls.build_sibling_url(page_url, F.lit("pr.x")),
        sibling_cases,
    )


def test_parses_only_valid_iso_timestamps(spark):
    cases = {
        "2026-01-02T03:04:05": datetime(2026, 1, 2, 3, 4, 5),
        "2026-01-02T03:04:05.5": datetime(2026, 1, 2, 3, 4, 5, 500_000),
    }
    invalid = [
        "2026-01-02 03:04:05",
        "2026-01-02T03:04:05Z",
        "2026-01-02T03:04:05.1234567",
        "2026-01-02T03:04:05\n",
        "2026-02-30T00:00:00",
        "2026-01-02T24:00:00",
        "2026-01-02T23:59:60",
        None,
    ]
    assert_expression_results(spark, times.read_time, cases | dict.fromkeys(invalid))


def test_timestamps_ignore_session_time_zone_dst(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "America/New_York")
    in_dst_gap = times.read_time(F.lit("2026-03-08T02:30:00.9"))
    after_dst_gap = times.read_time(F.lit("2026-03-08T03:30:00"))
    bucket_width = timedelta(minutes=5)
    bucket_diff = times.time_bucket(after_dst_gap, bucket_width) - times.time_bucket(
        in_dst_gap, bucket_width
    )
    actual = (
        spark.range(1).select(times.format_timestamp(in_dst_gap), bucket_diff).first()
    )
    assert actual == ("2026-03-08T02:30:00.9", 12)


def test_quarter_index_round_trips_for_any_year(spark):
    pairs = [
        (year, quarter)
        for year in (-(2**31), -1, 0, 2024, 2**31 - 1)
        for quarter in (1, 4)
    ]
    index = quarters.to_quarter_index(F.col("year"), F.col("quarter"))
    df = make_df(spark, pairs, "year int, quarter int")
    assert_same_rows(
        df.select(quarters.year_from_index(index), quarters.quarter_from_index(index)),
        pairs,
    )


def test_decode_utf8_replaces_invalid_bytes_like_python(spark):
    bodies = [b"caf\xc3\xa9", b"a\xffb", b"cut \xe2\x80", b"\xf0\x9f\x98 \xc0\xaf", b""]
    df = make_df(spark, [(body,) for body in bodies], "body binary")
    expected = [(body.decode("utf-8", "replace"),) for body in bodies]
    assert_same_rows(df.select(text.decode_utf8(F.col("body"))), expected)


def test_csv_parsing_matches_csv_module(spark):
    lines = [
        "a,b",
        ",,",
        '"a,b",c',
        '"say ""hi""",""',
        ' a , b"c',
        '"""",x,',
        "back\\slash,#1",
    ]
    cases = {
        line: [field or None for field in next(csv.reader([line]))] for line in lines
    }
    assert_expression_results(
        spark,
        lambda line: F.transform(text.split_csv_line(line), text.csv_value),
        cases,
    )


def test_is_valid_json_requires_exactly_one_standard_value(spark):
    valid = [
        "{}",
        " null\n",
        '"x"',
        "-0.0e1",
        '{"a":1,"a":2}',
        '[1e400, {"b": [true]}]',
    ]
    invalid = [
        *(
            "",
            " ",
            None,
            "{'a':1}",
            "NaN",
            "[Infinity]",
            "[1,]",
            "01",
            "1.",
            '"a\tb"',
            '"\\x"',
        ),
        *(
            "{} x",
            "{}{}",
            "1,2",
            "1] x",
            '1,"x"]',
            '{"a":',
            "\ufeff{}",
            "// c\n1",
            "{a:1}",
            "[1",
        ),
    ]
    assert_expression_results(
        spark,
        json_text.is_valid_json,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_to_single_line_preserves_value_and_numeric_precision(spark):
    document = '{\r\n  "a b": "x\\n  y\u2028",\n\t"n": [1.10,\r 123456789012345678901234567890]\n}\n'
    (line,) = spark.range(1).select(json_text.to_single_line(F.lit(document))).first()
    assert len(line.splitlines()) == 1
    assert json.loads(line, parse_float=str) == json.loads(document, parse_float=str)
