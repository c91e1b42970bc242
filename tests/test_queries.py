"""Test every query that has a SQL equivalent against DuckDB on the smallest sample dataset."""

import json

import pyarrow.parquet as pq
import pytest

from series_lake.queries import ingest
from series_lake.queries.expected import build_expected_sql, list_queries_with_sql
from series_lake.queries.registry import discover_queries
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("name", list_queries_with_sql())
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    expected_columns, expected_rows = run_sql(data_dir, build_expected_sql(name))
    result_df = discover_queries()[name](spark, data_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)


def get_api_response_bodies(data_dir):
    """Return ``(feed, run_date, body)`` for each API feed and run date; ``body`` is None if the fetch failed."""
    feeds, http_log = (
        pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        for name in ("feeds", "http_responses")
    )
    bodies = {
        (row["url"], row["run_date"]): row["body"] or b""
        for row in sorted(http_log, key=lambda row: -row["attempt"])
        if row["status"] == 200 and 1 <= row["attempt"] <= 4
    }
    run_dates = {row["run_date"] for row in http_log}
    api_feeds = [feed for feed in feeds if feed["kind"] == "api"]
    return [
        (api["feed"], run_date, bodies.get((api["url"], run_date)))
        for api in api_feeds
        for run_date in run_dates
    ]


def test_api_snapshots_match_stdlib_json_parser(spark, data_root):
    data_dir = data_root / "sf0.1"
    results = {
        (r.feed, r.run_date): r
        for r in ingest.snapshot_api(spark, str(data_dir)).collect()
    }
    responses = get_api_response_bodies(data_dir)
    assert len(results) == len(responses)
    for feed, run_date, body in responses:
        result = results[feed, run_date]
        try:
            expected_json = json.loads(
                (body or b"").decode("utf-8", "replace"), parse_constant=int
            )
        except ValueError:
            assert result.status == ("fetch_failed" if body is None else "invalid_json")
            assert result.object_key is result.document is None
        else:
            assert result.status == "ok"
            assert (
                result.object_key
                == f"{feed}ingest_dt={run_date:%Y/%m/%d}/population.json"
            )
            assert json.loads(result.document) == expected_json
            assert len(result.document.splitlines()) == 1
