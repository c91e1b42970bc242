"""Offline tests for HTTP fetching. Hosts, headers and responses are synthetic."""

import hashlib
import io
import random
import time
from datetime import datetime
from http.client import HTTPException, HTTPResponse
from types import SimpleNamespace
from urllib.error import HTTPError

import pyarrow.parquet as pq
import pytest

from series_lake import schemas
from series_lake.sources.web import FetchPolicy, LiveWebClient, RecordedWeb, http_get
from tests.support import assert_same_rows, make_df, january

REQUESTS_SCHEMA = "url string, run_date date"
FETCH_RESULT_COLUMNS = ["url", "ok", "attempts", "status", "error_text", "body"]


def make_response_row(url, attempt, status, body=None, error_text=None, day=4):
    return (
        url,
        january(day),
        attempt,
        datetime(2026, 1, day),
        1,
        status,
        error_text,
        body,
    )


def test_live_fetch_reads_file_urls_and_returns_failures_as_rows(spark, tmp_path):
    (tmp_path / "there").write_bytes(b"\x00\xff\r\n")
    urls = [(tmp_path / "there").as_uri(), (tmp_path / "absent").as_uri(), "not a url"]
    requests_df = make_df(spark, [(url, january(4)) for url in urls], REQUESTS_SCHEMA)
    results = {
        row.url: row
        for row in LiveWebClient(2).fetch(requests_df, FetchPolicy(retries=0)).collect()
    }
    assert (results[urls[0]].status, results[urls[0]].body) == (200, b"\x00\xff\r\n")
    for url in urls[1:]:
        assert (
            not results[url].ok
            and results[url].body is None
            and results[url].error_text
        )


def test_http_get_returns_error_status_and_passes_headers_and_timeout(monkeypatch):
    def raise_forbidden(request, timeout):
        assert (request.get_header("User-agent"), timeout) == ("tester", 7)
        raise HTTPError(request.full_url, 403, "Forbidden", None, None)

    monkeypatch.setattr("urllib.request.urlopen", raise_forbidden)
    assert http_get("https://a.example/file", {"User-Agent": "tester"}, 7) == (403, [])


def test_http_get_raises_on_truncated_body(monkeypatch):
    raw_response = io.BytesIO(b"HTTP/1.1 200 OK\r\nContent-Length: 10\r\n\r\nhalf")
    response = HTTPResponse(SimpleNamespace(makefile=lambda mode: raw_response))
    response.begin()
    monkeypatch.setattr("urllib.request.urlopen", lambda request, timeout: response)
    _, chunks = http_get("https://a.example/file", {}, 1)
    with pytest.raises(HTTPException, match="6 bytes early"):
        list(chunks)


def test_recorded_fetch_returns_first_success_within_retry_limit(spark):
    response_rows = [
        make_response_row("second", 1, 503, b"busy"),
        *[make_response_row("second", 2, 200, b"right")] * 2,
        make_response_row("second", 3, 200, b"after a success"),
        make_response_row("second", 1, 200, b"another day", day=5),
        make_response_row("empty", 1, 200),
        make_response_row("too late", 4, None, error_text="timed out"),
        make_response_row("too late", 5, 200, b"late"),
        make_response_row("log ends", 1, 204, error_text="no content"),
    ]
    client = RecordedWeb(make_df(spark, response_rows, schemas.HTTP_RESPONSES))
    urls = ["second", "empty", "too late", "log ends", "never asked"]
    requests_df = make_df(spark, [(url, january(4)) for url in urls], REQUESTS_SCHEMA)

    assert client.run_dates() == [january(4), january(5)]
    assert_same_rows(
        client.fetch(requests_df, FetchPolicy()).select(FETCH_RESULT_COLUMNS),
        [
            ("second", True, 2, 200, None, b"right"),
            ("empty", True, 1, 200, None, b""),
            ("too late", False, 4, None, "timed out", None),
            ("log ends", False, 4, None, None, None),
            ("never asked", False, 4, None, None, None),
        ],
    )
    extra_retry_df = client.fetch(requests_df, FetchPolicy(retries=4)).filter(
        "url = 'too late'"
    )
    assert_same_rows(extra_retry_df.select("attempts", "body"), [(5, b"late")])


def test_retry_backoff_does_not_block_other_urls_on_single_connection(spark, tmp_path):
    def fake_get(url, headers, timeout_s):
        (tmp_path / url).touch()
        return (
            200 if url.startswith("good") or (tmp_path / "waited").exists() else 503
        ), []

    def wait_until_all_urls_requested(seconds):
        deadline = time.monotonic() + 20
        while len(list(tmp_path.iterdir())) < len(urls) and time.monotonic() < deadline:
            time.sleep(0.01)
        if time.monotonic() < deadline:
            (tmp_path / "waited").touch()

    urls = ["busy1", "busy2", *(f"good{i}" for i in range(50))]
    requests_df = make_df(spark, [(url, january(4)) for url in urls], REQUESTS_SCHEMA)
    results_df = LiveWebClient(1, fake_get, wait_until_all_urls_requested).fetch(
        requests_df, FetchPolicy(retries=1)
    )
    assert_same_rows(
        results_df.select("url", "ok", "attempts"),
        [(url, True, 1 + url.startswith("busy")) for url in urls],
    )
