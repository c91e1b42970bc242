"""Fetch a table of URLs, from the live web or from a log of recorded responses."""

import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from datetime import date
from http.client import HTTPException, HTTPResponse
from itertools import islice
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from series_lake.sources.bodies import SPOOL_TYPE, receive_body

HTTP_OK = 200

_CHUNK_BYTES = 1 << 20
_FETCH_RESULT_SCHEMA = f"ok boolean, attempts int, status int, error_text string, body binary, spool {SPOOL_TYPE}"


@dataclass(frozen=True)
class FetchPolicy:
    """How a URL is asked for. The wait before a retry starts at ``first_wait_s`` and doubles."""

    headers: Mapping[str, str] = field(default_factory=dict)
    timeout_s: float = 30
    retries: int = 3
    first_wait_s: int = 10


class Web(Protocol):
    """Something that answers requests."""

    def fetch(
        self, requests: DataFrame, policy: FetchPolicy, spool_uri: str | None = None
    ) -> DataFrame:
        """Add ``ok, attempts, status, error_text, body, spool`` to rows with ``url`` and ``run_date``.

        Only status 200 is a success. A failure is a row too: it describes the last attempt and
        has no body. Given a shared folder ``spool_uri``, large bodies may be spooled there.
        """


def http_get(
    url: str, headers: Mapping[str, str], timeout_s: float
) -> tuple[int, Iterable[bytes]]:
    """Status and body chunks of one GET request. A readable ``file:`` URL counts as status 200."""
    request = urllib.request.Request(url, headers=dict(headers))
    try:
        response = urllib.request.urlopen(request, timeout=timeout_s)
    except urllib.error.HTTPError as refusal:
        with refusal:
            return refusal.code, []
    return response.status or HTTP_OK, _iter_response_chunks(response)


def _iter_response_chunks(response: HTTPResponse) -> Iterator[bytes]:
    with response:
        while chunk := response.read(_CHUNK_BYTES):
            yield chunk
        # Reading in chunks ends quietly when the connection drops.
        if missing := getattr(response, "length", None):
            raise HTTPException(f"body ended {missing} bytes early")


def _map_unordered(function: Callable, items: Iterator, at_once: int) -> Iterator:
    """The results of ``function`` as they finish, with at most ``at_once`` begun and not yet handed on."""
    with ThreadPoolExecutor(at_once) as pool:
        running = {pool.submit(function, item) for item in islice(items, at_once)}
        while running:
            finished, running = wait(running, return_when=FIRST_COMPLETED)
            yield from (future.result() for future in finished)
            running |= {
                pool.submit(function, item) for item in islice(items, len(finished))
            }


@dataclass(frozen=True)
class LiveWebClient:
    """Sends the requests from the executors, over at most ``connections`` at a time.

    Each connection serves up to ``open_requests`` URLs in turn, so it goes on with the others while
    some wait to be tried again.
    """

    connections: int | None = None
    get: Callable[[str, Mapping[str, str], float], tuple[int, Iterable[bytes]]] = (
        http_get
    )
    sleep: Callable[[float], None] = time.sleep
    max_row_bytes: int = 8 << 20
    open_requests: int = 16

    def fetch(
        self, requests: DataFrame, policy: FetchPolicy, spool_uri: str | None = None
    ) -> DataFrame:
        """See :meth:`Web.fetch`. Every action on the result sends the requests again."""
        columns = StructType(
            [*requests.schema, *StructType.fromDDL(_FETCH_RESULT_SCHEMA)]
        )
        arrow_schema = to_arrow_schema(columns)

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            connection = threading.Lock()

            def fetch_one(request: dict) -> pa.RecordBatch:
                row = request | self._outcome(
                    request["url"], policy, spool_uri, connection
                )
                return pa.RecordBatch.from_pylist([row], arrow_schema)

            waiting = (request for batch in batches for request in batch.to_pylist())
            yield from _map_unordered(fetch_one, waiting, self.open_requests)

        tasks = (
            self.connections or requests.sparkSession.sparkContext.defaultParallelism
        )
        return requests.repartition(tasks).mapInArrow(answer, columns)

    def _outcome(
        self,
        url: str,
        policy: FetchPolicy,
        spool_uri: str | None,
        connection: threading.Lock,
    ) -> dict:
        for retry in range(policy.retries + 1):
            if retry:
                self.sleep(policy.first_wait_s * 2 ** (retry - 1))
            try:
                with connection:
                    status, chunks = self.get(url, policy.headers, policy.timeout_s)
                    if status == HTTP_OK:
                        body = receive_body(chunks, spool_uri, self.max_row_bytes)
                        return {
                            "ok": True,
                            "attempts": retry + 1,
                            "status": status,
                            **body,
                        }
                failure = {"status": status}
            except (OSError, HTTPException, ValueError) as error:
                failure = {"error_text": str(error)}
        return {"ok": False, "attempts": retry + 1, **failure}


@dataclass(frozen=True)
class RecordedWeb:
    """Answers from a log with one row per URL, run date and attempt, to replay past runs.

    The log already shows what headers and time limits led to, and no wait is slept. An attempt
    that is not in the log has failed.
    """

    responses: DataFrame

    def run_dates(self) -> list[date]:
        """The days that the log covers, in order."""
        return sorted(
            row.run_date
            for row in self.responses.select("run_date").distinct().collect()
        )

    def on(self, run_date: date) -> "RecordedWeb":
        """The log of one day, so that replaying it does not read the others."""
        return RecordedWeb(self.responses.where(F.col("run_date") == F.lit(run_date)))

    def fetch(
        self, requests: DataFrame, policy: FetchPolicy, spool_uri: str | None = None
    ) -> DataFrame:
        """See :meth:`Web.fetch`. Logged bodies fit in a row, so none is spooled."""
        keys = ["url", "run_date"]
        last_attempt = policy.retries + 1
        attempt = F.col("attempt")
        ok = F.col("status").eqNullSafe(HTTP_OK)
        body = F.when(ok, F.coalesce("body", F.lit(b"")))
        answer = F.struct("attempt", "status", "error_text", body.alias("body"))
        # Bodies that nobody asked for are dropped before the rest are aggregated.
        deciding = (
            self.responses.where(
                attempt.between(1, last_attempt) & (ok | (attempt == last_attempt))
            )
            .join(requests.select(*keys), keys, "left_semi")
            .groupBy(*keys)
            .agg(F.min_by(answer, attempt).alias("answer"))
            .select(*keys, "answer.*")
        )
        # Bodies compress so well that their size on disk would invite a broadcast.
        return requests.join(deciding.hint("merge"), keys, "left").select(
            *requests.columns,
            ok.alias("ok"),
            F.coalesce(attempt, F.lit(last_attempt)).alias("attempts"),
            "status",
            "error_text",
            "body",
            F.lit(None).cast(SPOOL_TYPE).alias("spool"),
        )
