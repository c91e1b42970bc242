"""Distributed listing of a directory tree, either in full or only each feed's latest snapshot.

Spark's ``binaryFile`` source skips empty files and collects all paths in one process, so tasks
traverse the tree using Arrow file systems instead.
"""

import heapq
import re
import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from datetime import date, datetime
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from series_lake.execution import materialize_as_table
from series_lake.functions.keys import PARTITION_MARKER
from series_lake.sources.folders import Folder
from series_lake.sources.object_paths import (
    TEMP_FILE_PREFIX,
    path_to_key,
    resolve_filesystem,
)
from series_lake.sources.objects import Batches

_FIRST_PASS_SECONDS = 1.0
_ENTRIES_PER_BATCH = 10_000
_DATE = re.compile(r"(\d{4})(?:/(\d\d)(?:/(\d\d))?)?", re.ASCII)
_UNDATED_SORT_KEY = 0
_ENTRY_DDL = (
    "path string, object_key string, size_bytes bigint, last_modified timestamp_ntz"
)
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "object_key": pa.string(),
        "size_bytes": pa.int64(),
        "last_modified": pa.timestamp("us"),
    }
)


class _ListingEntry(NamedTuple):
    """A file, or a folder if ``object_key`` is None."""

    path: str
    object_key: str | None = None
    size_bytes: int | None = None
    last_modified: datetime | None = None


_ListChildrenFn = Callable[[str], Iterable[_ListingEntry]]


def list_objects(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """Return one row per file, with ``path``, ``object_key``, ``size_bytes`` and ``last_modified``.

    Paths and keys are relative to ``root``, even when only one ``folder`` is listed. The listing
    is materialized, so all downstream steps see the same files.
    """
    return _list_distributed(spark, root, folder, newest_only=False)


def list_latest_objects(spark: SparkSession, root: str) -> DataFrame:
    """Like :func:`list_objects`, but return only the keys for each feed's latest date.

    Older snapshots are pruned, so the cost does not grow with the history. For a feed with no
    dated keys, a single key is returned so that the feed can be reported.
    """
    return _list_distributed(spark, root, "", newest_only=True)


def _list_distributed(
    spark: SparkSession, root: str, folder: str, newest_only: bool
) -> DataFrame:
    """List the tree in time-limited passes, redistributing unvisited folders after each pass.

    A small tree needs only one task, while a large one is spread across the cluster even if skewed.
    """
    root_uri = Folder(spark, root).uri()
    is_folder = F.isnull("object_key")
    pending_df = spark.range(0, 1, 1, 1).select(F.lit(folder).alias("path"))
    pass_results = []
    while True:
        walk_fn = partial(
            _walk_folders,
            root_uri,
            newest_only,
            _FIRST_PASS_SECONDS * 2 ** len(pass_results),
        )
        metrics = Observation()
        entries_df = pending_df.mapInArrow(walk_fn, _ENTRY_DDL).observe(
            metrics, F.count_if(is_folder).alias("folders")
        )
        entries_df = materialize_as_table(entries_df, "listing")
        pass_results.append(entries_df.filter(~is_folder))
        if not metrics.get["folders"]:
            return reduce(DataFrame.union, pass_results)
        num_partitions = min(
            metrics.get["folders"], spark.sparkContext.defaultParallelism
        )
        pending_df = (
            entries_df.filter(is_folder).select("path").repartition(num_partitions)
        )


def _walk_folders(
    root_uri: str, newest_only: bool, seconds: float, batches: Batches
) -> Batches:
    list_children = partial(_list_children, *resolve_filesystem(root_uri))
    pending_folders = deque(
        _ListingEntry(path) for batch in batches for path in batch["path"].to_pylist()
    )
    deadline = time.monotonic() + seconds
    file_entries = []
    while pending_folders:
        entries = list_children(pending_folders.popleft().path)
        for entry in (
            _prune_old_snapshots(entries, list_children) if newest_only else entries
        ):
            (pending_folders if entry.object_key is None else file_entries).append(
                entry
            )
        if len(file_entries) >= _ENTRIES_PER_BATCH:
            yield pa.record_batch(list(zip(*file_entries)), schema=_ENTRY_ARROW_SCHEMA)
            file_entries = []
        if time.monotonic() > deadline:
            break
    if remaining := [*file_entries, *pending_folders]:
        yield pa.record_batch(list(zip(*remaining)), schema=_ENTRY_ARROW_SCHEMA)


def _list_children(
    files: fs.FileSystem, base: str, folder: str
) -> Iterator[_ListingEntry]:
    for info in files.get_file_info(
        fs.FileSelector(f"{base}/{folder}", allow_not_found=True)
    ):
        path = info.path[len(base) :].lstrip("/")
        if info.type == fs.FileType.Directory:
            yield _ListingEntry(path)
        elif info.is_file and not info.base_name.startswith(TEMP_FILE_PREFIX):
            yield _ListingEntry(path, path_to_key(path), info.size, info.mtime)


def _prune_old_snapshots(
    entries: Iterable[_ListingEntry], list_children: _ListChildrenFn
) -> Iterator[_ListingEntry]:
    """Yield a folder's entries, replacing each feed's date partitions with its latest files."""
    entries_by_feed = defaultdict(list)
    for entry in entries:
        feed, marker, _ = path_to_key(entry.path).partition(PARTITION_MARKER)
        if marker:
            entries_by_feed[feed].append(entry)
        else:
            yield entry
    for root_entries in entries_by_feed.values():
        yield from _find_latest_files(root_entries, list_children)


def _find_latest_files(
    root_entries: list[_ListingEntry], list_children: _ListChildrenFn
) -> Iterator[_ListingEntry]:
    """Yield the latest files by best-first search, pruning folders that can only contain older dates."""
    heap = sorted((-_date_upper_bound(entry), entry) for entry in root_entries)
    latest_date = _UNDATED_SORT_KEY
    while heap and -heap[0][0] >= latest_date:
        negated_date, entry = heapq.heappop(heap)
        if entry.object_key is None:
            for child in list_children(entry.path):
                heapq.heappush(heap, (-_date_upper_bound(child), child))
        else:
            yield entry
            latest_date = max(-negated_date, _UNDATED_SORT_KEY + 1)


def _date_upper_bound(entry: _ListingEntry) -> int:
    """Return a file's date as a YYYYMMDD integer, or an upper bound on the dates under a folder."""
    partition_path = path_to_key(entry.path).partition(PARTITION_MARKER)[2]
    if not (match := _DATE.match(partition_path)):
        return _UNDATED_SORT_KEY
    if entry.object_key is None and match[0] == partition_path and not match[3]:
        return int("".join(match.groups("99")))
    date_str = "".join(match.groups("01"))
    try:
        date.fromisoformat(date_str)
    except ValueError:
        return _UNDATED_SORT_KEY
    return int(date_str)
