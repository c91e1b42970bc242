"""Archive files as table rows and restore them.

A table of lines is compact and fast to scan, so full-history jobs read it directly. File-based jobs
can be rerun on restored files.
"""

import posixpath
import uuid
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from series_lake.execution import prepare_lookup, materialize, spread
from series_lake.sources.bodies import split_into_slices
from series_lake.sources.folders import Folder
from series_lake.sources.object_paths import (
    TEMP_FILE_PREFIX,
    resolve_filesystem,
    key_to_path,
)
from series_lake.sources.objects import Batches, replacing, store_objects
from series_lake.sources.text_files import scan_lines

LINES_PER_PART = 200_000
_LINES_PER_CHUNK = 1000
_PART_KEYS = ["object_key", "piece"]


def read_numbered_lines(listing: DataFrame, root: str) -> DataFrame:
    """Read the listed text files as ``object_key, line_no, line`` rows, with 1-based line numbers."""
    return assign_line_numbers(
        scan_lines(listing, root).select("object_key", "start", "row_id", "line")
    )


def assign_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace the ``start`` and ``row_id`` columns of scanned lines with ``line_no``.

    ``row_id`` is local to each byte range, so a per-range lookup table supplies the line offset.
    """
    lines = materialize(lines)
    range_counts = lines.groupBy("object_key", "start").count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("object_key").orderBy("start")
    ) - F.col("count")
    line_offsets = range_counts.select(
        "object_key", "start", (preceding_count + 1).alias("shift")
    )
    line_no = (F.col("row_id") + F.col("shift")).alias("line_no")
    other_columns = lines.drop("object_key", "start", "row_id").columns
    return lines.join(prepare_lookup(line_offsets), ["object_key", "start"]).select(
        "object_key", line_no, *other_columns
    )


def restore_lines(
    lines: DataFrame,
    root: str,
    lines_per_part: int = LINES_PER_PART,
    content_type: str | None = None,
) -> None:
    """Write ``object_key, line_no, line`` rows as text files, one file per key.

    On a mounted file system, tasks write the parts of a large file in parallel at their byte offsets
    in a shared temp file, which is renamed once all parts are written. Arrow cannot write at an
    offset on other stores, so there a single task streams each file. In both cases, lines are
    concatenated into small chunks and passed to Python in slices, limiting it to a few megabytes of
    data at a time.
    """
    root_uri = Folder(lines.sparkSession, root).uri()
    supports_seek = root_uri.startswith("file:")
    lines = lines.withColumn(
        "piece",
        F.floor(F.col("line_no") / lines_per_part) if supports_seek else F.lit(0),
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    chunks = (
        lines.repartition(*_PART_KEYS)
        .groupBy(
            *_PART_KEYS, F.floor(F.col("line_no") / _LINES_PER_CHUNK).alias("chunk")
        )
        .agg(
            F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n"))
            .cast("binary")
            .alias("text")
        )
        .join(_compute_part_offsets(lines), _PART_KEYS, "left")
        .sortWithinPartitions(*_PART_KEYS, "chunk")
        .select(
            "object_key",
            "offset",
            F.explode(split_into_slices(F.col("text"))).alias("text"),
        )
    )
    run = uuid.uuid4()
    multipart_keys = chunks.mapInArrow(
        partial(_write_parts, root_uri, run, content_type), "object_key string"
    )
    # The shuffle also acts as a barrier: no file is renamed until all parts are written.
    committed_keys = multipart_keys.distinct().mapInArrow(
        partial(_commit_files, root_uri, run), "object_key string"
    )
    committed_keys.write.format("noop").mode("append").save()


def restore_documents(documents: DataFrame, root: str) -> None:
    """Write ``object_key, content`` rows as files, one file per key."""
    body = F.col("content").cast("binary")
    store_objects(
        spread(documents, "object_key").select("object_key", body.alias("body")), root
    )


def _compute_part_offsets(lines: DataFrame) -> DataFrame:
    """Compute the byte ``offset`` of each part, for multipart files only."""
    file_window = Window.partitionBy("object_key")
    part_sizes = lines.groupBy(*_PART_KEYS).agg(
        F.sum(F.octet_length("line") + 1).alias("size")
    )
    offset = F.sum("size").over(file_window.orderBy("piece")) - F.col("size")
    part_offsets = part_sizes.select(
        *_PART_KEYS,
        offset.alias("offset"),
        F.count("*").over(file_window).alias("n_pieces"),
    )
    return part_offsets.filter("n_pieces > 1").drop("n_pieces")


def _write_parts(
    root_uri: str, run: uuid.UUID, content_type: str | None, batches: Batches
) -> Batches:
    fs, base_path = resolve_filesystem(root_uri)
    rows = (row for batch in batches for row in batch.to_pylist())
    for (key, offset), part_rows in groupby(rows, itemgetter("object_key", "offset")):
        path = f"{base_path}/{key_to_path(key)}"
        slices = map(itemgetter("text"), part_rows)
        if offset is None:
            with replacing(fs, path, content_type) as stream:
                stream.writelines(slices)
            continue
        temp_path = _get_shared_temp_path(path, run)
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        temp_path.touch()
        with temp_path.open("r+b") as stream:
            stream.seek(offset)
            stream.writelines(slices)
        yield pa.record_batch({"object_key": [key]})


def _commit_files(root_uri: str, run: uuid.UUID, batches: Batches) -> Batches:
    _, base_path = resolve_filesystem(root_uri)
    for batch in batches:
        for key in batch["object_key"].to_pylist():
            path = f"{base_path}/{key_to_path(key)}"
            # A previous task attempt may have already renamed the temp file.
            if (temp_path := _get_shared_temp_path(path, run)).exists():
                temp_path.replace(path)
        yield batch


def _get_shared_temp_path(path: str, run: uuid.UUID) -> Path:
    return Path(
        posixpath.dirname(path), f"{TEMP_FILE_PREFIX}{uuid.uuid5(run, path).hex}"
    )
