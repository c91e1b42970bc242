"""Read listed text files of any size by splitting them into byte ranges distributed across tasks.

Lines end with LF, CRLF or CR, and each line belongs to the range in which it starts. Python tasks
only read the bytes; Spark decodes and splits them. A byte order mark is treated as ordinary text.
"""

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.functions.text import decode_utf8, split_lines
from series_lake.sources.objects import read_file_bytes

RANGE_BYTES = 4 << 20

_SEARCH_BYTES = 16 << 10
_LINE_END_PATTERN = re.compile(rb"\r\n?|\n")
_NON_NEWLINE_PATTERN = re.compile(rb"[^\r\n]")


def scan_ranges(
    listing_df: DataFrame, root: str, repeat_header: bool = False
) -> DataFrame:
    """Return one row per byte range, with its ``start`` offset and the ``bytes`` of its complete lines.

    With ``repeat_header``, the file's first non-empty line is prepended to every later range, so
    each range can be parsed independently. Empty files produce no ranges.
    """
    file_size = F.col("size_bytes")
    start_offsets = F.sequence(
        F.lit(0).cast("bigint"), file_size - 1, F.lit(RANGE_BYTES)
    )
    ranges_df = listing_df.filter(file_size > 0).withColumn(
        "start", F.explode(start_offsets)
    )
    read_fn = partial(_read_range, RANGE_BYTES, repeat_header)
    return read_file_bytes(
        ranges_df,
        root,
        read_fn,
        F.least(file_size - F.col("start"), F.lit(RANGE_BYTES)),
    )


def split_ranges_into_lines(ranges_df: DataFrame) -> DataFrame:
    """Explode ``bytes`` into one row per ``line``, with a zero-based ``row_id`` within the range."""
    split_df = ranges_df.withColumn("lines", split_lines(decode_utf8(F.col("bytes"))))
    lines_df = split_df.select(
        *ranges_df.drop("bytes").columns,
        F.posexplode_outer("lines").alias("row_id", "line"),
    )
    return lines_df.filter(F.col("line").isNotNull())


def scan_lines(listing_df: DataFrame, root: str) -> DataFrame:
    """Return one row per line of each file, with the listing columns plus ``start, row_id, line``."""
    return split_ranges_into_lines(scan_ranges(listing_df, root))


def _read_range(
    range_bytes: int, repeat_header: bool, file: pa.NativeFile, row: dict
) -> bytes:
    file_size = file.size()
    range_end = min(row["start"] + range_bytes, file_size)
    line_start = (
        _after(_LINE_END_PATTERN, file, row["start"] - 1, range_end)
        if row["start"]
        else 0
    )
    if line_start >= range_end:
        return b""
    data = file.read_at(
        _after(_LINE_END_PATTERN, file, range_end - 1, file_size) - line_start,
        line_start,
    )
    if (
        repeat_header
        and (header_pos := _after(_NON_NEWLINE_PATTERN, file, 0, line_start))
        < line_start
    ):
        return (
            file.read_at(
                _after(_LINE_END_PATTERN, file, header_pos, line_start)
                - header_pos
                + 1,
                header_pos - 1,
            )
            + data
        )
    return data


def _after(pattern: re.Pattern, file: pa.NativeFile, start: int, limit: int) -> int:
    """Return the end offset of the first match at or after ``start``, capped at ``limit``."""
    for offset in range(start, limit - 1, _SEARCH_BYTES):
        match = pattern.search(file.read_at(_SEARCH_BYTES + 1, offset))
        if match and match.start() < _SEARCH_BYTES:
            return min(offset + match.end(), limit)
    return limit
