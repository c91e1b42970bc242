"""Parse the lines of series files: ``series_id year period value footnote``, split on white space."""

from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from series_lake.execution import prepare_lookup, spread, with_columns_no_pushdown
from series_lake.functions.keys import HISTORY_FILE
from series_lake.functions.numbers import to_double, to_integer
from series_lake.functions.text import words
from series_lake.operators.snapshots import (
    select_latest_files,
    filter_by_key_suffix,
    select_snapshot_files,
)

_RELEASE_COLUMNS = [
    "feed",
    "ingest_date",
    "line_no",
    "series_id",
    "period",
    "year",
    "value",
    "footnote",
]


def is_header(line: Column) -> Column:
    """Check whether the line's first field is ``series_id``, with no leading whitespace."""
    return line.startswith("series_id") & line.rlike(r"^series_id(?:\s|\z)")


def is_data_line(line: Column, keep_header: bool = False) -> Column:
    """Check whether the line starts with an ASCII letter or digit, which excludes indented and comment lines."""
    starts_with_alnum = (line != "") & F.lit(ascii_letters + digits).contains(
        F.substring(line, 1, 1)
    )
    return starts_with_alnum if keep_header else starts_with_alnum & ~is_header(line)


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``series_id, period, year, value, footnote`` parsed from ``line``, without dropping rows.

    An empty field shifts subsequent fields left. Missing fields and unparseable numbers are null.
    """
    series_id, year, period, value, footnote = (
        F.get("fields", index) for index in range(5)
    )
    return with_columns_no_pushdown(
        lines.withColumn("fields", words("line")),
        series_id=series_id,
        period=period,
        year=to_integer(year),
        value=to_double(value),
        footnote=footnote,
    ).drop("fields")


def parse_lines(lines: DataFrame, keep_header: bool = False) -> DataFrame:
    """Parse data lines into observations. ``keep_header`` keeps headers as rows with null year and value."""
    return with_fields(lines.filter(is_data_line(F.col("line"), keep_header))).drop(
        "line"
    )


def get_distinct_files(lines: DataFrame) -> DataFrame:
    """Return the distinct object keys, so they can be parsed and filtered per file instead of per line."""
    return lines.select("object_key").distinct()


def file_chunk_key() -> Column:
    """Return a partition key that keeps adjacent lines together while splitting large files into chunks."""
    return F.xxhash64("object_key", F.shiftright("line_no", 10))


def select_file_lines(
    lines: DataFrame, files: DataFrame, *file_names: str
) -> DataFrame:
    """Filter lines to ``file_names`` and inner join them to ``files`` on ``object_key``."""
    return spread(filter_by_key_suffix(lines, *file_names), file_chunk_key()).join(
        prepare_lookup(files, "shuffle_hash"), "object_key"
    )


def select_snapshot_lines(lines: DataFrame, *file_names: str) -> DataFrame:
    """Return the lines of the named files in every snapshot, with ``feed``, ``ingest_date`` and ``name``."""
    if not lines.isStreaming:
        lines = spread(filter_by_key_suffix(lines, *file_names), file_chunk_key())
    return select_snapshot_files(lines, *file_names)


def parse_latest_release(lines: DataFrame, file_name: str = HISTORY_FILE) -> DataFrame:
    """Parse the observations from ``file_name`` in each feed's latest snapshot."""
    latest_files = (
        select_latest_files(get_distinct_files(lines), file_name)
        .filter("problem IS NULL")
        .drop("problem")
    )
    return parse_lines(select_file_lines(lines, latest_files, file_name)).select(
        *_RELEASE_COLUMNS
    )


def parse_all_releases(lines: DataFrame, file_name: str = HISTORY_FILE) -> DataFrame:
    """Parse the observations from ``file_name`` in every snapshot."""
    return parse_lines(select_snapshot_lines(lines, file_name)).select(
        *_RELEASE_COLUMNS
    )


def filter_with_year_and_period(observations: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``year`` and ``period``."""
    return observations.filter(F.col("year").isNotNull() & F.col("period").isNotNull())
