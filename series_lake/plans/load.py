"""Rebuild the processed tables from the latest landed snapshot of every feed.

Each job takes an ``inventory`` of the lake's landing root, from ``list_latest_objects`` or ``list_objects``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.execution import dense_shuffles, materialize, run_concurrently
from series_lake.functions.json_text import is_valid_json
from series_lake.functions.keys import (
    DATA_FILE_PREFIX,
    HISTORY_FILE,
    POPULATION_FILE,
    extract_feed,
)
from series_lake.functions.text import decode_utf8
from series_lake.operators.code_files import parse_code_lines
from series_lake.operators.observations import COLUMNS
from series_lake.operators.population_documents import parse_documents, parse_json_lines
from series_lake.operators.series_files import parse_lines
from series_lake.operators.snapshots import (
    select_latest_files,
    get_latest_snapshots,
    parse_snapshot_keys,
)
from series_lake.plans.lake import Lake
from series_lake.plans.problems import report_problems
from series_lake.sources.archive import assign_line_numbers, read_numbered_lines
from series_lake.sources.objects import with_file_bodies
from series_lake.sources.tables import write_table, write_yearly_table
from series_lake.sources.text_files import (
    scan_lines,
    scan_ranges,
    split_ranges_into_lines,
)

OBSERVATIONS_TABLE = "observations"
POPULATION_TABLE = "population"
CODES_TABLE = "codes"

_FILE_COLUMNS = ("path", "size_bytes")


class LoadResult(NamedTuple):
    """The ``rows`` written to a table, and the ``skipped`` feeds with the reason for each."""

    rows: DataFrame
    skipped: DataFrame


def load_observations(
    inventory: DataFrame,
    lake: Lake,
    file_name: str = HISTORY_FILE,
    keep_header: bool = False,
) -> LoadResult:
    """Overwrite the observation table with the parsed lines of each feed's latest series file."""
    latest_files = materialize(
        select_latest_files(inventory, file_name, POPULATION_FILE, keep=_FILE_COLUMNS)
    )
    lines = scan_lines(_files(latest_files), lake.landing)
    observations = parse_lines(lines.select("feed", "line"), keep_header).select(
        "feed", *COLUMNS
    )
    # Each write task first sorts all of its rows by the partition column, year.
    with dense_shuffles(observations.sparkSession):
        return _replace_table(observations, latest_files, lake, OBSERVATIONS_TABLE)


def load_population(
    inventory: DataFrame,
    lake: Lake,
    file_name: str = POPULATION_FILE,
    expected_feeds: Sequence[str] = (),
) -> LoadResult:
    """Overwrite the population table with the records of each feed's latest JSON document."""
    latest_files = materialize(
        select_latest_files(
            inventory, file_name, HISTORY_FILE, expected_feeds, _FILE_COLUMNS
        )
    )
    files = with_file_bodies(_files(latest_files), lake.landing)
    documents = materialize(
        files.select("feed", decode_utf8(F.col("body")).alias("content"))
    )
    invalid_documents = documents.filter(~is_valid_json(F.col("content")))
    feed_statuses = latest_files.select("feed", "problem").union(
        invalid_documents.select("feed", F.lit("invalid_document"))
    )
    return _replace_table(
        parse_documents(documents), feed_statuses, lake, POPULATION_TABLE
    )


def load_population_lines(
    inventory: DataFrame,
    lake: Lake,
    file_name: str = POPULATION_FILE,
    expected_feeds: Sequence[str] = (),
) -> LoadResult:
    """Overwrite the population table with the records of each feed's latest JSON Lines file.

    A malformed line does not affect other lines. Each row includes its source ``line_no``.
    """
    latest_files = materialize(
        select_latest_files(
            inventory, file_name, HISTORY_FILE, expected_feeds, _FILE_COLUMNS
        )
    )
    records = parse_json_lines(read_numbered_lines(_files(latest_files), lake.landing))
    population = records.select(
        extract_feed(F.col("object_key")).alias("feed"), "line_no", "year", "population"
    )
    return _replace_table(population, latest_files, lake, POPULATION_TABLE)


def load_code_files(inventory: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the lookup table with the reference files and code lists in each feed's latest snapshot.

    All files except data files are loaded. Each is parsed using its own header, into one row per
    line and column; see :func:`~series_lake.operators.code_files.parse_code_lines`.
    """
    latest_files = parse_snapshot_keys(inventory).join(
        get_latest_snapshots(inventory), ["feed", "ingest_date"], "left_semi"
    )
    code_files = latest_files.filter(
        ~F.col("name").startswith(DATA_FILE_PREFIX)
    ).select("object_key", *_FILE_COLUMNS)
    byte_ranges = scan_ranges(materialize(code_files), lake.landing).drop(
        *_FILE_COLUMNS
    )
    lines = split_ranges_into_lines(
        byte_ranges.withColumn(
            "is_text", F.is_valid_utf8(F.col("bytes").cast("string"))
        )
    )
    codes = parse_code_lines(assign_line_numbers(lines))
    source_columns = "feed", F.col("ingest_date").alias("run_date"), "name"
    return write_table(
        parse_snapshot_keys(codes).select(
            *source_columns, *codes.drop("object_key").columns
        ),
        lake.table(CODES_TABLE),
    )


def _files(latest_files: DataFrame) -> DataFrame:
    return latest_files.filter(F.col("problem").isNull()).select(
        "feed", "object_key", *_FILE_COLUMNS
    )


def _replace_table(
    df: DataFrame, feed_statuses: DataFrame, lake: Lake, table_name: str
) -> LoadResult:
    written, skipped = run_concurrently(
        df.sparkSession,
        lambda: write_yearly_table(df, lake.table(table_name)),
        lambda: report_problems(
            feed_statuses.filter(F.col("problem").isNotNull()), lake, table_name
        ),
    )
    return LoadResult(written, skipped)
