"""Deduplicate sequences of lines across a corpus using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from series_lake.functions.arrays import let
from series_lake.llm.expressions import (
    merge_windows,
    text_or_empty,
    total_interval_length,
)
from series_lake.llm.rows import KeyedRows


def remove_repeated_lines(
    docs: DataFrame,
    window: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Remove every line covered by a duplicate occurrence of a sliding window of ``window`` lines.

    Lines are split on ``\\n`` and compared verbatim using 96-bit hashes. Blank lines are excluded
    from windows and removed only when inside a removed passage. The first occurrence of a window
    is determined by smallest document ID, then by position. A later occurrence is removed in full
    even if it overlaps the first.

    Returns every row with its deduplicated text and the columns ``n_lines``, ``n_removed_lines`` and
    ``removed_lines``, the maximal ``(start, end)`` intervals of line numbers, zero-based and end
    exclusive. They replace input columns of the same names; other columns pass through.

    A null text stays null and has no lines. A text with fewer lines than a window is unchanged.
    Null IDs sort last, and a row hash breaks ties between equal IDs. Rows identical in all columns
    are treated as one document and get the same result. Empty input returns an empty DataFrame.

    Only first occurrences are computed, since all others are duplicates. This is an aggregation with
    a map-side combine, so even a window found in a third of all documents shuffles one row per task.
    """
    if window < 1:
        raise ValueError("A window needs at least one line")
    keyed_docs = KeyedRows(docs, id_column)
    windows = keyed_docs.select(id=F.col(id_column), text=F.col(text_column)).select(
        "key",
        "id",
        F.posexplode(_hash_line_windows(F.col("text"), window)).alias(
            "position", "hashes"
        ),
    )
    sort_key = F.struct(F.isnull("id"), "id", "key", "position")
    first_occurrences = (
        windows.groupBy("hashes.wide", "hashes.narrow")
        .agg(F.min(sort_key).alias("place"))
        .groupBy("place.key")
        .agg(F.collect_list("place.position").alias("positions"))
    )
    return keyed_docs.update(
        first_occurrences,
        lambda row: _remove_covered_lines(text_column, row["positions"], window),
    )


def _split_lines(text: Column) -> Column:
    return F.split(text_or_empty(text), "\n")


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _window_positions(non_blank_lines: Column, window: int) -> Column:
    num_windows = F.greatest(F.size(non_blank_lines) - (window - 1), F.lit(0))
    return F.transform(
        F.array_repeat(F.lit(0), num_windows), lambda _, position: position
    )


def _hash_line_windows(text: Column, window: int) -> Column:
    """Compute two independent hashes for each sliding window of ``window`` non-blank lines."""

    def hash_pair(wide_input: Column, narrow_input: Column) -> Column:
        return F.struct(
            F.xxhash64(wide_input).alias("wide"), F.hash(narrow_input).alias("narrow")
        )

    def hash_windows(line_hashes: Column) -> Column:
        windows = F.transform(
            _window_positions(line_hashes, window),
            lambda start: F.slice(line_hashes, start + 1, window),
        )
        return F.transform(
            windows, lambda hashes: hash_pair(hashes["wide"], hashes["narrow"])
        )

    return let(
        F.transform(
            F.filter(_split_lines(text), _is_non_blank),
            lambda line: hash_pair(line, line),
        ),
        hash_windows,
    )


def _find_repeated_intervals(
    lines: Column, first_positions: Column, window: int
) -> Column:
    """Return the line intervals covered by windows whose positions are not in ``first_positions``."""

    def to_line_intervals(non_blank_indices: Column) -> Column:
        duplicate_positions = F.array_except(
            _window_positions(non_blank_indices, window),
            F.coalesce(first_positions, F.array()),
        )
        return F.transform(
            merge_windows(F.sort_array(duplicate_positions), window),
            lambda interval: F.struct(
                non_blank_indices[interval["start"]].alias("start"),
                (non_blank_indices[interval["end"] - 1] + 1).alias("end"),
            ),
        )

    line_indices = F.transform(
        lines, lambda line, index: F.when(_is_non_blank(line), index)
    )
    return let(F.array_compact(line_indices), to_line_intervals)


def _remove_covered_lines(
    text_column: str, first_positions: Column, window: int
) -> Column:
    text = F.col(text_column)

    def remove_intervals(lines: Column, intervals: Column) -> Column:
        retained_slices = F.zip_with(
            F.array_prepend(intervals["end"], 0),
            F.array_append(intervals["start"], F.size(lines)),
            lambda start, end: F.slice(lines, start + 1, end - start),
        )
        return F.struct(
            F.when(
                text.isNotNull(), F.array_join(F.flatten(retained_slices), "\n")
            ).alias(text_column),
            F.when(text != "", F.size(lines))
            .otherwise(0)
            .cast("long")
            .alias("n_lines"),
            total_interval_length(intervals).alias("n_removed_lines"),
            intervals.alias("removed_lines"),
        )

    def deduplicate(lines: Column) -> Column:
        return let(
            _find_repeated_intervals(lines, first_positions, window),
            lambda intervals: remove_intervals(lines, intervals),
        )

    return let(_split_lines(text), deduplicate)
