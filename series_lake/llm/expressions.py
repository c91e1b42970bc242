"""Column expressions for text and position intervals.

A *word* is a run of characters other than ASCII whitespace, matching ``\\S+`` in Spark.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from series_lake.functions.arrays import let


def text_or_empty(column: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(column, F.lit(""))


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(r"\S+")).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """Truncate the text after its first ``count`` words."""
    return F.array_join(
        F.slice(F.split(text, r"(?<=\S)(?=\s)"), 1, count.cast("int")), ""
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim the text. Null becomes an empty string."""
    return F.trim(F.regexp_replace(text_or_empty(text), r"\s{2,}|[\t-\r]", " "))


def merge_windows(starts: Column, width: int) -> Column:
    """Merge windows of ``width`` positions into maximal ``(start, end)`` intervals, end exclusive.

    ``starts`` must be sorted in ascending order. Overlapping and adjacent windows are merged.
    """

    def merge(sorted_starts: Column) -> Column:
        def has_gap(offset: int) -> Callable[[Column, Column], Column]:
            return lambda start, index: F.coalesce(
                F.abs(F.get(sorted_starts, index + offset) - start) > width, F.lit(True)
            )

        return F.zip_with(
            F.filter(sorted_starts, has_gap(-1)),
            F.filter(sorted_starts, has_gap(1)),
            lambda first, last: F.struct(
                first.alias("start"), (last + width).alias("end")
            ),
        )

    return let(starts, merge)


def total_interval_length(intervals: Column) -> Column:
    """Sum the lengths of disjoint intervals."""
    return F.aggregate(
        intervals,
        F.lit(0).cast("long"),
        lambda acc, interval: acc + interval["end"] - interval["start"],
    )
