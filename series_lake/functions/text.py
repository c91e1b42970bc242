"""Decode fetched bytes and split text into lines and fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def decode_utf8(body: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


def substring_after(text: Column, delimiter: str) -> Column:
    """Return the text after the first ``delimiter``, or "" if absent. Slices by byte offset for speed."""
    start = F.octet_length(F.substring_index(text, delimiter, 1)) + (
        len(delimiter.encode()) + 1
    )
    return F.substr(text.cast("binary"), start).cast("string")


def split_lines(text: Column) -> Column:
    """Split text into lines on LF, CRLF or CR. Return null for an empty string."""
    for line_ending in ("\r\n", "\r"):
        text = F.replace(text, F.lit(line_ending), F.lit("\n"))
    without_trailing_newline = F.left(
        text, F.length(text) - text.endswith("\n").cast("int")
    )
    return F.when(text != "", F.split(without_trailing_newline, "\n"))


def words(line: Column | str) -> Column:
    """Split a line on ASCII whitespace into non-empty tokens."""
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def split_csv_line(line: Column | str) -> Column:
    """Split a CSV line into a variable number of raw fields, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )


def csv_value(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_csv_line`. Return null if it is empty."""
    unquoted = F.substr(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z")
    return (
        F.when(field.isin("", '""'), None)
        .when(is_quoted, F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )
