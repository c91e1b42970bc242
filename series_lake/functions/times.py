"""Helpers for timezone-naive UTC timestamps. None depend on the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def to_naive_utc(dt: datetime | None = None) -> datetime:
    """Convert ``dt`` (default: the current time) to naive UTC. Naive input is assumed to be UTC."""
    dt = dt or datetime.now(UTC)
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def read_time(text: Column) -> Column:
    """Parse a ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` timestamp. Return null for other formats or invalid values."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in the ISO 8601 form that :func:`read_time` parses."""
    return F.translate(timestamp.cast("string"), " ", "T")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-size bucket of length ``width`` that contains ``timestamp``."""
    seconds = (timestamp - F.expr("timestamp_ntz'0001-01-01 00:00:00'")).cast("bigint")
    return F.floor(seconds / width.total_seconds())
