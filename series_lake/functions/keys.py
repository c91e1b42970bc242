"""Build and parse landing zone object keys of the form ``<feed>ingest_dt=YYYY/MM/DD/<name>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from series_lake.functions.text import substring_after

# The partition marker that follows the feed prefix, and the names of the files that the jobs read.
PARTITION_MARKER = "ingest_dt="
DATA_FILE_PREFIX = "pr.data."
HISTORY_FILE = "pr.data.1.AllData"
RECENT_FILE = "pr.data.0.Current"
POPULATION_FILE = "population.json"


def extract_feed(key: Column) -> Column:
    """Return the feed prefix before the first partition marker, or null if there is no marker."""
    return F.when(
        key.contains(PARTITION_MARKER), F.substring_index(key, PARTITION_MARKER, 1)
    )


def ingest_date_of(key: Column) -> Column:
    """Parse the date after the first partition marker, or null if invalid. Month and day default to 1."""
    date_text = F.regexp_extract(
        substring_after(key, PARTITION_MARKER), r"^(?!0000)\d{4}(?:/\d\d){0,2}", 0
    )
    return F.replace(date_text, F.lit("/"), F.lit("-")).try_cast("date")


def extract_file_name(key: Column) -> Column:
    """Return the non-empty path after a full ``YYYY/MM/DD/`` partition, or null for any other key."""
    suffix = substring_after(key, PARTITION_MARKER)
    return F.when(suffix.rlike(r"(?s)^\d{4}/\d\d/\d\d/."), F.substr(suffix, F.lit(12)))


def build_snapshot_prefix(feed: Column | str, ingest_date: Column | str) -> Column:
    """Build the key prefix for a feed and ingest date."""
    return F.concat(
        feed, F.lit(PARTITION_MARKER), F.date_format(ingest_date, "yyyy/MM/dd/")
    )


def build_landing_key(
    feed: Column | str, ingest_date: Column | str, file_name: Column | str
) -> Column:
    """Build the object key for a file in a snapshot."""
    return F.concat(build_snapshot_prefix(feed, ingest_date), file_name)
