"""Extract file names from web directory listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.functions.keys import build_landing_key
from series_lake.functions.text import decode_utf8
from series_lake.functions.urls import build_sibling_url

# Regex for the names of published series files. It is matched anywhere in the page, so extraction
# does not depend on the listing's markup.
FILE_PATTERN = r"pr\.[A-Za-z0-9_.]+"


def with_listed_names(pages: DataFrame, pattern: str = FILE_PATTERN) -> DataFrame:
    """Replace each page's ``body`` with ``names``, the distinct ``pattern`` matches in code-point order."""
    matches = F.regexp_extract_all(decode_utf8(F.col("body")), F.lit(pattern), 0)
    return pages.withColumn("names", F.sort_array(F.array_distinct(matches))).drop(
        "body"
    )


def plan_downloads(listings: DataFrame) -> DataFrame:
    """Return one row per listed file, with its download URL and landing object key."""
    files = listings.select(
        "feed", "run_date", "url", F.posexplode("names").alias("index", "name")
    )
    return files.select(
        "feed",
        "run_date",
        "name",
        (F.col("index") + 1).alias("position"),
        build_sibling_url("url", "name").alias("file_url"),
        build_landing_key("feed", "run_date", "name").alias("object_key"),
    )
