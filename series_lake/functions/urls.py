"""URL helpers. These use regexes because ``parse_url`` rejects some URLs that servers accept."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Return the lowercase URL authority (host plus any user info and port), or null if ``://`` is missing."""
    return F.when(
        url.contains("://"), F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))
    )


def build_sibling_url(page_url: Column | str, file_name: Column | str) -> Column:
    """Build the URL of ``file_name`` in the same directory as ``page_url``."""
    return F.concat(F.regexp_extract(page_url, r"^[^?#]*/", 0), file_name)
