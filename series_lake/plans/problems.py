"""Record and log the feeds that a job skipped."""

import logging

from pyspark.sql import DataFrame

from series_lake.plans.lake import Lake
from series_lake.sources.tables import write_table

logger = logging.getLogger(__name__)

_MAX_LOGGED_EXAMPLES = 10


def report_problems(problems: DataFrame, lake: Lake, topic: str) -> DataFrame:
    """Write all ``feed, problem`` rows to ``problems/<topic>``, and log a warning if there are any."""
    path = lake.table(f"problems/{topic}")
    stored = write_table(problems.select("feed", "problem"), path)
    examples = ", ".join(
        f"{feed} ({problem})" for feed, problem in stored.take(_MAX_LOGGED_EXAMPLES)
    )
    if examples:
        logger.warning("Skipped feeds are listed in %s, among them: %s", path, examples)
    return stored
