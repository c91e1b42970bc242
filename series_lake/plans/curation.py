"""Jobs that build cleaned tables, history tables and additional reports."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.execution import run_concurrently
from series_lake.operators import quality
from series_lake.operators.best_year import best_year
from series_lake.operators.enrichment import build_labelled_best_year
from series_lake.operators.observations import COLUMNS
from series_lake.operators.revisions import revision_history
from series_lake.operators.series_files import parse_all_releases
from series_lake.plans.lake import Lake
from series_lake.sources.reports import (
    LABELLED_BEST_YEAR_REPORT,
    write_report,
    write_report_history,
)
from series_lake.sources.tables import read_table, write_table

CHECKED_LINES_TABLE = "checked_lines"
UNIQUE_OBSERVATIONS_TABLE = "unique_observations"
KEYLESS_OBSERVATIONS_TABLE = "keyless_observations"
REVISION_HISTORY_TABLE = "revision_history"
BACKFILL_FOLDER = "backfill_best_year"


class ValidationResult(NamedTuple):
    """Written rows, split into valid (``clean``) and rejected (``set_aside``)."""

    clean: DataFrame
    set_aside: DataFrame


def quarantine_lines(lines: DataFrame, lake: Lake) -> ValidationResult:
    """Validate the lines of all data files and split them into clean and quarantined rows.

    A single write produces the partitions ``verdict=clean`` and ``verdict=quarantine``, so each
    line is parsed once and cannot end up in both.
    """
    is_rejected = F.col("reason").isNotNull()
    parsed_columns = [*COLUMNS, "footnote"]
    validated = quality.validate_lines(lines).select(
        "object_key",
        "line_no",
        "reason",
        F.when(is_rejected, F.col("line")).alias("line"),
        *(F.when(~is_rejected, F.col(name)).alias(name) for name in parsed_columns),
        F.when(is_rejected, "quarantine").otherwise("clean").alias("verdict"),
    )
    path = lake.table(CHECKED_LINES_TABLE)
    writer = validated.write.partitionBy("verdict").option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").parquet(path)
    stored = read_table(lines.sparkSession, path, validated.schema)
    is_clean = F.col("verdict") == "clean"
    return ValidationResult(
        clean=stored.filter(is_clean).select("object_key", "line_no", *parsed_columns),
        set_aside=stored.filter(~is_clean).select(
            "object_key", "line_no", "reason", "line"
        ),
    )


def dedupe_table(observations: DataFrame, lake: Lake) -> ValidationResult:
    """Write observations deduplicated by cell key, and rows without a valid key to a separate table."""
    deduplicated = quality.dedupe_observations(observations)
    keyless = quality.keyless_observations(observations)
    clean, rejected = run_concurrently(
        observations.sparkSession,
        lambda: write_table(deduplicated, lake.table(UNIQUE_OBSERVATIONS_TABLE)),
        lambda: write_table(keyless, lake.table(KEYLESS_OBSERVATIONS_TABLE)),
    )
    return ValidationResult(clean, rejected)


def build_revision_history(lines: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the revision history table, which tracks each observation's value over time."""
    return write_table(revision_history(lines), lake.table(REVISION_HISTORY_TABLE))


def backfill_best_year(lines: DataFrame, lake: Lake) -> DataFrame:
    """Publish a best-year report for every snapshot in ``lines``, partitioned by ingest date.

    All dates are computed in one pass. Partitions for dates absent from ``lines`` are unchanged.
    """
    reports = best_year(parse_all_releases(lines), "feed", "ingest_date")
    return write_report_history(
        reports, f"{lake.reports}/{BACKFILL_FOLDER}", "ingest_date"
    )


def publish_labelled_best_year(
    observations: DataFrame,
    catalog: DataFrame,
    population: DataFrame,
    lake: Lake,
    run_date: date,
) -> DataFrame:
    """Publish the best-year report with titles, labels and population; return the published rows."""
    report_df = build_labelled_best_year(observations, catalog, population)
    return write_report(report_df, lake.reports, LABELLED_BEST_YEAR_REPORT, run_date)
