"""Data-quality checks on landed series files and on the observation table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from series_lake.execution import prepare_lookup, materialize, repartition_dense
from series_lake.functions.keys import HISTORY_FILE, RECENT_FILE
from series_lake.functions.numbers import (
    finite_or_null,
    is_finite,
    stable_mean,
    has_variation,
)
from series_lake.functions.quarters import PERIODS
from series_lake.operators.observations import (
    CELL_KEYS,
    filter_with_series_and_year,
    filter_with_series_id,
    filter_valid_observations,
)
from series_lake.operators.quarterly import pivot_quarters
from series_lake.operators.series_files import (
    get_distinct_files,
    is_data_line,
    is_header,
    select_file_lines,
    parse_lines,
    select_snapshot_lines,
    with_fields,
    filter_with_year_and_period,
)
from series_lake.operators.snapshots import select_snapshot_files


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines of all data files and add ``reason``: the first failed check, or null if valid.

    Blank lines and headers are dropped rather than reported as errors.
    """
    line = F.col("line")
    content_lines = select_snapshot_lines(lines, HISTORY_FILE, RECENT_FILE).filter(
        line.rlike(r"\S") & ~is_header(line)
    )
    reason = (
        F.when(~is_data_line(line), "not_data")
        .when(F.col("value").isNull() & ~line.rlike(r"^(?:\S++\s++){3}\S"), "short")
        .when(F.col("year").isNull(), "bad_year")
        .when(~F.col("period").isin(PERIODS), "bad_period")
        .when(finite_or_null("value").isNull(), "bad_value")
    )
    return with_fields(content_lines).withColumn("reason", reason)


def audit_series_files(lines: DataFrame, min_percent: int = 90) -> DataFrame:
    """Profile each snapshot's history file and flag drops in row count.

    A file is flagged if its row count is below ``min_percent`` percent of the previous snapshot's.

    Lines are pre-aggregated per cell to distribute a very large file across all tasks. All periods
    of a series and year share a partition, so partial aggregation reduces them to one row.
    """
    history_lines = select_snapshot_lines(lines, HISTORY_FILE)
    parsed = with_fields(
        history_lines.withColumn(
            "line", F.when(is_data_line(F.col("line")), F.col("line"))
        )
    )
    cell_counts = (
        repartition_dense(parsed, lines, "feed", "ingest_date", "series_id", "year")
        .groupBy("feed", "ingest_date", *CELL_KEYS)
        .agg(F.count("*").alias("n"), F.count("value").alias("n_values"))
    )
    n_rows = F.when(F.col("series_id").isNotNull(), F.col("n")).otherwise(0)
    profiles = cell_counts.groupBy("feed", "ingest_date").agg(
        F.sum("n").alias("n_lines"),
        F.sum(n_rows).alias("n_rows"),
        F.count_distinct("series_id").alias("n_series"),
        F.sum(F.when(F.col("year").isNull(), n_rows).otherwise(0)).alias(
            "n_null_years"
        ),
        (F.sum(n_rows) - F.sum("n_values")).alias("n_null_values"),
        (F.sum(n_rows) - F.count("series_id")).alias("n_repeats"),
    )
    previous_rows = F.lag("n_rows").over(
        Window.partitionBy("feed").orderBy("ingest_date")
    )
    is_below_threshold = F.col("n_rows") * 100 < F.col("previous_rows") * min_percent
    return profiles.withColumn("previous_rows", previous_rows).withColumn(
        "shrunk", is_below_threshold.eqNullSafe(True)
    )


def check_recent_files(lines: DataFrame) -> DataFrame:
    """Reconcile each snapshot's recent-years file with its history file and return mismatched cells.

    An incremental merge of the recent file only matches a full rebuild from the history file if the
    two agree. ``problem`` is ``differs``, ``not_in_history`` or, within the recent years only,
    ``not_in_recent``. Duplicate cells use their last line. Snapshots missing either file are skipped.
    """
    file_names = HISTORY_FILE, RECENT_FILE
    n_files = F.count("*").over(Window.partitionBy("feed", "ingest_date"))
    files = select_snapshot_files(get_distinct_files(lines), *file_names).withColumn(
        "n_files", n_files
    )
    observations = filter_with_year_and_period(
        parse_lines(select_file_lines(lines, files.filter("n_files = 2"), *file_names))
    )
    history_line_no, recent_line_no = (
        F.when(F.col("name") == name, F.col("line_no")) for name in file_names
    )
    snapshot_cell_keys = ["feed", "ingest_date", *CELL_KEYS]
    cells = (
        repartition_dense(observations, lines, *snapshot_cell_keys)
        .groupBy(*snapshot_cell_keys)
        .agg(
            F.count(history_line_no).alias("n_history"),
            F.count(recent_line_no).alias("n_recent"),
            F.max_by("value", recent_line_no).alias("recent_value"),
            F.max_by("value", history_line_no).alias("history_value"),
        )
    )
    is_old = (F.col("year") <= F.col("last_old_year")).eqNullSafe(True)
    problem = (
        F.when(F.col("n_history") == 0, "not_in_history")
        .when(F.col("n_recent") == 0, F.when(~is_old, "not_in_recent"))
        .when(~F.col("recent_value").eqNullSafe(F.col("history_value")), "differs")
    )
    cutoff_years = prepare_lookup(_compute_cutoff_years(observations), "shuffle_hash")
    checked = cells.join(cutoff_years, ["feed", "ingest_date"]).withColumn(
        "problem", problem
    )
    return checked.dropna(subset="problem").drop(
        "n_history", "n_recent", "last_old_year"
    )


def _compute_cutoff_years(observations: DataFrame) -> DataFrame:
    """Return, per snapshot, the year after which the recent file is expected to be complete.

    The cutoff is the latest year before the recent file's peak year (by row count) in which it has
    fewer than half as many rows as the history file, or null if it covers all years. The file's
    minimum year is not used because a single outlier would shift it.
    """
    is_recent = F.col("name") == RECENT_FILE
    year_counts = observations.groupBy("feed", "ingest_date", "year").agg(
        F.count_if(is_recent).alias("n_recent"),
        F.count_if(~is_recent).alias("n_history"),
    )
    peak_year = F.max(F.struct("n_recent", "year")).over(
        Window.partitionBy("feed", "ingest_date")
    )["year"]
    is_old = (F.col("year") < peak_year) & (2 * F.col("n_recent") < F.col("n_history"))
    old_years = year_counts.select(
        "feed", "ingest_date", F.when(is_old, F.col("year")).alias("year")
    )
    return old_years.groupBy("feed", "ingest_date").agg(
        F.max("year").alias("last_old_year")
    )


def find_stale_series(
    observations: DataFrame, catalog: DataFrame, max_years_behind: int = 1
) -> DataFrame:
    """Return active series whose last year lags their feed's by more than ``max_years_behind``.

    Such a series was probably discontinued without a successor being registered. A feed's year is
    the median of its series' last years, which is robust to outliers such as 9999.
    """
    active_series = catalog.filter(F.col("replaced_by").isNull()).select(
        "series_id", "feed"
    )
    last_years = (
        filter_valid_observations(observations)
        .groupBy("series_id")
        .agg(F.max("year").alias("last_year"))
    )
    series = materialize(last_years.join(active_series, "series_id"))
    # The aggregation buffer holds one count per distinct year, regardless of the number of series.
    median_year = F.expr("int(percentile_disc(0.5) WITHIN GROUP (ORDER BY last_year))")
    feed_years = series.groupBy("feed").agg(median_year.alias("feed_year"))
    years_behind = (F.col("feed_year").cast("bigint") - F.col("last_year")).alias(
        "years_behind"
    )
    return (
        series.join(prepare_lookup(feed_years), "feed")
        .select("series_id", "feed", "last_year", "feed_year", years_behind)
        .filter(F.col("years_behind") > max_years_behind)
    )


def check_catalog_coverage(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return series with data but no catalog entry, and active entries with no finite values."""
    counts = (
        filter_with_series_id(observations)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_finite("value")).alias("n_values"),
        )
    )
    entries = catalog.select("series_id", F.col("replaced_by").isNull().alias("live"))
    problem = F.when(F.col("live").isNull(), "uncatalogued").when(
        F.col("live") & (F.col("n_values") == 0), "no_values"
    )
    return (
        counts.join(entries, "series_id", "full")
        .fillna({"n_rows": 0, "n_values": 0})
        .select("series_id", problem.alias("problem"), "n_rows", "n_values")
        .filter(F.col("problem").isNotNull())
    )


def check_annual_rows(observations: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Return years whose published annual mean and quarterly mean differ by more than ``tolerance``."""
    quarter_mean = (F.col("q1") + F.col("q2") + F.col("q3") + F.col("q4")) / 4
    compared = pivot_quarters(observations).select(
        "series_id",
        "year",
        F.col("annual").alias("annual_value"),
        quarter_mean.alias("quarter_mean"),
        (F.col("annual") - quarter_mean).alias("difference"),
    )
    return compared.filter(F.abs("difference") > tolerance)


def dedupe_observations(observations: DataFrame) -> DataFrame:
    """Deduplicate to one row per cell, averaging finite values and setting ``conflict`` if they differ."""
    value = finite_or_null("value")
    return (
        filter_with_year_and_period(filter_with_series_and_year(observations))
        .groupBy(*CELL_KEYS)
        .agg(
            stable_mean(value).alias("value"),
            F.count("*").alias("n_rows"),
            has_variation(value).eqNullSafe(True).alias("conflict"),
        )
    )


def keyless_observations(observations: DataFrame) -> DataFrame:
    """Return rows with a null in any key column: ``series_id``, ``year`` or ``period``."""
    return observations.filter(
        F.isnull("series_id") | F.isnull("year") | F.isnull("period")
    )
