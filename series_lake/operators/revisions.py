"""Track changes to published values and reports between releases.

A *cell* is keyed by feed, series, year and period. If a file has duplicates of a cell, the last
line is used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from series_lake.execution import (
    prepare_lookup,
    repartition_dense,
    repartition_dense_by_range,
)
from series_lake.functions.keys import HISTORY_FILE
from series_lake.functions.numbers import is_finite
from series_lake.operators.observations import CELL_KEYS
from series_lake.operators.series_files import (
    get_distinct_files,
    select_file_lines,
    parse_lines,
    filter_with_year_and_period,
)
from series_lake.operators.snapshots import build_snapshot_calendar

FEED_CELL_KEYS = ["feed", *CELL_KEYS]

# Footnote codes that statistical offices use to mark the status of a value.
_FOOTNOTE_FLAGS = {"preliminary": "P", "corrected": "R"}


def diff_latest_snapshots(lines: DataFrame) -> DataFrame:
    """Return the cells added, removed or revised between each feed's two latest history files."""
    calendar = build_snapshot_calendar(get_distinct_files(lines), HISTORY_FILE)
    latest_two_files = calendar.filter((F.col("age") < 2) & (F.col("n_snapshots") >= 2))
    observations = filter_with_year_and_period(
        parse_lines(select_file_lines(lines, latest_two_files, HISTORY_FILE))
    )
    old_line_no, new_line_no = (
        F.when(F.col("age") == age, F.col("line_no")) for age in (1, 0)
    )
    cells = (
        repartition_dense(observations, lines, *FEED_CELL_KEYS)
        .groupBy(*FEED_CELL_KEYS)
        .agg(
            F.bool_or(F.col("age") == 1).alias("in_old"),
            F.bool_or(F.col("age") == 0).alias("in_new"),
            F.max_by("value", old_line_no).alias("old_value"),
            F.max_by("value", new_line_no).alias("new_value"),
        )
    )
    change = _classify_change(
        "old_value", "new_value", gone="removed", differs="revised"
    )
    return cells.select(*FEED_CELL_KEYS, change, "old_value", "new_value").dropna(
        subset="change"
    )


def build_cell_history(lines: DataFrame) -> DataFrame:
    """Return one row per cell and snapshot, with its value, status flags and snapshot calendar columns.

    The result is partitioned by cell, so downstream windows and aggregations by cell need no shuffle.
    """
    calendar = build_snapshot_calendar(get_distinct_files(lines), HISTORY_FILE)
    observations = filter_with_year_and_period(
        parse_lines(select_file_lines(lines, calendar, HISTORY_FILE))
    )
    return (
        repartition_dense(observations, lines, *FEED_CELL_KEYS)
        .groupBy(*FEED_CELL_KEYS, "ingest_date", "next_date", "age")
        .agg(
            F.max_by("value", "line_no").alias("value"),
            *(
                F.max_by(F.col("footnote").eqNullSafe(code), "line_no").alias(flag)
                for flag, code in _FOOTNOTE_FLAGS.items()
            ),
        )
    )


def revision_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per cell and run of consecutive snapshots with the same value.

    ``valid_to`` is the first snapshot after the run, or null if the value is still current. All
    windows share one shuffle, and hold at most one row per snapshot.
    """
    cell_window = Window.partitionBy(*FEED_CELL_KEYS).orderBy("ingest_date")
    is_consecutive = (
        F.lag("next_date").over(cell_window).eqNullSafe(F.col("ingest_date"))
    )
    is_unchanged = F.lag("value").over(cell_window).eqNullSafe(F.col("value"))
    return (
        build_cell_history(lines)
        .withColumn("starts_run", ~(is_consecutive & is_unchanged))
        .withColumn(
            "version",
            F.sum(F.col("starts_run").cast("int")).over(cell_window).cast("int"),
        )
        .groupBy(*FEED_CELL_KEYS, "version")
        .agg(
            F.max("value").alias("value"),
            F.min("ingest_date").alias("valid_from"),
            F.max_by("next_date", "ingest_date").alias("valid_to"),
        )
    )


def compute_revision_bias(lines: DataFrame) -> DataFrame:
    """Compute the size and direction of revisions to first published values, per feed.

    Compares the first and last value of each cell that has a finite value in at least two snapshots.
    Cells first published as ``preliminary`` are grouped separately. Percentages exclude cells whose
    first value is zero.

    Use ``median_revision_pct`` to compare statistical offices: it is the approximate (lower) median
    over revised cells, estimated from a quantile sketch. The two means cover all cells and are
    sensitive to outliers, such as a single mistyped value.
    """
    cells = (
        build_cell_history(lines)
        .filter(is_finite("value"))
        .groupBy(*FEED_CELL_KEYS)
        .agg(
            F.count("*").alias("n_snapshots"),
            F.min_by("preliminary", "ingest_date").alias("preliminary"),
            F.min_by("value", "ingest_date").alias("first_value"),
            F.max_by("value", "ingest_date").alias("last_value"),
        )
        .filter(F.col("n_snapshots") > 1)
    )
    # Each task emits a sketch per feed it processes, so range-partition to limit the feeds per task.
    salted = cells.select(
        "feed",
        "preliminary",
        "first_value",
        "last_value",
        F.hash(*CELL_KEYS).alias("place"),
    )
    partitioned_by_feed = repartition_dense_by_range(salted, lines, "feed", "place")
    revision = F.col("last_value") - F.col("first_value")
    revision_pct = F.try_divide(100 * revision, F.abs("first_value"))
    return partitioned_by_feed.groupBy("feed", "preliminary").agg(
        F.count("*").alias("n_cells"),
        F.count_if(revision > 0).alias("n_raised"),
        F.count_if(revision < 0).alias("n_lowered"),
        F.percentile_approx(F.when(revision != 0, revision_pct), 0.5, 100_000).alias(
            "median_revision_pct"
        ),
        F.avg(revision_pct).alias("mean_revision_pct"),
        F.avg(F.abs(revision_pct)).alias("mean_abs_revision_pct"),
    )


def find_best_year_changes(reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the series that were added, dropped or changed best year between consecutive runs.

    ``runs`` lists every ``run_date``, since a run may have published no rows. To avoid a self-join,
    each row is exploded into the new side of its own run and the old side of the next run.
    """
    run_date = F.col("run_date")
    run_dates = runs.select(run_date).distinct()
    calendar = run_dates.withColumn(
        "days", run_dates.agg(F.collect_list(run_date)).scalar()
    ).select(
        run_date,
        F.when(run_date > F.array_min("days"), run_date).alias("own_run"),
        F.array_min(F.filter("days", lambda day: day > run_date)).alias("next_run"),
    )
    exploded = (
        reports.filter(F.col("series_id").isNotNull())
        .join(prepare_lookup(calendar), "run_date")
        .select(
            "series_id",
            "best_year",
            F.posexplode(F.array("next_run", "own_run")).alias("side", "run_date"),
        )
        .filter(run_date.isNotNull())
    )
    is_old = F.col("side") == 0
    is_new = F.col("side") == 1
    compared = exploded.groupBy(run_date, "series_id").agg(
        F.bool_or(is_old).alias("in_old"),
        F.bool_or(is_new).alias("in_new"),
        F.max(F.when(is_old, F.col("best_year"))).alias("old_year"),
        F.max(F.when(is_new, F.col("best_year"))).alias("new_year"),
    )
    change = _classify_change("old_year", "new_year", gone="dropped", differs="moved")
    return compared.select(
        run_date, "series_id", change, "old_year", "new_year"
    ).dropna(subset="change")


def _classify_change(old_col: str, new_col: str, gone: str, differs: str) -> Column:
    return (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), gone)
        .when(~F.col(old_col).eqNullSafe(F.col(new_col)), differs)
        .alias("change")
    )
