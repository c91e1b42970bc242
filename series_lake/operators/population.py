"""Statistics on parsed population records: ``feed, year, population``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_VALID_YEAR_RANGE = (1, 9999)


def deduplicate_by_year(records: DataFrame, *group_cols: str) -> DataFrame:
    """Drop incomplete records and keep the maximum population per year and ``group_cols``."""
    complete_records = records.filter(
        F.col("year").isNotNull() & F.col("population").isNotNull()
    )
    return complete_records.groupBy(*group_cols, "year").agg(
        F.max("population").alias("population")
    )


def summarize_population(records: DataFrame) -> DataFrame:
    """Compute each area's year range, population mean and standard deviation, and compound annual growth factor."""
    yearly_population = deduplicate_by_year(
        records.filter(F.col("population") > 0), "feed"
    )
    growth_ratio = F.max_by("population", "year") / F.min_by("population", "year")
    year_span = F.max("year").cast("bigint") - F.min("year")
    return yearly_population.groupBy("feed").agg(
        F.count("*").alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg("population").alias("mean_population"),
        F.stddev_samp("population").alias("stddev_population"),
        F.pow(growth_ratio, F.try_divide(F.lit(1.0), year_span)).alias("growth_factor"),
    )


def find_population_revisions(history: DataFrame) -> DataFrame:
    """Find snapshots in which a year's population differs from the previously published value."""
    revision_window = Window.partitionBy("feed", "year").orderBy("ingest_date")
    with_previous = deduplicate_by_year(history, "feed", "ingest_date").select(
        "feed",
        "year",
        "ingest_date",
        F.lag("ingest_date").over(revision_window).alias("previous_date"),
        F.lag("population").over(revision_window).alias("old_population"),
        F.col("population").alias("new_population"),
    )
    return with_previous.filter(F.col("old_population") != F.col("new_population"))


def project_population(
    records: DataFrame, years_ahead: int = 3, min_years: int = 3
) -> DataFrame:
    """Extrapolate each area's population beyond its last year using a log-linear least-squares fit."""
    valid_records = records.filter(
        F.col("year").between(*_VALID_YEAR_RANGE) & (F.col("population") > 0)
    )
    log_population = F.log("population")
    trends = (
        deduplicate_by_year(valid_records, "feed")
        .groupBy("feed")
        .agg(
            F.count("*").alias("n_years"),
            F.max("year").alias("last_year"),
            F.avg("year").alias("mean_year"),
            F.avg(log_population).alias("mean_level"),
            F.regr_slope(log_population, "year").alias("slope"),
        )
        .filter(F.col("n_years") >= min_years)
    )
    future_years = F.sequence(F.col("last_year") + 1, F.col("last_year") + years_ahead)
    projected = F.exp(
        F.col("mean_level") + F.col("slope") * (F.col("year") - F.col("mean_year"))
    )
    return trends.withColumn("year", F.explode(future_years)).select(
        "feed", "year", projected.alias("projected")
    )
