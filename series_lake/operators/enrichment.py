"""Enrich series with population data and catalog labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.execution import prepare_lookup
from series_lake.functions.numbers import finite_or_null, stable_mean, has_variation
from series_lake.operators.best_year import best_year, compute_yearly_totals
from series_lake.operators.observations import (
    COLUMNS,
    filter_with_series_and_year,
    filter_with_series_id,
    filter_valid_observations,
)
from series_lake.operators.population import deduplicate_by_year


def enrich_by_year(observations: DataFrame, population: DataFrame) -> DataFrame:
    """Left join observations to population on year. Duplicate population years fan out the rows."""
    return observations.join(
        population.select("year", "population"), "year", "left"
    ).select(*COLUMNS, "population")


def enrich_as_of_year(observations: DataFrame, population: DataFrame) -> DataFrame:
    """As-of join each observation to the latest population record in or before its year.

    The lookup is resolved once per distinct year, so the observations only need an equi-join.
    """
    population_record = F.struct(F.col("year").alias("population_year"), "population")
    timeline = deduplicate_by_year(population).agg(F.collect_list(population_record))
    candidates = F.filter(
        "timeline", lambda entry: entry["population_year"] <= F.col("year")
    )
    lookup = (
        observations.select("year")
        .distinct()
        .withColumn("timeline", timeline.scalar())
        .select("year", F.array_max(candidates).alias("latest"))
        .select("year", "latest.*")
    )
    return observations.join(prepare_lookup(lookup), "year", "left").select(
        *COLUMNS, "population_year", "population"
    )


def enrich_by_area(
    observations: DataFrame, feeds: DataFrame, population: DataFrame
) -> DataFrame:
    """Join each feed's observations to the population of the area that the feed covers."""
    feed_mapping = feeds.select("feed", "population_feed")
    population_lookup = prepare_lookup(
        population.withColumnRenamed("feed", "population_feed")
    )
    return (
        observations.join(feed_mapping, "feed", "left")
        .join(population_lookup, ["population_feed", "year"], "left")
        .select("feed", "population_feed", *COLUMNS, "population")
    )


def compute_value_per_capita(
    observations: DataFrame, population: DataFrame
) -> DataFrame:
    """Compute each series' yearly sum of finite values, in total and per million inhabitants."""
    totals = compute_yearly_totals(
        filter_with_series_and_year(observations).withColumn(
            "value", finite_or_null("value")
        )
    )
    positive_population = F.when(F.col("population") > 0, F.col("population"))
    return totals.join(deduplicate_by_year(population), "year", "left").select(
        "series_id",
        "year",
        "year_sum",
        "population",
        (F.col("year_sum") * 1_000_000 / positive_population).alias("per_million"),
    )


def build_labelled_best_year(
    observations: DataFrame, catalog: DataFrame, population: DataFrame
) -> DataFrame:
    """Build the best-year report with each series' labels and that year's population."""
    label_cols = ["title", "sector", "measure"]
    labels = catalog.select(
        "series_id", *(F.nullif(name, F.lit("")).alias(name) for name in label_cols)
    )
    population_by_year = deduplicate_by_year(population).withColumnRenamed(
        "year", "best_year"
    )
    return (
        best_year(filter_with_series_id(observations))
        .join(labels, "series_id", "left")
        .join(population_by_year, "best_year", "left")
        .select(
            "series_id",
            *label_cols,
            "best_year",
            "summed_value_for_best_year",
            "population",
        )
    )


def compute_population_correlation(
    observations: DataFrame, population: DataFrame, min_years: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of each series' yearly mean with population; null if either is constant."""
    yearly_means = (
        filter_valid_observations(observations)
        .groupBy("series_id", "year")
        .agg(stable_mean("value").alias("x"))
    )
    stddev_product = F.when(
        has_variation("x") & has_variation("population"),
        F.stddev_pop("x") * F.stddev_pop("population"),
    )
    return (
        yearly_means.join(deduplicate_by_year(population), "year")
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n_years"),
            F.try_divide(F.covar_pop("x", "population"), stddev_product).alias(
                "correlation"
            ),
        )
        .filter(F.col("n_years") >= min_years)
    )
