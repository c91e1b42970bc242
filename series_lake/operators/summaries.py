"""Summary aggregations of the observation table: per series, per sector, and approximate distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.execution import materialize
from series_lake.functions.numbers import is_finite
from series_lake.operators.observations import (
    CELL_KEYS,
    COLUMNS,
    filter_with_series_id,
    filter_valid_observations,
)
from series_lake.operators.ranking import top_n_rows

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def summarize_series(observations: DataFrame) -> DataFrame:
    """Return each series' year range, count of rows with a non-null year, and mean of non-NaN values."""
    return (
        filter_with_series_id(observations)
        .groupBy("series_id")
        .agg(
            F.min("year").alias("min_year"),
            F.max("year").alias("max_year"),
            F.count("year").alias("n_obs"),
            F.avg(F.nanvl("value", F.lit(None))).alias("mean_value"),
        )
    )


def select_top_series(summary: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` series with the most observations, breaking ties by ascending series ID."""
    return top_n_rows(summary, k, F.desc("n_obs"), F.asc("series_id"))


def preview(observations: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, sorted by key and value so the result is deterministic."""
    sort_order = (F.asc_nulls_last(column) for column in (*CELL_KEYS, "value"))
    return top_n_rows(observations.select(*COLUMNS), n, *sort_order)


def rollup_by_sector_year(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute series count, value count and mean per measure, by sector and year with subtotals for both."""
    yearly_totals = (
        filter_valid_observations(observations)
        .groupBy("series_id", "year")
        .agg(F.count("*").alias("n_values"), F.sum("value").alias("total"))
    )
    by_sector = F.grouping("sector") == 0
    by_year = F.grouping("year") == 0
    grain = (
        F.when(by_sector & by_year, "sector_year")
        .when(by_sector, "sector")
        .when(by_year, "year")
        .otherwise("all")
    )
    grouping_sets = [
        ("measure", "sector", "year"),
        ("measure", "sector"),
        ("measure", "year"),
        ("measure",),
    ]
    return (
        yearly_totals.join(
            catalog.select("series_id", "measure", "sector"), "series_id", "left"
        )
        .groupingSets(grouping_sets, "measure", "sector", "year")
        .agg(
            grain.alias("grain"),
            F.count_distinct("series_id").alias("n_series"),
            F.sum("n_values").alias("n_values"),
            (F.sum("total") / F.sum("n_values")).alias("mean_value"),
        )
        .select(
            "measure", "grain", "sector", "year", "n_series", "n_values", "mean_value"
        )
    )


def estimate_value_quantiles(
    observations: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles per year and period, with a relative rank error of at most ``1 / accuracy``."""
    percentiles = F.percentile_approx("value", list(_QUANTILES.values()), accuracy)
    return (
        observations.filter(is_finite("value"))
        .groupBy("year", "period")
        .agg(
            F.count("*").alias("n_values"),
            *(percentiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def estimate_landed_cardinality(
    releases: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct series and cell keys per ingest date, plus an overall row with a null date.

    The overall row merges the daily HyperLogLog sketches, so the input is scanned once. The default
    sketch size gives a standard error under one percent.
    """
    cell_hash = F.xxhash64(*CELL_KEYS, F.col("year").isNull())
    daily_sketches = materialize(
        releases.groupBy("ingest_date").agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("series_id"), sketch_bits).alias("series"),
            F.hll_sketch_agg(cell_hash, sketch_bits).alias("cells"),
        )
    )
    overall_sketches = daily_sketches.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_union_agg("series").alias("series"),
        F.hll_union_agg("cells").alias("cells"),
    )
    return daily_sketches.unionByName(
        overall_sketches, allowMissingColumns=True
    ).select(
        "ingest_date",
        "n_rows",
        F.hll_sketch_estimate("series").alias("n_series"),
        F.hll_sketch_estimate("cells").alias("n_cells"),
    )
