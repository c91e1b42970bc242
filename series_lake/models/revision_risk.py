"""Estimate from past snapshots the probability that each published value is revised in the next."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from series_lake.execution import materialize
from series_lake.functions.numbers import is_finite
from series_lake.operators.revisions import FEED_CELL_KEYS

_FEATURES = ["age_band", "preliminary", "corrected"]
_MAX_AGE_YEARS = 64
_AGE_BANDS_PER_DOUBLING = 3
_PRIOR_WEIGHT = 20


def predict_revisions(cells: DataFrame) -> DataFrame:
    """Score the cells in each feed's latest snapshot pair and flag those that were ``revised``.

    Statistical agencies tend to revise recent and preliminary values. The model is the revision
    rate per age band and footnote over all earlier pairs. Rates with few observations are shrunk
    toward their age band's rate, which is shrunk toward the overall rate, so scores are calibrated
    probabilities.

    Features come only from the earlier snapshot of a pair, so the latest cannot leak into a score.
    """
    examples_df = materialize(_build_labeled_examples(cells))
    is_training = ~F.col("is_last_pair")
    counts_df = materialize(
        examples_df.groupBy(*_FEATURES).agg(
            F.count_if(is_training).alias("n"),
            F.count_if(is_training & F.col("revised")).alias("n_revised"),
        )
    )
    overall_rate = counts_df.select(
        (F.sum("n_revised") + 1) / (F.sum("n") + 2)
    ).scalar()
    band_window = Window.partitionBy("age_band")
    band_rate = _smoothed_rate(
        F.sum("n_revised").over(band_window), F.sum("n").over(band_window), overall_rate
    )
    score = _smoothed_rate(F.col("n_revised"), F.col("n"), band_rate)
    model_df = counts_df.select(*_FEATURES, score.alias("score"))
    # Safe to broadcast: the model has at most one row per age band and status, fewer than 100 in total.
    scored_df = examples_df.filter("is_last_pair").join(
        F.broadcast(model_df), _FEATURES
    )
    return scored_df.select(*FEED_CELL_KEYS, "score", "revised")


def _build_labeled_examples(cells: DataFrame) -> DataFrame:
    """Build features and labels for cells with finite values in two consecutive snapshots of a feed."""
    cell_window = Window.partitionBy(*FEED_CELL_KEYS).orderBy("ingest_date")
    in_next_snapshot = F.lead("ingest_date").over(cell_window) == F.col("next_date")
    age_years = F.year("ingest_date") - F.col("year").cast("bigint")
    clamped_age = F.least(F.greatest(age_years, F.lit(0)), F.lit(_MAX_AGE_YEARS))
    return (
        cells.withColumn(
            "next_value", F.when(in_next_snapshot, F.lead("value").over(cell_window))
        )
        .filter(is_finite("value") & is_finite("next_value"))
        .select(
            *FEED_CELL_KEYS,
            F.floor(_AGE_BANDS_PER_DOUBLING * F.log2(clamped_age + 1)).alias(
                "age_band"
            ),
            "preliminary",
            "corrected",
            (F.col("value") != F.col("next_value")).alias("revised"),
            (F.col("age") == 1).alias("is_last_pair"),
        )
    )


def _smoothed_rate(n_revised: Column, n: Column, prior: Column) -> Column:
    return (n_revised + _PRIOR_WEIGHT * prior) / (n + _PRIOR_WEIGHT)
