"""Deterministic sampling of whole series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.execution import prepare_lookup, materialize
from series_lake.operators.observations import COLUMNS, filter_with_series_id

_HASH_RANGE = 2.0**64


def sample_series(
    observations: DataFrame, catalog: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all rows for about ``fraction`` of the series, with at least one series per sector.

    Series are selected by a hash of their id, so the sample does not depend on row order or
    partitioning. A sector with no selected series falls back to the one with the lowest hash.
    """
    normalized_hash = F.xxhash64(F.lit(seed), "series_id") / _HASH_RANGE + 0.5
    series = materialize(
        filter_with_series_id(observations)
        .select("series_id")
        .distinct()
        .join(catalog.select("series_id", "sector"), "series_id", "left")
    )
    fallback_series = (
        series.groupBy("sector")
        .agg(
            F.min_by("series_id", F.struct(normalized_hash, "series_id")).alias(
                "series_id"
            )
        )
        .filter(normalized_hash >= fraction)
    )
    sampled_series = series.filter(normalized_hash < fraction).unionByName(
        fallback_series
    )
    return observations.join(prepare_lookup(sampled_series), "series_id").select(
        "sector", *COLUMNS
    )
