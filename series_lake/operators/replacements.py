"""Resolve retired series ids to their current replacements."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.execution import materialize_as_table

_JUMPS_PER_PASS = 3


def resolve_replacements(catalog: DataFrame) -> DataFrame:
    """Resolve each catalog entry's replacement chain to ``series_id, outcome, current_id, hops``.

    The outcome is ``current`` if the chain ends at an active entry, ``unknown`` if it ends at an id
    missing from the catalog, and ``loop`` if it runs into a cycle.

    Uses pointer jumping, with several jumps per pass, so a chain of length n takes O(log n) passes.
    Chains resolve in order of length, so if a pass resolves none, all remaining chains are loops.
    Active entries are excluded from the passes, and only unresolved chains are rewritten. Adaptive
    query execution handles the join skew when many chains point to the same id.
    """
    is_active = F.col("replaced_by").isNull()
    outcome = F.col("outcome")
    chains = _init_chains(catalog)
    resolved_dfs, prev_n_unresolved = [], None
    while True:
        chains = materialize_as_table(chains, "chains")
        resolved_dfs.append(chains.filter(outcome.isNotNull()))
        unresolved = chains.filter(outcome.isNull())
        n_unresolved = unresolved.count()
        if n_unresolved in (0, prev_n_unresolved):
            break
        all_chains = reduce(DataFrame.unionByName, resolved_dfs[:-1], chains)
        chains = unresolved
        prev_n_unresolved = n_unresolved
        for _ in range(_JUMPS_PER_PASS):
            chains = _advance_chains(chains, all_chains)

    active = catalog.filter(is_active).selectExpr(
        "series_id", "'current' AS outcome", "series_id AS current_id", "0 AS hops"
    )
    loops = unresolved.selectExpr("series_id", "'loop' AS outcome")
    return reduce(DataFrame.unionByName, resolved_dfs, active).unionByName(
        loops, allowMissingColumns=True
    )


def _init_chains(catalog: DataFrame) -> DataFrame:
    """Pair each retired id with its direct successor. The outcome is null for unresolved chains."""
    is_retired = F.col("replaced_by").isNotNull()
    edges = catalog.filter(is_retired).select(
        "series_id", F.col("replaced_by").alias("current_id")
    )
    successors = catalog.select(
        F.col("series_id").alias("current_id"), is_retired.alias("goes_on")
    )
    outcome = F.when(F.col("goes_on").isNull(), "unknown").when(
        ~F.col("goes_on"), "current"
    )
    return edges.join(successors, "current_id", "left").select(
        "series_id", outcome.alias("outcome"), "current_id", F.lit(1).alias("hops")
    )


def _advance_chains(chains: DataFrame, all_chains: DataFrame) -> DataFrame:
    """Apply one pointer jump. Resolved chains end at a non-retired id, so they have no match and are unchanged."""
    targets = all_chains.toDF("current_id", "next_outcome", "next_id", "next_hops")
    return chains.join(targets, "current_id", "left").select(
        "series_id",
        F.coalesce("outcome", "next_outcome").alias("outcome"),
        F.coalesce("next_id", "current_id").alias("current_id"),
        # Only loops can overflow, and their hop count is discarded.
        F.try_add("hops", F.coalesce("next_hops", F.lit(0))).alias("hops"),
    )


def splice_series(points: DataFrame, resolved: DataFrame) -> DataFrame:
    """Build one history per current id, taking each quarter's value from the series with the fewest hops."""
    retired = resolved.filter(F.col("hops") > 0).select(
        "series_id", "current_id", "hops"
    )
    candidate = F.struct(
        F.coalesce("hops", F.lit(0)).alias("hops"), "series_id", "value"
    )
    return (
        points.join(retired, "series_id", "left")
        .groupBy(
            F.coalesce("current_id", "series_id").alias("current_id"), "year", "quarter"
        )
        .agg(F.min(candidate).alias("source"))
        .select(
            "current_id",
            "year",
            "quarter",
            F.col("source.series_id").alias("source_id"),
            "source.value",
        )
    )
