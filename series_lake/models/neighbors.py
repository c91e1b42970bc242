"""Find the most correlated series using approximate nearest neighbour search.

This is a two-level inverted file (IVF) index. Sampled shapes serve as pivots, and each shape is
indexed in the *region* of its nearest pivot. Spark routes each query shape (*seeker*) to its few
nearest regions. There, a second set of pivots partitions the indexed shapes (*members*) into *cells*
of a fixed average size, and a query is only compared with the members of its nearest cells. The
number of regions and cells to probe depends on the data, so it is calibrated against the exact
neighbours of a sample.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from series_lake.execution import prepare_lookup, materialize
from series_lake.sources.tables import empty_table

_MIN_CELLS_PER_REGION = 16
_MAX_MATRIX_ELEMENTS = 1 << 24
_DEDUP_DECIMALS = 11
_NEIGHBORS_SCHEMA = "series_id string, neighbor_id string, correlation double"

_SearchFn = Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def find_nearest_neighbors(
    shapes: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    cell_rows: int = 64,
    block_rows: int = 32_768,
    calibration_shapes: int = 500,
) -> DataFrame:
    """Return up to ``k`` neighbours per series with exact correlations, at about the target ``recall``.

    Duplicate shapes are queried once, and only ``k + 1`` of them are indexed, since more could not
    change any returned correlation. A cell averages ``cell_rows`` shapes regardless of input size,
    and a task holds at most about ``block_rows``. ``calibration_shapes`` is the sample size used to
    calibrate the number of probes; it does not limit which shapes are indexed or queried.
    """
    spark = shapes.sparkSession
    rounded = F.transform(
        "shape", lambda x: F.rint(x * 10**_DEDUP_DECIMALS).cast("bigint")
    )
    shapes = materialize(shapes.withColumn("shape_id", F.md5(rounded.cast("string"))))
    indexed_df = materialize(
        _top_n_per_group(shapes, k + 1, "shape_id", F.asc("series_id"))
    )
    distinct_df = indexed_df.filter(F.col("place") == 1)
    n_distinct = distinct_df.count()
    if not n_distinct:
        return empty_table(spark, _NEIGHBORS_SCHEMA)

    # Shape ids are hashes, so taking either end of their sort order gives a fixed-size random sample.
    n_pivots = min(
        math.isqrt(n_distinct), n_distinct // (_MIN_CELLS_PER_REGION * cell_rows) + 1
    )
    pivots, sample_queries = (
        spark.sparkContext.broadcast(
            _to_matrix(distinct_df.orderBy(order).limit(n).toArrow()["shape"])
        )
        for order, n in (
            (F.asc("shape_id"), n_pivots),
            (F.desc("shape_id"), calibration_shapes),
        )
    )
    # Recall is lost in three stages: selecting regions, limiting the probes, and selecting cells.
    stage_recall = recall ** (1 / 3)
    search_fn = partial(
        _search_cells,
        cell_rows=cell_rows,
        recall=stage_recall,
        n_trials=calibration_shapes,
    )
    n_probes = _calibrate_num_probes(
        indexed_df, pivots, sample_queries, k, stage_recall
    )
    routed_df = materialize(
        indexed_df.withColumn(
            "regions", _find_nearest_regions(pivots, n_probes, search_fn)
        )
    )

    matches_df = _top_n_per_group(
        _search_regions(routed_df, k + 1, block_rows, search_fn),
        k + 1,
        "shape_id",
        F.desc("correlation"),
        "id",
    )
    nearest_df = matches_df.groupBy("shape_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "id", "correlation"))).alias(
            "closest"
        )
    )
    neighbors = F.slice(
        F.filter("closest", lambda entry: entry["id"] != F.col("series_id")), 1, k
    )
    return (
        shapes.join(prepare_lookup(nearest_df), "shape_id")
        .select("series_id", F.inline(neighbors))
        .select("series_id", F.col("id").alias("neighbor_id"), "correlation")
    )


def _calibrate_num_probes(
    indexed_df: DataFrame,
    pivots: Broadcast,
    sample_queries: Broadcast,
    k: int,
    recall: float,
) -> int:
    """Return the number of regions to probe for the sample queries to reach the target ``recall``."""

    def find_exact_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = _to_matrix(batch["shape"])
            indices, correlations = _top_k_correlated(
                sample_queries.value, candidates, k + 1
            )
            regions, _ = _top_k_correlated(candidates[indices.ravel()], pivots.value, 1)
            query_indices = np.repeat(np.arange(len(indices)), indices.shape[1])
            yield pa.record_batch(
                {
                    "trial": query_indices,
                    "region": regions.ravel(),
                    "correlation": correlations.ravel(),
                }
            )

    matches_df = indexed_df.select("shape").mapInArrow(
        find_exact_matches, "trial bigint, region bigint, correlation double"
    )
    # Drop each query's top match, which is the query itself.
    ground_truth = (
        _top_n_per_group(matches_df, k + 1, "trial", F.desc("correlation"))
        .filter("place > 1")
        .toArrow()
    )
    if not ground_truth.num_rows:
        return 1
    region_ranks = (
        np.argsort(np.argsort(-sample_queries.value @ pivots.value.T, axis=1), axis=1)
        + 1
    )
    return int(
        np.quantile(
            region_ranks[ground_truth["trial"], ground_truth["region"]],
            recall,
            method="higher",
        )
    )


def _find_nearest_regions(
    pivots: Broadcast, n_probes: int, search_fn: _SearchFn
) -> Column:
    @F.arrow_udf("array<bigint>")
    def nearest_regions_udf(shapes: pa.Array) -> pa.Array:
        regions, _ = search_fn(_to_matrix(shapes), pivots.value, n_probes)
        offsets = np.arange(0, regions.size + 1, regions.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, regions.ravel())

    return nearest_regions_udf("shape")


def _search_regions(
    routed_df: DataFrame, k: int, block_rows: int, search_fn: _SearchFn
) -> DataFrame:
    """Find the top ``k`` matches per query for every pair of query and member blocks in each region."""

    def search_block(seekers: pa.Table, members: pa.Table) -> pa.Table:
        if not (seekers.num_rows and members.num_rows):
            return pa.table({})
        seekers = seekers.sort_by("id")
        members = members.sort_by("id")
        indices, scores = search_fn(
            _to_matrix(seekers["shape"]), _to_matrix(members["shape"]), k
        )
        return pa.table(
            {
                "shape_id": seekers["id"].take(
                    np.repeat(np.arange(len(indices)), indices.shape[1])
                ),
                "id": members["id"].take(indices.ravel()),
                "correlation": scores.ravel(),
            }
        )

    probes_df = routed_df.select("*", F.posexplode("regions").alias("probe", "region"))
    is_query = F.col("place") == 1
    is_member = F.col("probe") == 0
    block_counts_df = probes_df.groupBy("region").agg(
        (F.floor(F.count_if(is_query) / block_rows) + 1).alias("seeker_blocks"),
        (F.floor(F.count_if(is_member) / block_rows) + 1).alias("member_blocks"),
    )
    probes_df = probes_df.join(prepare_lookup(block_counts_df), "region")
    query_groups, member_groups = (
        probes_df.filter(condition)
        .select(
            F.col(id_column).alias("id"),
            F.col("shape").alias("shape"),
            F.col("region").alias("region"),
            F.pmod(F.xxhash64(id_column), f"{side}_blocks").alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )
        .groupBy("region", "seeker_block", "member_block")
        for condition, id_column, side, other_side in (
            (is_query, "shape_id", "seeker", "member"),
            (is_member, "series_id", "member", "seeker"),
        )
    )
    return query_groups.cogroup(member_groups).applyInArrow(
        search_block, "shape_id string, id string, correlation double"
    )


def _search_cells(
    seekers: np.ndarray,
    members: np.ndarray,
    k: int,
    cell_rows: int,
    recall: float,
    n_trials: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate :func:`_top_k_correlated`, probing only as many cells as ``recall`` requires."""
    if len(seekers) <= n_trials or len(members) <= max(k, cell_rows):
        return _top_k_correlated(seekers, members, k)
    rng = np.random.default_rng(0)
    pivots = rng.choice(members, len(members) // cell_rows, replace=False)
    member_cells = _top_k_correlated(members, pivots, 1)[0][:, 0]
    sample_queries = rng.choice(seekers, n_trials, replace=False)
    cell_ranks = np.argsort(np.argsort(-sample_queries @ pivots.T, axis=1), axis=1) + 1
    required_probes = np.take_along_axis(
        cell_ranks,
        member_cells[_top_k_correlated(sample_queries, members, k)[0]],
        axis=1,
    )
    probed_cells, _ = _top_k_correlated(
        seekers, pivots, int(np.quantile(required_probes, recall, method="higher"))
    )

    indices = np.zeros((len(seekers), k), np.int64)
    scores = np.full((len(seekers), k), -np.inf)
    for member_indices, probe_indices in zip(
        *(
            _group_indices_by_cell(cells, len(pivots))
            for cells in (member_cells, probed_cells.ravel())
        )
    ):
        if len(member_indices) and len(
            query_indices := probe_indices // probed_cells.shape[1]
        ):
            match_indices, match_scores = _top_k_correlated(
                seekers[query_indices], members[member_indices], k
            )
            candidate_scores = np.hstack((scores[query_indices], match_scores))
            top_k = np.argsort(-candidate_scores, axis=1)[:, :k]
            indices[query_indices] = np.take_along_axis(
                np.hstack((indices[query_indices], member_indices[match_indices])),
                top_k,
                axis=1,
            )
            scores[query_indices] = np.take_along_axis(candidate_scores, top_k, axis=1)
    if (is_incomplete := np.isinf(scores[:, -1])).any():
        indices[is_incomplete], scores[is_incomplete] = _top_k_correlated(
            seekers[is_incomplete], members, k
        )
    return indices, scores


def _group_indices_by_cell(cells: np.ndarray, n_cells: int) -> list[np.ndarray]:
    return np.split(
        np.argsort(cells, kind="stable"),
        np.cumsum(np.bincount(cells, minlength=n_cells))[:-1],
    )


def _top_n_per_group(
    df: DataFrame, n: int, group_key: str, *order_by: Column | str
) -> DataFrame:
    """Return the first ``n`` rows of each group. Spark applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def _to_matrix(shapes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(shapes, pa.ChunkedArray):
        shapes = shapes.combine_chunks()
    return shapes.flatten().to_numpy().reshape(len(shapes), -1)


def _top_k_correlated(
    seekers: np.ndarray, members: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and correlations of each query's top ``k`` members, highest correlation first."""
    k = min(k, len(members))
    batch_size = max(1, _MAX_MATRIX_ELEMENTS // len(members))
    indices, scores = [], []
    for start in range(0, len(seekers), batch_size):
        dot_products = seekers[start : start + batch_size] @ members.T
        top_k = np.argpartition(dot_products, -k, axis=1)[:, -k:]
        order = np.argsort(-np.take_along_axis(dot_products, top_k, axis=1), axis=1)
        indices.append(np.take_along_axis(top_k, order, axis=1))
        scores.append(np.take_along_axis(dot_products, indices[-1], axis=1))
    return np.concatenate(indices), np.clip(
        np.concatenate(scores) / members.shape[1], -1, 1
    )
