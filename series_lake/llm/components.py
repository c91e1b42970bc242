"""Connected components of a graph with 64-bit integer node IDs."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.execution import materialize_as_table

# A star graph contracts within two passes under one node ordering; a path graph needs new orderings.
_PASSES_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for both endpoints of every edge ``(a, b)``, using a member node as component ID.

    Each pass relabels every node with the minimum of its neighbourhood under a pseudo-random ordering
    and drops the resulting self-loops. The graph shrinks by a constant factor on average, so a long
    chain takes a logarithmic number of passes. Every step is an aggregation with a map-side combine
    or a join of materialized tables, where adaptive query execution splits skewed keys.
    """
    edges = materialize_as_table(_deduplicate_edges(edges), "links")
    label_history = []
    for iteration in count():
        if edges.isEmpty():
            break
        labels = materialize_as_table(
            _find_min_neighbours(edges, iteration // _PASSES_PER_ORDER), "names"
        )
        for endpoint in ("a", "b"):
            edges = (
                edges.join(labels.toDF(endpoint, "name"), endpoint)
                .withColumn(endpoint, F.col("name"))
                .drop("name")
            )
        edges = materialize_as_table(_deduplicate_edges(edges), "links")
        label_history.append(labels)

    components = (
        label_history.pop() if label_history else edges.toDF("node", "component")
    )
    for labels in reversed(label_history):
        joined = labels.join(components.toDF("component", "later"), "component", "left")
        components = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return components


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a spanning forest that connects each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate((a, b)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter("a != b").select(*sorted_endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node: str):
        return F.xxhash64(F.lit(seed), node) if seed else F.col(node)

    min_endpoint = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("first", rank("first")).alias("component")
    )
