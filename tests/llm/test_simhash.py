import random
import re

import numpy as np
import pytest
import xxhash

from series_lake.llm import queries
from series_lake.llm.components import connected_components, spanning_edges
from series_lake.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
    build_similarity_edges,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    load_sample_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {frozenset(members) for members in components.values()}


def find_near_duplicate_groups(fingerprints, max_distance):
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def make_clustered_fingerprints(seed):
    """Generate signed 64-bit fingerprints that form a dense cluster, a chain and isolated pairs."""
    rng = random.Random(seed)

    def flip_bits(value, positions, count):
        return value ^ sum(1 << position for position in rng.sample(positions, count))

    centroid = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 26)
    fingerprints = [
        flip_bits(centroid, variable_bits, rng.randint(0, 7)) for _ in range(500)
    ] + [rng.getrandbits(64)]
    for _ in range(100):
        fingerprints.append(flip_bits(fingerprints[-1], range(64), 3))
    for _ in range(200):
        fingerprints += [
            value := rng.getrandbits(64),
            flip_bits(value, range(64), rng.randint(1, 6)),
        ]
    return {value - 2**63 for value in fingerprints}


def test_query_matches_brute_force(spark, data_root):
    fingerprints = {
        row[0]: reference_fingerprint(row[1])
        for row in load_sample_documents(data_root / "sf0.01")
    }
    expected = []
    for group in find_near_duplicate_groups(set(fingerprints.values()), 3):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in fingerprints.items()
            if fingerprint in group
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(doc_ids)) for doc_id in doc_ids
        ]
    assert_same_rows(queries.simhash_groups(spark, str(data_root / "sf0.01")), expected)


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(3, 1024), (3, 8), (0, 4), (1, 16), (5, 128)]
)
def test_similarity_edges_preserve_connectivity_for_any_shard_size(
    spark, set_conf, distance, shard_size
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    fingerprints = make_clustered_fingerprints(distance)
    fingerprints_df = make_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = build_similarity_edges(
        fingerprints_df, SimHashConfig(max_distance=distance, shard_size=shard_size)
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_near_duplicate_groups(
        fingerprints, distance
    )


def test_connected_components_on_ordered_chain_star_and_cycle(spark):
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(1500, leaf) for leaf in range(1000, 2000)]
        + [(-1, -2), (-2, -1)]
    )
    nodes = {node for edge in edges for node in edge}
    actual = connected_components(make_df(spark, edges, "a bigint, b bigint")).collect()
    assert len(actual) == len(nodes) and len({row.component for row in actual}) == 3
    assert find_connected_components(nodes, actual) == find_connected_components(
        nodes, edges
    )
    assert find_connected_components(
        nodes, zip(*spanning_edges(*np.array(edges).T))
    ) == find_connected_components(nodes, edges)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in group_near_duplicates(docs).collect()
    ]
    expected = [
        (doc_id, reference_fingerprint(text), doc_id if split_words(text) else 1)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(actual, expected)
    deduplicated = drop_near_duplicates(docs).collect()
    assert_same_rows(
        [row[:2] for row in deduplicated],
        {row[:2] for row in make_edge_case_rows() if split_words(row[1])} | {(1, None)},
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
