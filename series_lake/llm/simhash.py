"""Group near-duplicate documents by SimHash, using an inverted index on fingerprint bytes."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from series_lake.execution import materialize_as_table, spread
from series_lake.functions.arrays import let
from series_lake.llm.batches import (
    batch_udf,
    iter_bounded_slices,
    sizes_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    task_text,
)
from series_lake.llm.components import connected_components, spanning_edges
from series_lake.llm.rows import KeyedRows

_FINGERPRINT_BYTES = 8
_SHINGLE_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in words and the maximum Hamming distance between near-duplicate fingerprints.

    ``shard_size`` limits how many fingerprints a task indexes together; it does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shard_size: int = 1024

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < _FINGERPRINT_BYTES:
            raise ValueError(
                "A shingle needs a word, and the distance must be from 0 to 7"
            )
        if self.shard_size < 2**self.max_distance:
            raise ValueError(
                "A shard must hold at least 2 ** max_distance fingerprints"
            )


def group_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, 64-bit ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if the Hamming distance between their fingerprints (see
    :func:`fingerprint`) is at most ``config.max_distance``. No match is missed, regardless of the
    size of a duplicate group.

    A null or empty text has fingerprint zero and is matched like any other. Null ids are ignored
    when choosing the smallest; a component with only null ids gets null. Duplicate rows and ids are
    preserved. Other columns are ignored. Empty input produces empty output.
    """
    members_df, representatives_df = _find_representatives(
        KeyedRows(docs, id_column), config, id_column, text_column
    )
    return members_df.join(representatives_df, "component").select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`group_near_duplicates`.

    The row with the smallest id is kept, with nulls last. Ties are broken by row hash.
    """
    keyed_rows = KeyedRows(docs, id_column)
    _, representatives_df = _find_representatives(
        keyed_rows, config, id_column, text_column
    )
    return keyed_rows.pick(representatives_df.select("leader.key"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed SimHash of a UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are ASCII-lowercased, space-joined word n-grams, including duplicates. A text with fewer
    than ``shingle_words`` words is a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SHINGLE_SEED))
    bit_counts = np.zeros(64, np.int64)
    while block := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(block, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(), signed=True
    )


def build_similarity_edges(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Build edges ``(a, b)`` between ``fingerprint`` values with the same connectivity as all near-duplicate pairs.

    Fingerprints at Hamming distance d have equal bytes in at least 8 - d positions. An inverted
    index from (position, byte) to fingerprints counts the matching bytes of each pair, and pairs
    that reach this threshold are verified by exact Hamming distance.

    A global index would have only 2,048 posting lists and so generate a fixed fraction of all pairs
    as candidates. The index is therefore built per shard (see :func:`_assign_shards`). Each task
    returns a spanning forest of its verified pairs instead of every pair.
    """

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mask, shard_ids, values in _iter_complete_shards(batches):
            a, b = spanning_edges(
                *_find_near_pairs(mask, shard_ids, values, config.max_distance)
            )
            yield pa.record_batch({"a": a, "b": b})

    shards_df = _assign_shards(
        fingerprints.select("fingerprint").distinct(), config
    ).select("mask", "bits", "fingerprint")
    return (
        shards_df.repartition("mask", "bits")
        .sortWithinPartitions("mask", "bits")
        .mapInArrow(generate_edges, "a long, b long")
    )


def _find_representatives(
    keyed_rows: KeyedRows, config: SimHashConfig, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the members as ``key, id, fingerprint, component``, and each component's representative as ``leader``."""
    fingerprint_udf = batch_udf(
        lambda: partial(_fingerprint_batch, shingle_words=config.shingle_words), "long"
    )
    texts = spread(keyed_rows.select(id=F.col(id_column), text=task_text(text_column)))
    fingerprints_df = materialize_as_table(
        texts.select("key", "id", fingerprint_udf("text").alias("fingerprint")),
        "simhashes",
    )
    components_df = connected_components(
        build_similarity_edges(fingerprints_df, config)
    ).toDF("fingerprint", "component")
    members_df = fingerprints_df.join(components_df, "fingerprint", "left")
    members_df = materialize_as_table(
        members_df.withColumn("component", F.coalesce("component", "fingerprint")),
        "members",
    )
    representative = F.min(F.struct(F.isnull("id").alias("last"), "id", "key"))
    return members_df, materialize_as_table(
        members_df.groupBy("component").agg(representative.alias("leader")), "leaders"
    )


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.int64(),
    )


def _assign_shards(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Assign each fingerprint to several ``(mask, bits)`` shards so that every near-duplicate pair shares one.

    A shard contains the fingerprints with the same ``bits`` under its ``mask``. If the remaining
    bits are divided into d + 1 groups, a pair within distance d matches on at least one group, so a
    shard can be split into sub-shards on those groups. Oversized shards are split until none remain.
    This terminates because fewer unmasked bits allow fewer distinct fingerprints.
    """
    refined_mask = F.explode(
        _refine_masks(F.col("mask"), config.max_distance + 1)
    ).alias("finer")
    subshard_columns = (
        F.col("finer").alias("mask"),
        F.col("finer").bitwiseAND(F.col("fingerprint")).alias("bits"),
        "fingerprint",
    )
    root_shard_df = fingerprints.withColumn("mask", F.lit(0).cast("long"))
    entries_df = root_shard_df.select("fingerprint", refined_mask).select(
        *subshard_columns
    )
    finalized_dfs = []
    while True:
        entries_df = materialize_as_table(entries_df, "shards")
        oversized_df = (
            entries_df.groupBy("mask", "bits")
            .count()
            .filter(F.col("count") > config.shard_size)
        )
        oversized_df = materialize_as_table(
            oversized_df.select("mask", "bits", refined_mask), "crowded"
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, finalized_dfs, entries_df)
        finalized_dfs.append(
            entries_df.join(oversized_df, ["mask", "bits"], "left_anti")
        )
        entries_df = (
            entries_df.join(oversized_df, ["mask", "bits"])
            .select(*subshard_columns)
            .distinct()
        )


def _refine_masks(mask: Column, n_groups: int) -> Column:
    """Split the unset bits of ``mask`` evenly into ``n_groups`` groups and return ``mask`` extended by each."""

    def extend_mask(free_bits: Column, group: Column) -> Column:
        group_bits = F.filter(
            free_bits,
            lambda _, index: F.floor(index * n_groups / F.size(free_bits)) == group,
        )
        return F.aggregate(group_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    unset_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)
    return let(
        unset_bits,
        lambda free_bits: F.transform(
            F.lit(list(range(n_groups))), lambda group: extend_mask(free_bits, group)
        ),
    )


def _iter_complete_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Rebatch sorted entries on shard boundaries, yielding ``(mask, shard_ids, fingerprints)``."""

    def iter_shard_batches(
        entries: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for start, end in pairwise(find_run_offsets(entries[0])):
            _, bits, values = entries[:, start:end]
            offsets = find_run_offsets(bits)
            for shard_slice in iter_bounded_slices(
                np.diff(offsets) ** 2, _PAIRS_PER_BATCH
            ):
                bounds = offsets[shard_slice.start : shard_slice.stop + 1]
                yield int(entries[0, start]), offsets_to_parent_indices(bounds), values[
                    bounds[0] : bounds[-1]
                ]

    pending = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        entries = np.hstack((pending, [column.to_numpy() for column in batch.columns]))
        complete, pending = np.hsplit(entries, [find_run_offsets(*entries[:2])[-2]])
        yield from iter_shard_batches(complete)
    yield from iter_shard_batches(pending)


def _find_near_pairs(
    mask: int, shard_ids: np.ndarray, values: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint pairs within each shard that pass the count filter and the Hamming distance check."""
    min_matches = _FINGERPRINT_BYTES - max_distance
    # Fully masked bytes are equal across a shard, so they count as matches without being indexed. At most
    # min_matches - 1 are skipped this way, so every qualifying pair still appears in a posting list.
    shared_positions = [
        position
        for position in range(_FINGERPRINT_BYTES)
        if mask >> 8 * position & 255 == 255
    ][: min_matches - 1]
    indexed_positions = (
        position
        for position in range(_FINGERPRINT_BYTES)
        if position not in shared_positions
    )
    candidates = [
        _generate_candidate_pairs(shard_ids << 8 | values >> 8 * position & 255)
        for position in indexed_positions
    ]
    pairs, match_counts = np.unique(np.concatenate(candidates), return_counts=True)
    left, right = np.divmod(
        pairs[match_counts + len(shared_positions) >= min_matches], len(values)
    )
    a, b = values[left], values[right]
    within_distance = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
    return a[within_distance], b[within_distance]


def _generate_candidate_pairs(index_keys: np.ndarray) -> np.ndarray:
    """Return all pairs i < j with the same index key, encoded as ``i * n + j`` for n entries."""
    order = np.argsort(index_keys, kind="stable")
    offsets = find_run_offsets(index_keys[order])
    pair_offsets = sizes_to_offsets(
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(order)) - 1
    )
    left = offsets_to_parent_indices(pair_offsets)
    right = left + 1 + np.arange(len(left)) - pair_offsets[left]
    return order[left] * len(order) + order[right]
