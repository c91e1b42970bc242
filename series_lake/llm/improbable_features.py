"""Select the rarest byte windows in a batch of texts and store them in sequences of Bloom filters."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from series_lake.llm.batches import (
    binary_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    get_text_buffers,
)

ENTROPY_LEVELS = 1001
FILTER_BYTES = 256
FEATURES_PER_FILTER = 160
_FILTER_BITS = 8 * FILTER_BYTES
_NUM_BLOOM_HASHES = 5
# Small enough for working arrays to fit in the CPU cache and positions to fit in the low bits of a rank.
_SEGMENT_BYTES = 1 << 17
_POSITION_BITS = 20
_FILTER_PAIRS_PER_BATCH = 1 << 14
# An overlap is significant only if it is this many standard deviations above the chance level.
_SIGNIFICANCE_THRESHOLD = 4


def window_entropy(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the Shannon entropy of every sliding byte window, scaled from 0 to 1000 (the maximum).

    The entropy is updated incrementally, since only the counts of the outgoing and incoming bytes
    change. The deltas are integers, so a window's entropy does not depend on its position.
    """
    if len(data) < window:
        return np.empty(0, np.int32)
    equal_before, equal_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, window):
        equal = (data[distance:] == data[:-distance]).view(np.uint8)
        equal_before[distance:] += equal
        equal_after[:-distance] += equal

    counts = np.arange(1, window + 1)
    max_entropy = (ENTROPY_LEVELS - 1) << 16
    entropy_loss = np.diff(
        np.rint(max_entropy * counts * np.log2(counts) / (window * np.log2(window))),
        prepend=0,
    ).astype(np.int32)
    deltas = entropy_loss.take(equal_before)
    deltas[window:] -= entropy_loss.take(equal_after[:-window])
    return max_entropy - np.cumsum(deltas, dtype=np.int32)[window - 1 :] >> 16


def entropy_histogram(texts: pa.Array, window: int) -> np.ndarray:
    """Count the byte windows at each entropy level across all texts."""
    histogram = np.zeros(ENTROPY_LEVELS + 1, np.int64)
    for _, levels in _iter_segment_entropies(
        *get_text_buffers(texts), window, margin=0
    ):
        histogram += np.bincount(levels, minlength=len(histogram))
    return histogram[:ENTROPY_LEVELS]


def compute_digests(
    texts: pa.Array, window: int, min_popularity: int, precedence: np.ndarray
) -> pa.Array:
    """Build the Bloom filter sequence of each text. A text shorter than a window is a single feature."""
    data, offsets = get_text_buffers(texts)
    sizes = np.diff(offsets)
    short_text_starts = offsets[:-1][(sizes > 0) & (sizes < window)]
    starts = np.sort(
        np.concatenate(
            [
                short_text_starts,
                *_select_features(data, offsets, window, min_popularity, precedence),
            ]
        )
    )
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    raw_bytes = data.tobytes()
    ends = np.minimum(starts + window, offsets[text_indices + 1])
    features = (
        raw_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, features), np.uint64, len(starts)
    ).view(np.int64)

    # Deduplicate per text: codes are assigned in first-seen order, so duplicates never raise the running maximum.
    codes = pa.array(hashes ^ text_indices).dictionary_encode().indices.to_numpy()
    first_occurrences = find_run_offsets(np.maximum.accumulate(codes))[:-1]
    return _build_bloom_filters(
        hashes[first_occurrences],
        np.bincount(text_indices[first_occurrences], minlength=len(texts)),
    )


def digest_likeness(first: bytes, second: bytes) -> float:
    """Estimate the fraction of the smaller digest contained in the larger one, from 0 to 1.

    Each filter of the smaller digest is scored against its best match: the number of shared bits,
    scaled between the overlap expected by chance and the maximum possible. Scores are weighted by
    the number of set bits in each filter.
    """
    if first == second or not first or not second:
        return float(first == second)
    sorted_digests = sorted(
        (first, second), key=lambda digest: (int.from_bytes(digest).bit_count(), digest)
    )
    smaller, larger = (
        np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BYTES // 8)
        for digest in sorted_digests
    )
    smaller_bits, larger_bits = (
        np.bitwise_count(filters).sum(axis=1, dtype=float)
        for filters in (smaller, larger)
    )
    batch_size = max(1, _FILTER_PAIRS_PER_BATCH // len(larger))
    total = 0.0
    for start in range(0, len(smaller), batch_size):
        batch_bits = smaller_bits[start : start + batch_size, None]
        overlap = np.bitwise_count(
            smaller[start : start + batch_size, None] & larger
        ).sum(axis=2)
        expected = batch_bits * larger_bits / _FILTER_BITS
        max_overlap = np.minimum(batch_bits, larger_bits)
        stddev = np.sqrt(
            expected
            * (1 - batch_bits / _FILTER_BITS)
            * (1 - larger_bits / _FILTER_BITS)
        )
        is_significant = (overlap >= expected + _SIGNIFICANCE_THRESHOLD * stddev) & (
            overlap >= _NUM_BLOOM_HASHES
        )
        total += (is_significant * (overlap - expected) / (max_overlap - expected)).max(
            axis=1
        ).clip(0) @ batch_bits[:, 0]
    return float(total / smaller_bits.sum())


def _iter_segment_entropies(
    data: np.ndarray, offsets: np.ndarray, window: int, margin: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each segment's start offset and window entropies, with ``margin`` extra windows on each side.

    Windows not fully contained in a single text get the sentinel level ``ENTROPY_LEVELS``.
    """
    for start in range(0, len(data), _SEGMENT_BYTES):
        low = start - margin
        high = min(start + _SEGMENT_BYTES, len(data)) + margin
        levels = np.full(high - low, ENTROPY_LEVELS, np.int32)
        entropy = window_entropy(data[max(low, 0) : high + window - 1], window)
        levels[max(-low, 0) :][: len(entropy)] = entropy
        boundaries = offsets[slice(*np.searchsorted(offsets, (low, high + window)))]
        crossing_starts = (boundaries[:, None] - low - np.arange(1, window)).ravel()
        levels[
            crossing_starts[(crossing_starts >= 0) & (crossing_starts < len(levels))]
        ] = ENTROPY_LEVELS
        yield start, levels


def _select_features(
    data: np.ndarray,
    offsets: np.ndarray,
    window: int,
    min_popularity: int,
    precedence: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the start offsets of windows that are rarest in at least ``min_popularity`` runs of ``window`` windows.

    Ties go to the leftmost window.
    """
    ranks = np.append(precedence, ENTROPY_LEVELS).astype(np.int32) << _POSITION_BITS
    for start, levels in _iter_segment_entropies(
        data, offsets, window, margin=window - 1
    ):
        rolling_min = ranks.take(levels) | np.arange(len(levels), dtype=np.int32)
        span = 1
        while step := min(span, window - span):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        run_offsets = find_run_offsets(rolling_min)
        rank, position = np.divmod(
            rolling_min[run_offsets[:-1][np.diff(run_offsets) >= min_popularity]],
            1 << _POSITION_BITS,
        )
        position = position.astype(np.int64) - (window - 1)
        yield start + position[
            (rank < ENTROPY_LEVELS) & (position >= 0) & (position < _SEGMENT_BYTES)
        ]


def _build_bloom_filters(hashes: np.ndarray, feature_counts: np.ndarray) -> pa.Array:
    feature_offsets = sizes_to_offsets(feature_counts)
    filter_offsets = sizes_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    text_indices = offsets_to_parent_indices(feature_offsets)
    filter_indices = (
        filter_offsets[text_indices]
        + (np.arange(len(hashes)) - feature_offsets[text_indices])
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
    for probe in range(_NUM_BLOOM_HASHES):
        bits[filter_indices, hashes >> 11 * probe & _FILTER_BITS - 1] = True
    return binary_array(np.packbits(bits), filter_offsets * FILTER_BYTES)
