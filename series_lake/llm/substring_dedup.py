"""Remove long duplicate substrings, detected with Rabin-Karp hashes of sliding word windows."""

import re
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from series_lake.execution import materialize_as_table, spread
from series_lake.functions.arrays import let
from series_lake.llm.batches import (
    Words,
    batch_udf,
    iter_bounded_slices,
    find_run_offsets,
    struct_array,
    task_text,
    get_text_buffers,
)
from series_lake.llm.expressions import total_interval_length
from series_lake.llm.parcels import (
    PACKED_WINDOWS_SCHEMA,
    Windows,
    pack_windows,
    unpack_windows,
)
from series_lake.llm.rows import KeyedRows

# (prime modulus, base) for three rolling hashes. Two identify a window; the third selects its bucket.
_ROLLING_HASH_PARAMS = (
    (4294967291, 2654435761),
    (4294967279, 2246822519),
    (4294967231, 3266489917),
)
_FIBONACCI_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WINDOWS_PER_BLOCK = 8192
_TEXT_BYTES_PER_BATCH = 4 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20
_TEXT_BYTES_PER_TASK = 128 << 20
_REMOVALS_SCHEMA = "key long, intervals array<struct<start: long, end: long>>"
_WORD_PATTERN = re.compile(r"\S+\s*", re.ASCII)

BatchIterator = Iterator[pa.RecordBatch]


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 35,
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first and those within a single document. Windows are
    counted on the original input, and words are compared without normalization. Trailing whitespace
    is removed along with each word.

    Returns every row with its deduplicated text and the columns ``n_words``, ``n_removed`` and
    ``removed_words``, the maximal ``(start, end)`` intervals of word indices, zero-based and
    end-exclusive. These replace input columns of the same names; other columns pass through.

    A null text stays null and has no words. A text shorter than a window is unchanged. Ids may be
    null or duplicated; each row is a separate document, so duplicate rows count as repeats of each
    other. Empty input produces empty output.

    Windows are considered equal if they have the same 64-bit hash and the same bucket, which is
    derived from a separate hash. Bucket size stays constant as the corpus grows, so the collision
    probability per window stays around 1e-13.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    keyed_rows = KeyedRows(docs, id_column)
    removals = materialize_as_table(
        _find_removal_intervals(keyed_rows.select(text=task_text(text_column)), window),
        "removals",
    )
    remove_intervals_udf = batch_udf(
        lambda: _remove_word_intervals, "text string, n_words long"
    )

    def apply_removal(removal: Column) -> Column:
        intervals = F.coalesce(removal["intervals"], F.array())
        return let(
            remove_intervals_udf(task_text(text_column), intervals),
            lambda result: F.struct(
                F.when(F.isnotnull(text_column), result["text"]).alias(text_column),
                result["n_words"].alias("n_words"),
                total_interval_length(intervals).alias("n_removed"),
                intervals.alias("removed_words"),
            ),
        )

    return keyed_rows.update(removals, apply_removal)


def rolling_hashes(
    values: np.ndarray, width: int, modulus: int, base: int
) -> np.ndarray:
    """Compute the Rabin-Karp hash of every window of ``width`` values, for a prime ``modulus`` below 2**32.

    Uses prefix sum differences over cache-sized blocks instead of updating the hash one value at a
    time.
    """

    def mod(numbers: np.ndarray) -> np.ndarray:
        return numbers - numbers // modulus * modulus

    block_size = _WINDOWS_PER_BLOCK + width - 1
    inverse_powers = _modular_powers(pow(base, -1, modulus), modulus, block_size)
    powers = _modular_powers(base, modulus, block_size)
    hashes = []
    for start in range(0, len(values) - width + 1, _WINDOWS_PER_BLOCK):
        block = values[start : start + block_size]
        prefix_sums = np.cumulative_sum(
            mod(block * inverse_powers[: len(block)]), include_initial=True
        )
        hashes.append(
            mod(
                mod(prefix_sums[width:] - prefix_sums[:-width])
                * powers[width - 1 : len(block)]
            )
        )
    return np.concatenate(hashes)


def _modular_powers(base: int, modulus: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        multiplier = pow(base, len(powers), modulus)
        powers = np.concatenate(
            (powers, powers[: count - len(powers)] * multiplier % modulus)
        )
    return powers


def _find_removal_intervals(texts: DataFrame, window: int) -> DataFrame:
    """Return ``key, intervals`` for each document that contains a repeated window.

    The first shuffle partitions windows by hash to count them. The second partitions the repeated
    windows by document to merge them into intervals. The bucket count scales with corpus size.
    """
    spark = texts.sparkSession
    total_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        spark.sparkContext.defaultParallelism, total_bytes // _TEXT_BYTES_PER_BUCKET
    )
    n_tasks = min(
        n_buckets,
        max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            total_bytes // _TEXT_BYTES_PER_TASK,
        ),
    )

    def apply_per_bucket(
        packed_df: DataFrame,
        func: Callable[[Iterator[Windows]], BatchIterator],
        schema: str,
    ) -> DataFrame:
        def process_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from func(unpack_windows(batches))

        return (
            packed_df.repartitionById(n_tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(process_bucket, schema)
        )

    # Sort so that a retried task builds the same batches and routes each window to the same bucket.
    sorted_df = spread(texts).sortWithinPartitions("key")
    windows_df = sorted_df.mapInArrow(
        partial(_hash_windows, window, n_buckets), PACKED_WINDOWS_SCHEMA
    )
    repeated_df = apply_per_bucket(
        windows_df, partial(_find_repeated_windows, n_buckets), PACKED_WINDOWS_SCHEMA
    )
    return apply_per_bucket(
        repeated_df, partial(_merge_bucket_intervals, window), _REMOVALS_SCHEMA
    )


def _hash_windows(window: int, n_buckets: int, batches: BatchIterator) -> BatchIterator:
    """Hash each word window and assign it to a bucket.

    Two occurrences are enough to detect a duplicate, so further ones in a batch are not counted.
    They are emitted without a hash and bucketed by document, which avoids skew even when a passage
    appears in a third of all documents.
    """
    for batch in batches:
        for row_slice in iter_bounded_slices(
            np.diff(get_text_buffers(batch["text"])[1]), _TEXT_BYTES_PER_BATCH
        ):
            docs = batch[row_slice]
            words = Words.of(docs["text"])
            starts, doc_indices = words.window_starts(window)
            if len(starts):
                high, low, bucket_hashes = (
                    lane[starts] for lane in _iter_hash_lanes(words, window)
                )
                windows = Windows(
                    docs["key"].to_numpy()[doc_indices],
                    starts - words.offsets[doc_indices],
                    high << 32 | low,
                )
                is_known_duplicate = _is_after_second_occurrence(
                    windows.hashes, bucket_hashes
                )
                yield pack_windows(
                    windows.take(~is_known_duplicate),
                    bucket_hashes[~is_known_duplicate].astype(np.uint32) % n_buckets,
                )
                yield _pack_by_document(windows.take(is_known_duplicate), n_buckets)


def _find_repeated_windows(
    n_buckets: int, portions: Iterator[Windows]
) -> BatchIterator:
    """Yield the windows whose hash occurs more than once, retaining one window per hash between batches."""
    seen = None
    for windows in portions:
        if windows.hashes is not None:
            windows = windows.after(seen)
            order = np.argsort(windows.hashes)
            run_offsets = find_run_offsets(windows.hashes[order])
            counts = np.diff(run_offsets)
            seen = windows.take(order[run_offsets[:-1]])
            windows = windows.take(order[np.repeat(counts > 1, counts)])
        yield _pack_by_document(windows, n_buckets)


def _merge_bucket_intervals(window: int, portions: Iterator[Windows]) -> BatchIterator:
    keys, positions, _ = reduce(
        lambda acc, windows: windows.after(acc).places(), portions, None
    )
    run_offsets = find_run_offsets(
        keys, np.cumsum(np.diff(positions, prepend=0) > window)
    )
    intervals = struct_array(
        start=positions[run_offsets[:-1]], end=positions[run_offsets[1:] - 1] + window
    )
    doc_offsets = find_run_offsets(keys[run_offsets[:-1]])
    intervals_by_doc = pa.ListArray.from_arrays(doc_offsets.astype(np.int32), intervals)
    yield pa.record_batch(
        {"key": keys[run_offsets[doc_offsets[:-1]]], "intervals": intervals_by_doc}
    )


def _pack_by_document(windows: Windows, n_buckets: int) -> pa.RecordBatch:
    locations = windows.places()
    return pack_windows(
        locations,
        (locations.keys.view(np.uint64) * _FIBONACCI_HASH_MULTIPLIER >> 32) % n_buckets,
    )


def _iter_hash_lanes(words: Words, window: int) -> Iterator[np.ndarray]:
    encoded_words = words.values.cast(pa.binary()).dictionary_encode()
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            encoded_words.dictionary.to_numpy(zero_copy_only=False),
        )
    )
    word_ids = encoded_words.indices.to_numpy()
    for word_hashes, hash_params in zip(
        np.frombuffer(digests, "<u4").reshape(-1, 4).T, _ROLLING_HASH_PARAMS
    ):
        yield rolling_hashes(word_hashes.take(word_ids), window, *hash_params)


def _is_after_second_occurrence(
    hashes: np.ndarray, bucket_hashes: np.ndarray
) -> np.ndarray:
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    triple_starts = np.flatnonzero(sorted_hashes[2:] == sorted_hashes[:-2])
    first, second, third = (
        bucket_hashes[order[triple_starts + offset]] for offset in range(3)
    )
    is_known_duplicate = np.zeros(len(hashes), bool)
    is_known_duplicate[order[triple_starts + 2]] = (first == third) & (second == third)
    return is_known_duplicate


def _remove_word_intervals(texts: pa.Array, removals: pa.Array) -> pa.Array:
    output_texts = texts.to_pylist()
    for row_index, intervals in enumerate(removals.to_pylist()):
        if intervals:
            words = _WORD_PATTERN.findall(output_texts[row_index])
            bounds = [
                0,
                *(
                    interval[endpoint]
                    for interval in intervals
                    for endpoint in ("start", "end")
                ),
                len(words),
            ]
            leading_whitespace = output_texts[row_index][
                : _WORD_PATTERN.search(output_texts[row_index]).start()
            ]
            retained_segments = (
                "".join(words[start:end])
                for start, end in zip(bounds[::2], bounds[1::2])
            )
            output_texts[row_index] = leading_whitespace + "".join(retained_segments)
    return struct_array(
        text=pa.array(output_texts, pa.string()),
        n_words=np.diff(Words.of(texts).offsets),
    )
