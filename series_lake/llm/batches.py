"""Helpers for processing text on executors in size-bounded Arrow and NumPy batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from series_lake.llm.expressions import text_or_empty

BATCH_BYTES = 1 << 20
# Spark closes a batch only after it exceeds the limit, so leave headroom in the last of the four slices.
_MAX_ARROW_BATCH_BYTES = 4 * BATCH_BYTES - (128 << 10)
_MAX_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches sent to Python workers at 4 MB, unless the session already sets a limit.

    Spark's default is 64 MB, and each task holds several off-heap copies of its batch.
    """
    if spark.conf.get(_MAX_ARROW_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(_MAX_ARROW_BATCH_BYTES_KEY, _MAX_ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_ARROW_BATCH_BYTES_KEY)


def task_text(column: Column | str) -> Column:
    """Normalize a text column to the non-null, valid UTF-8 that executor-side code expects."""
    return F.make_valid_utf8(text_or_empty(column))


def batch_udf(
    init_fn: Callable[[], Callable[..., pa.Array]], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that processes about ``BATCH_BYTES`` of its first argument at a time.

    ``init_fn`` runs once per task and returns a function that maps input arrays to a result array.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        batch_fn = init_fn()
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_text_slices(arrays[0]):
                yield batch_fn(*(array[row_slice] for array in arrays))

    # Catalyst would re-evaluate a deterministic UDF for each filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def iter_text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``max_bytes`` each, releasing unused Arrow memory after each one."""
    for row_slice in iter_bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes):
        yield row_slice
        pa.default_memory_pool().release_unused()


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to Arrow-style offsets: the start of each item, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each position in the flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def count_per_item(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` within each item delimited by ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets of each text in that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized on ASCII whitespace, stored as a flat word array with per-text offsets."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts)
        values = token_lists.flatten()
        is_non_empty = pc.binary_length(values).to_numpy() > 0
        return cls(
            values.filter(is_non_empty),
            sizes_to_offsets(
                count_per_item(is_non_empty, token_lists.offsets.to_numpy())
            ),
        )

    def window_starts(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and text index of each sliding window of ``window_size`` words within a text."""
        text_indices = offsets_to_parent_indices(self.offsets)
        end_text_indices = text_indices[window_size - 1 :]
        starts = np.flatnonzero(
            text_indices[: len(end_text_indices)] == end_text_indices
        )
        return starts, text_indices[starts]
