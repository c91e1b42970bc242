"""Pack many document windows into each row to reduce shuffle size.

One row per window would shuffle several times the size of the corpus. A packed row holds all windows
that one batch sends to one bucket: each window's hash, plus its document key and position as
delta-encoded varints. This takes about ten bytes per window.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from series_lake.llm.batches import (
    binary_array,
    sizes_to_offsets,
    find_run_offsets,
    get_text_buffers,
)

PACKED_WINDOWS_SCHEMA = (
    "bucket int, size int, hashes binary, keys binary, positions binary"
)

_PORTION_BYTES = 16 << 20
_VARINT_LIMITS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


class Windows(NamedTuple):
    """Parallel arrays with each window's document key, position and, while still needed, hash."""

    keys: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray | None = None

    def take(self, indices: np.ndarray) -> "Windows":
        """Return the windows selected by an index array or boolean mask."""
        return Windows(*(column[indices] for column in self if column is not None))

    def after(self, earlier: "Windows | None") -> "Windows":
        """Return the ``earlier`` windows concatenated with these."""
        if earlier is None:
            return self
        return Windows(
            *(
                np.concatenate(pair)
                for pair in zip(earlier, self)
                if pair[0] is not None
            )
        )

    def places(self) -> "Windows":
        """Return the distinct (key, position) pairs, sorted and without hashes."""
        sorted_windows = Windows(self.keys, self.positions).take(
            np.lexsort((self.positions, self.keys))
        )
        return sorted_windows.take(
            find_run_offsets(sorted_windows.keys, sorted_windows.positions)[:-1]
        )


def pack_windows(windows: Windows, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack the windows into one row per bucket."""
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(buckets, kind="stable")
    keys, positions, hashes = windows.take(order)
    row_offsets = find_run_offsets(buckets[order])
    is_row_start = _boundary_mask(row_offsets)
    key_deltas = _delta_encode(keys, is_row_start)
    return pa.record_batch(
        {
            "bucket": buckets[order[row_offsets[:-1]]].astype(np.int32),
            "size": np.diff(row_offsets).astype(np.int32),
            "hashes": (
                pa.nulls(len(row_offsets) - 1, pa.binary())
                if hashes is None
                else binary_array(hashes, row_offsets)
            ),
            "keys": _encode_varints(key_deltas, row_offsets),
            "positions": _encode_varints(
                _delta_encode(positions, is_row_start | (key_deltas != 0)), row_offsets
            ),
        }
    )


def unpack_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[Windows]:
    """Decode packed rows into bounded-size groups of windows. Within a group, all windows have hashes or none do."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _PORTION_BYTES:
            yield from _open(pa.concat_batches(buffered))
            buffered, buffered_bytes = [], 0
    if buffered:
        yield from _open(pa.concat_batches(buffered))


def _open(batch: pa.RecordBatch) -> Iterator[Windows]:
    for mask in (batch["hashes"].is_valid(), batch["hashes"].is_null()):
        if len(packed_rows := batch.filter(mask)):
            is_row_start = _boundary_mask(
                sizes_to_offsets(packed_rows["size"].to_numpy())
            )
            key_deltas = _decode_varints(packed_rows["keys"])
            positions = _delta_decode(
                _decode_varints(packed_rows["positions"]),
                is_row_start | (key_deltas != 0),
            )
            hashes = (
                None
                if packed_rows["hashes"].null_count
                else get_text_buffers(packed_rows["hashes"])[0].view(np.uint64)
            )
            yield Windows(_delta_decode(key_deltas, is_row_start), positions, hashes)


def _boundary_mask(offsets: np.ndarray) -> np.ndarray:
    mask = np.zeros(offsets[-1], bool)
    mask[offsets[:-1]] = True
    return mask


def _delta_encode(values: np.ndarray, restart_mask: np.ndarray) -> np.ndarray:
    return np.where(restart_mask, values, np.diff(values, prepend=0))


def _delta_decode(deltas: np.ndarray, restart_mask: np.ndarray) -> np.ndarray:
    prefix_sums = np.cumsum(deltas)
    restarts = np.flatnonzero(restart_mask)
    return prefix_sums - np.repeat(
        prefix_sums[restarts] - deltas[restarts], np.diff(restarts, append=len(deltas))
    )


def _encode_varints(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Encode as LEB128 varints: seven bits per byte, lowest first, with the top bit set on all but the last byte."""
    remaining = values.view(np.uint64)
    byte_offsets = sizes_to_offsets(
        np.searchsorted(_VARINT_LIMITS, remaining, "right") + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    cursors = byte_offsets[:-1]
    while len(remaining):
        pending = np.flatnonzero(remaining > 0x7F)
        data[cursors] = remaining.astype(np.uint8)
        data[cursors[pending]] |= 0x80
        remaining = remaining[pending] >> 7
        cursors = cursors[pending] + 1
    return binary_array(data, byte_offsets[row_offsets])


def _decode_varints(column: pa.Array) -> np.ndarray:
    data, _ = get_text_buffers(column)
    starts = np.flatnonzero(np.concatenate(([True], data[:-1] < 0x80)))
    values = (data[starts] & 0x7F).astype(np.int64)
    pending = np.flatnonzero(data[starts] >= 0x80)
    for byte_index in range(1, len(_VARINT_LIMITS) + 1):
        next_bytes = data[starts[pending] + byte_index]
        values[pending] |= (next_bytes & 0x7F).astype(np.int64) << 7 * byte_index
        pending = pending[next_bytes >= 0x80]
    return values
