"""Plan how to pack chunks into sequences using only the histogram of their lengths.

Planning time and plan size depend on the sequence capacity, not on the number of chunks.
"""

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MOST_CLASSES = 1024
_PATTERNS_PER_ITERATION = 256
# The fit stops when no pattern could gain this fraction of one repeat, which would be lost to rounding.
_TOLERANCE = 0.25
# Rounding up consumes short chunks needed to pair with long ones, so only round up when close to an integer.
_ROUND_UP_TOLERANCE = 0.1
_MAX_DIRECT_INVERSE_SIZE = 32


class PackingPattern(NamedTuple):
    """A sequence layout, given as ``(length, count)`` pairs of chunks and used by ``repeats`` sequences."""

    parts: tuple[tuple[int, int], ...]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns with room for exactly ``histogram[n]`` chunks of each length n.

    The last index of ``histogram`` is the capacity. All patterns of up to three chunks that fill a
    sequence are enumerated, and their repeat counts are fitted to the histogram by non-negative least
    squares. The counts are rounded and capped by the available chunks. The remaining chunks are packed
    with best-fit decreasing.

    For a large capacity, adjacent lengths are binned into one class to keep the fit fast.
    """
    remaining = np.array(histogram, np.int64)
    capacity = len(remaining) - 1
    class_width = math.ceil(capacity / _MOST_CLASSES)
    length_classes = np.minimum(
        -(-np.arange(capacity + 1) // class_width), capacity // class_width
    )
    class_counts = np.bincount(length_classes, remaining)
    candidates = enumerate_full_patterns(class_counts)
    repeats = fit_repeats(candidates, class_counts)
    patterns = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        choices = [
            np.flatnonzero(length_classes == class_id)[::-1].tolist()
            for class_id in candidates[index]
            if class_id
        ]
        patterns += _fill_patterns(
            choices, int(repeats[index] + _ROUND_UP_TOLERANCE), remaining
        )
    return patterns + best_fit_decreasing(remaining)


def _fill_patterns(
    choices: list[list[int]], repeats: int, remaining: np.ndarray
) -> Iterator[PackingPattern]:
    """Fill up to ``repeats`` sequences with one length from each choice, decrementing ``remaining`` in place."""
    while repeats:
        parts = Counter()
        for lengths in choices:
            if not (
                available := [
                    length for length in lengths if remaining[length] > parts[length]
                ]
            ):
                return
            parts[available[0]] += 1
        n_filled = min(
            repeats,
            *(int(remaining[length]) // count for length, count in parts.items()),
        )
        remaining[list(parts)] -= n_filled * np.array(list(parts.values()))
        repeats -= n_filled
        yield PackingPattern(tuple(parts.items()), n_filled)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all descending triples of observed lengths that sum to the capacity; 0 means no chunk."""
    capacity = len(histogram) - 1
    is_present = np.concatenate(([True], histogram[1:] > 0))
    shortest, middle = np.triu_indices(capacity // 3 + 1, m=capacity // 2 + 1)
    triples = np.column_stack((capacity - middle - shortest, middle, shortest))
    return triples[(triples[:, 0] >= middle) & is_present[triples].all(axis=1)]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the repeat counts of ``patterns`` to ``histogram`` by non-negative least squares.

    The active-set method uses no more patterns than there are lengths, so the rounding error is
    small. Each iteration adds the most promising patterns to the active set, solves for that set,
    and removes the patterns whose counts would become negative.
    """
    active = np.empty(0, np.int64)
    repeats = np.empty(0)
    error = np.inf
    while True:
        residual = histogram - np.bincount(
            patterns[active].ravel(), np.repeat(repeats, 3), len(histogram)
        )
        residual[0] = 0
        previous_error = error
        error = np.square(residual, dtype=float).sum()
        selected = _select_steepest_patterns(patterns, residual)
        if not selected or error >= previous_error:
            return np.bincount(active, repeats, len(patterns))
        active = np.append(active, selected)
        repeats = np.append(repeats, np.zeros(len(selected)))
        repeats = _solve_active_set(patterns[active], repeats, histogram)
        active = active[repeats > 0]
        repeats = repeats[repeats > 0]


def _select_steepest_patterns(patterns: np.ndarray, residual: np.ndarray) -> list[int]:
    """Return the indices of the patterns that reduce the error fastest, with no two sharing a length."""
    gains = (
        residual[patterns[:, 0]] + residual[patterns[:, 1]] + residual[patterns[:, 2]]
    )
    candidates = np.flatnonzero(gains > _TOLERANCE)
    is_length_used = np.zeros(len(residual), bool)
    selected = []
    while len(candidates) and len(selected) < _PATTERNS_PER_ITERATION:
        selected.append(int(candidates[gains[candidates].argmax()]))
        is_length_used[patterns[selected[-1]]] = True
        is_length_used[0] = False
        candidates = candidates[~is_length_used[patterns[candidates]].any(axis=1)]
    return selected


def _solve_active_set(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Move ``repeats`` toward the unconstrained optimum, fixing each variable that reaches zero."""
    length_counts = np.zeros((len(patterns), len(histogram)))
    np.add.at(length_counts, (np.arange(len(patterns))[:, None], patterns), 1)
    length_counts[:, 0] = 0
    cholesky_inv = _invert_lower_triangular(
        np.linalg.cholesky(
            length_counts @ length_counts.T + 1e-7 * np.eye(len(patterns))
        )
    )
    gram_inv = cholesky_inv.T @ cholesky_inv
    optimum = gram_inv @ (length_counts @ histogram)
    is_free = np.ones(len(patterns), bool)
    fixed_directions = np.empty((0, len(patterns)))
    while len(negative := np.flatnonzero(is_free & (optimum < 0))):
        step_sizes = repeats[negative] / (repeats[negative] - optimum[negative])
        blocking_index = negative[step_sizes.argmin()]
        repeats = np.maximum(repeats + step_sizes.min() * (optimum - repeats), 0)
        direction = (
            gram_inv[blocking_index]
            - fixed_directions[:, blocking_index] @ fixed_directions
        )
        optimum = (
            optimum - direction * optimum[blocking_index] / direction[blocking_index]
        )
        fixed_directions = np.vstack(
            (fixed_directions, direction / np.sqrt(direction[blocking_index]))
        )
        is_free[blocking_index] = False
    return np.where(is_free, optimum, 0)


def _invert_lower_triangular(lower: np.ndarray) -> np.ndarray:
    """Invert a lower triangular matrix by recursive block inversion.

    NumPy inverts larger matrices with OpenBLAS's threaded LU, which can deadlock in a process that
    has forked, as happens when launching Spark.
    """
    if len(lower) <= _MAX_DIRECT_INVERSE_SIZE:
        return np.linalg.inv(lower)
    half = len(lower) // 2
    top_inv = _invert_lower_triangular(lower[:half, :half])
    bottom_inv = _invert_lower_triangular(lower[half:, half:])
    return np.block(
        [
            [top_inv, lower[:half, half:]],
            [-bottom_inv @ lower[half:, :half] @ top_inv, bottom_inv],
        ]
    )


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, processing sequences with identical contents in bulk."""
    capacity = len(histogram) - 1
    by_free_space: list[list[PackingPattern]] = [[] for _ in range(capacity)] + [
        [PackingPattern((), int(histogram.sum()))]
    ]
    for length in range(capacity, 0, -1):
        n_chunks = int(histogram[length])
        free_space = length
        while n_chunks:
            if not by_free_space[free_space]:
                free_space += 1
                continue
            parts, n_available = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, n_chunks)
            n_used = min(n_available, n_chunks // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                PackingPattern((*parts, (length, per_sequence)), n_used)
            )
            if n_used < n_available:
                by_free_space[free_space].append(
                    PackingPattern(parts, n_available - n_used)
                )
            n_chunks -= n_used * per_sequence
    return [pattern for patterns in by_free_space[:capacity] for pattern in patterns]


def iter_slots(
    patterns: list[PackingPattern],
) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Yield ``length, first_piece, n_pieces, first_sequence, per_sequence, offset`` for each pattern part.

    The chunks of each length, numbered from 0, fill these slots in order.
    """
    assigned_counts: dict[int, int] = {}
    first_sequence = 0
    for parts, repeats in patterns:
        offset = 0
        for length, count in parts:
            yield length, assigned_counts.get(
                length, 0
            ), repeats * count, first_sequence, count, offset
            assigned_counts[length] = assigned_counts.get(length, 0) + repeats * count
            offset += length * count
        first_sequence += repeats
