"""Helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression inside a higher-order function for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def combine_pairs(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine`` to consecutive, non-overlapping pairs of array elements."""

    def combine_adjacent(array: Column) -> Column:
        left_elements = F.filter(array, lambda _, i: i % 2 == 0)
        return F.transform(
            left_elements, lambda left, i: combine(left, array[2 * i + 1])
        )

    return let(values, combine_adjacent)
