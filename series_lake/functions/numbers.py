"""Lenient numeric parsing and NaN-safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capture groups: sign, integer digits, fractional digits, exponent.
_DECIMAL_PATTERN = r"([+-]?)(?=\.?\d)(\d*+)(?:\.(\d*+))?(?:[eE]([+-]?\d++))?"
_FINITE_NUMBER_PATTERN = rf"^\s*+{_DECIMAL_PATTERN}\s*+\z"
_DOUBLE_PATTERN = rf"(?i)^\s*+(?:{_DECIMAL_PATTERN}|nan|[+-]?inf(?:inity)?)\s*+\z"
_OVERFLOW_ZERO_COUNT = 20


def to_double(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity as a double. Return null for any other input.

    A plain cast would also accept Java literals such as ``1d`` and ``0x1p3``. These always contain
    letters, so a fast path for letter-free input lets most rows skip the full regex.
    """
    return F.when(
        text.rlike(r"^[-.\d]++\z") | text.rlike(_DOUBLE_PATTERN),
        text.try_cast("double"),
    )


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a decimal number and truncate it toward zero. Return null on invalid input or overflow."""
    digits = F.when(text.rlike(r"^\d+\z"), text).when(
        text.rlike(_FINITE_NUMBER_PATTERN), _extract_integer_part(text)
    )
    return digits.try_cast(data_type)


def cast_lenient(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, returning null for unparseable values."""
    if data_type in ("int", "bigint"):
        return to_integer(text, data_type)
    return to_double(text) if data_type == "double" else text.try_cast(data_type)


def _extract_integer_part(text: Column) -> Column:
    """Extract the integer part with string operations, since a double or decimal would lose precision."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _FINITE_NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    shift = F.least(
        F.coalesce(exponent.try_cast("double"), F.lit(0.0)),
        F.length(text) + _OVERFLOW_ZERO_COUNT,
    )
    num_digits = F.greatest(F.length(integer_part) + shift, F.lit(0.0)).cast("int")
    return F.concat(
        sign, F.lit("0"), F.rpad(F.concat(integer_part, fraction), num_digits, "0")
    )


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def stable_mean(value: Column | str) -> Column:
    """Compute the group mean, clamped to [min, max] so that constant input has no rounding error."""
    return F.least(F.greatest(F.avg(value), F.min(value)), F.max(value))


def has_variation(value: Column | str) -> Column:
    """Return whether a group's values differ. Variance merged across partitions can be nonzero even if not."""
    return F.min(value) < F.max(value)
