"""Period codes and calendar quarter arithmetic.

A *quarter index* numbers calendar quarters consecutively across years, so the distance between two
quarters is a simple subtraction.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period codes published by statistical offices; Q05 and M13 are annual means.
QUARTERS = ["Q01", "Q02", "Q03", "Q04"]
ANNUAL_MEAN_PERIOD = "Q05"
MONTHS = [f"M{month:02d}" for month in range(1, 13)]
PERIODS = [*QUARTERS, ANNUAL_MEAN_PERIOD, *MONTHS, "M13", "A01"]


def period_number(period: Column | str) -> Column:
    """Return the numeric part of a period code, e.g. 3 for ``Q03`` or ``M03``."""
    return F.substring(period, 2, 2).try_cast("int")


def to_quarter_index(year: Column, quarter: Column) -> Column:
    """Convert a year and quarter (1 to 4) to a quarter index."""
    return year.cast("bigint") * 4 + quarter - 1


def year_from_index(quarter_index: Column | str) -> Column:
    """Return the year of a quarter index."""
    return F.shiftright(quarter_index, 2).cast("int")


def quarter_from_index(quarter_index: Column | str) -> Column:
    """Return the quarter (1 to 4) of a quarter index."""
    return (F.pmod(quarter_index, F.lit(4)) + 1).cast("int")
