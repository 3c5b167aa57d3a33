"""Date arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sized so that a block's month bitmask fits in one bigint.
MONTHS_PER_BLOCK = 60


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal; plain ``lit`` would use the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def month_number(day: Column | str) -> Column:
    """Return the number of calendar months since January of year 1."""
    return F.year(day) * 12 + F.month(day) - 13


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a given ``month_number`` value."""
    return F.add_months(F.expr("DATE '0001-01-01'"), month_index)


def month_block(day: Column | str) -> Column:
    """Bucket a date into a block of ``MONTHS_PER_BLOCK`` months and return the block's first ``month_number``."""
    month_index = month_number(day)
    return month_index - month_index % MONTHS_PER_BLOCK


def decade(day: Column | str) -> Column:
    """Return the year rounded down to a multiple of ten."""
    year = F.year(day)
    return year - F.pmod(year, 10)


def decade_marks(first_year: int, last_year: Column) -> Column:
    """Return every tenth year from ``first_year`` through ``last_year``, or an empty array if there are none."""
    years = F.sequence(F.lit(first_year), last_year, F.lit(10))
    return F.when(last_year >= first_year, years).otherwise(
        F.array().cast("array<int>")
    )
