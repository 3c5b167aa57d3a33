"""Aggregate expressions that ignore nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesflow.functions.dates import MONTHS_PER_BLOCK, month_number


def date_if_not_null(column: str) -> Column:
    """Return ``obs_date`` if ``column`` is not null, otherwise null."""
    return F.when(F.isnotnull(column), F.col("obs_date"))


def latest_non_null(column: str) -> Column:
    """Return the group's latest non-null value by ``obs_date``."""
    return F.max_by(column, date_if_not_null(column))


def earliest_non_null(column: str) -> Column:
    """Return the group's earliest non-null value by ``obs_date``."""
    return F.min_by(column, date_if_not_null(column))


def overflow_safe_sum(column: str) -> Column:
    """Sum a bigint column as a decimal to avoid overflow."""
    return F.sum(F.col(column).cast("decimal(20,0)"))


def month_bitmask() -> Column:
    """Return a bitmask of the months present in the group. All dates must fall within one ``month_block``."""
    return F.bit_or(
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            month_number("obs_date") % MONTHS_PER_BLOCK,
        )
    )


def has_multiple_values(column: str) -> Column:
    """Return whether the group has more than one distinct value. Exact, unlike checking for near-zero variance."""
    return F.min(column) < F.max(column)
