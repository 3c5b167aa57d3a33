"""Arithmetic with explicit rounding modes. Division by zero and overflow return null regardless of ANSI mode."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from seriesflow.schemas import PERCENT_TYPE, VALUE_TYPE

# Smallest magnitude that overflows the decimal(12,4) storage type after rounding to four places.
OVERFLOW_THRESHOLD = 99_999_999.99995


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, which would break comparisons."""
    return F.nanvl(number, F.lit(None))


def finite_or_null(number: Column) -> Column:
    """Return ``number``, or null if it is infinite or NaN."""
    return F.when(F.abs(number) < math.inf, number)


def overflows(number: Column | str) -> Column:
    """Return whether a double overflows the storage type, or null if it is null or NaN."""
    return F.abs(nan_to_null(number)) >= OVERFLOW_THRESHOLD


def stored_value(number: Column) -> Column:
    """Cast a double to ``VALUE_TYPE``, rounding its shortest decimal form to four places, half away from zero."""
    return number.try_cast(VALUE_TYPE)


def whole_flag(flag: Column | str) -> Column:
    """Round a flag to a smallint, half away from zero. Returns null on overflow."""
    return F.round(flag).try_cast("smallint")


def to_unscaled(value: Column) -> Column:
    """Convert a stored decimal to its unscaled integer value, since integer arithmetic is much faster in Spark.

    The intermediate double preserves all twelve digits of precision.
    """
    return F.rint(value.cast("double") * 10**VALUE_TYPE.scale).cast("long")


def from_unscaled(unscaled: Column, result_type: DecimalType = VALUE_TYPE) -> Column:
    """Convert an unscaled integer to a decimal of ``result_type``."""
    return (
        unscaled.cast("decimal(18,0)") * Decimal(1).scaleb(-result_type.scale)
    ).cast(result_type)


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide two integers and round to the nearest integer, half away from zero."""
    doubled_quotient = F.call_function("div", dividend * 2, F.nullifzero(divisor))
    return F.call_function(
        "div", doubled_quotient + F.sign(doubled_quotient).cast("long"), F.lit(2)
    )


def percent_change(value: Column, base: Column) -> Column:
    """Return a stored decimal's exact percent change from ``base``, rounded to two places, half away from zero."""
    base = to_unscaled(base)
    return from_unscaled(
        divide_half_up(
            (to_unscaled(value) - base) * (100 * 10**PERCENT_TYPE.scale), base
        ),
        PERCENT_TYPE,
    )


def float_percent_change(value: Column, base: Column) -> Column:
    """Return the percent change using doubles and half-even rounding, as spreadsheets and DataFrame libraries do."""
    percent = (F.try_divide(value.cast("double"), base.cast("double")) - 1) * 100
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(percent * 100) / 100 + 0.0


def exact_mean(unscaled_sum: Column, count: Column) -> Column:
    """Return the mean of stored decimals, rounded to four places, half away from zero. ``avg`` would round twice."""
    return from_unscaled(divide_half_up(unscaled_sum, count))


def min_max_scale(value: Column, min_value: Column, max_value: Column) -> Column:
    """Scale ``value`` so that ``min_value`` maps to 0 and ``max_value`` to 1. Returns null if the bounds are equal."""
    return F.try_divide(
        (value - min_value).cast("double"), (max_value - min_value).cast("double")
    )


def clip_symmetric(number: Column, limit: float) -> Column:
    """Clip a non-null ``number`` to the range ``[-limit, limit]``."""
    return F.greatest(F.least(number, F.lit(limit)), F.lit(-limit))
