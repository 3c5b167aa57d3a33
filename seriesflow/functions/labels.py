"""Label formatting for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_percent(value: Column, decimal_places: int) -> Column:
    """Format a value like ``'4.2%'``, cast to double and rounded half-even, with no thousands separator."""
    formatted = F.format_number(value.cast("double"), decimal_places)
    return F.concat(F.translate(formatted, ",", ""), F.lit("%"))


def month_label(day: Column | str) -> Column:
    """Format a date as full month name and year, e.g. ``'June 2025'``."""
    return F.date_format(day, "MMMM yyyy")


def short_month_label(day: Column | str) -> Column:
    """Format a date as abbreviated month name and year, e.g. ``'Jun 2025'``."""
    return F.date_format(day, "MMM yyyy")
