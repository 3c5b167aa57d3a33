"""Strict string parsing. Invalid input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesflow.schemas import VALUE_TYPE

# Spark's casts also accept "7d", "NaN" and "2020-1", so validate input against these patterns first.
NUMERIC_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Matches one CSV field and its trailing comma. Captures the quoted content, or the whole field if unquoted.
CSV_FIELD_PATTERN = r'"?((?<=")(?:[^"]++|"")*+(?=",)|(?<!")[^,]*+)"?,'

API_KEY_PATTERN = r"api_key=[^&\s]*"


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date. Surrounding whitespace is not allowed."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_numeral(text: Column) -> Column:
    """Parse an ASCII numeric string to the nearest double, ignoring surrounding spaces. Overflows to infinity."""
    return F.when(text.rlike(NUMERIC_PATTERN), text.try_cast("double"))


def parse_stored_decimal(text: Column, parsed_double: Column) -> Column:
    """Parse a numeric string directly to ``VALUE_TYPE``, rounding only once. Returns null on overflow.

    ``parsed_double`` must be ``parse_numeral(text)``. It guards the decimal cast against extreme exponents,
    which the cast would otherwise expand digit by digit.
    """
    magnitude = F.abs(parsed_double)
    return F.when(magnitude < 1e-5, F.lit(0).cast(VALUE_TYPE)).when(
        magnitude < 1e9, text.try_cast(VALUE_TYPE)
    )


def csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields, stripping enclosing double quotes."""
    unquoted = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def redact_api_key(text: Column) -> Column:
    """Redact the API key from every URL in ``text``."""
    return F.regexp_replace(text, API_KEY_PATTERN, "api_key=***")
