"""Parse CSV snapshots stored as one string per entity.

Spark's CSV reader assumes the same column order in every file. The order varies between these files, so columns
are resolved by name from each file's header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.domain import SERIES_COLUMN_NAMES
from seriesflow.functions.numbers import finite_or_null
from seriesflow.functions.parsing import (
    csv_fields,
    parse_date,
    parse_numeral,
    parse_stored_decimal,
)
from seriesflow.operators.selection import with_costly_column
from seriesflow.schemas import FACT_KEY, SNAPSHOT, WIDE_KEY

NUMERIC_COLUMNS = [name for name in SNAPSHOT.names if name not in WIDE_KEY]
FILE_COLUMNS = ["obs_date", *NUMERIC_COLUMNS]


def _strip_carriage_return(line: Column) -> Column:
    return F.rtrim(line, F.lit("\r"))


def _parse_header() -> Column:
    return csv_fields(_strip_carriage_return(F.substring_index("content", "\n", 1)))


def find_header_errors(snapshot_files: DataFrame) -> DataFrame:
    """Return one row per file whose header has missing or unknown columns."""
    expected_columns = F.lit(FILE_COLUMNS)
    return (
        with_costly_column(snapshot_files, "header", _parse_header())
        .select(
            "entity_id",
            F.array_except(expected_columns, "header").alias("missing_columns"),
            F.array_except(F.array_remove("header", ""), expected_columns).alias(
                "unknown_columns"
            ),
        )
        .filter("size(missing_columns) + size(unknown_columns) > 0")
    )


def split_lines(snapshot_files: DataFrame) -> DataFrame:
    """Explode each file into one row per non-empty data line.

    Each row has ``entity_id``, ``line_no``, ``line``, the parsed ``obs_date`` and the numeric fields as raw strings.
    """
    column_indices = F.array(
        *[F.expr(f"int(array_position(header, '{name}')) - 1") for name in FILE_COLUMNS]
    )
    raw_fields = {
        name: F.expr(f"get(fields, places[{i}])") for i, name in enumerate(FILE_COLUMNS)
    }
    return (
        snapshot_files.transform(with_costly_column, "header", _parse_header())
        .transform(with_costly_column, "places", column_indices)
        .select(
            "entity_id",
            "places",
            F.posexplode(F.split("content", "\n")).alias("pos", "line"),
        )
        .withColumn("line", _strip_carriage_return(F.col("line")))
        .filter("pos > 0 AND line != ''")
        .transform(with_costly_column, "fields", csv_fields(F.col("line")))
        .withColumns({**raw_fields, "obs_date": parse_date(raw_fields["obs_date"])})
        .selectExpr("entity_id", "pos + 1 AS line_no", "line", *FILE_COLUMNS)
    )


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines with a missing or invalid date."""
    return lines.filter("obs_date IS NULL").select("entity_id", "line_no", "line")


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Parse lines with a valid date into a snapshot table, without recomputing values or deduplicating."""
    parsed_columns = [
        finite_or_null(parse_numeral(F.col(name))).alias(name)
        for name in NUMERIC_COLUMNS
    ]
    return lines.filter("obs_date IS NOT NULL").select(*WIDE_KEY, *parsed_columns)


def restore_facts(lines: DataFrame) -> DataFrame:
    """Unpivot the headline series into fact rows, skipping invalid dates and keeping the maximum value per key."""
    stack_args = ", ".join(
        f"'{series_id}', {name}" for series_id, name in SERIES_COLUMN_NAMES.items()
    )
    raw_value = F.col("text")
    return (
        lines.filter("obs_date IS NOT NULL")
        .selectExpr(
            *WIDE_KEY,
            f"stack({len(SERIES_COLUMN_NAMES)}, {stack_args}) AS (series_id, text)",
        )
        .withColumn("number", parse_numeral(raw_value))
        .groupBy(*FACT_KEY)
        .agg(F.max(parse_stored_decimal(raw_value, F.col("number"))).alias("value"))
        .filter("value IS NOT NULL")
    )
