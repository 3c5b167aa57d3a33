"""Helpers for building small input tables in tests."""

import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriesflow import schemas

LOADED_AT = datetime(2025, 7, 1, 12)


def month(offset: int, start: int = 2020) -> date:
    """Return the first day of the month ``offset`` months after January of year ``start``."""
    return date(start + offset // 12, offset % 12 + 1, 1)


def decimal(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def monthly(
    series_id: str, values, entity_id: int = 1, start: int = 2020
) -> list[tuple]:
    """Build (entity, series, date, value) rows for consecutive months."""
    return [
        (entity_id, series_id, month(offset, start), value)
        for offset, value in enumerate(values)
    ]


def body(*observations) -> str:
    """Build a JSON response body from (date, value) pairs."""
    return json.dumps(
        {
            "observations": [
                {"date": day, "value": value} for day, value in observations
            ]
        },
        default=str,
    )


def build_arrow_table(schema: StructType, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class DataFrameFactory:
    """Builds DataFrames with the input schemas. IDs are assigned sequentially from 1 in row order."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def of(self, schema: StructType | str, rows) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return self.spark.createDataFrame(build_arrow_table(schema, rows), schema)

    def facts(self, rows) -> DataFrame:
        """Build facts from (entity, series, date, value) tuples."""
        records = [
            (i, *row[:3], decimal(row[3]), LOADED_AT, LOADED_AT)
            for i, row in enumerate(rows, 1)
        ]
        return self.of(schemas.OBSERVATIONS, records)

    def delivery(self, rows) -> DataFrame:
        """Build a fact table load from (entity, series, date, value) tuples."""
        return self.facts(rows).select(*schemas.FACT_KEY, "value")

    def staged(self, rows) -> DataFrame:
        """Build staged observations from (entity, series, date, value) tuples."""
        return self.of(
            schemas.STAGED_OBSERVATIONS, [(i, *row) for i, row in enumerate(rows, 1)]
        )

    def releases(self, rows) -> DataFrame:
        """Build releases from (entity, series, date, value, release time) tuples."""
        records = [
            (i, *row[:3], decimal(row[3]), row[4]) for i, row in enumerate(rows, 1)
        ]
        return self.of(schemas.OBSERVATION_RELEASES, records)

    def responses(self, rows) -> DataFrame:
        """Build full-history API responses, fetched one minute apart, from (entity, series, status, body) tuples."""
        records = [
            (
                i,
                entity_id,
                series_id,
                date(1950, 1, 1),
                datetime(2025, 8, 1, 0, i),
                status,
                response_body,
                None,
            )
            for i, (entity_id, series_id, status, response_body) in enumerate(rows, 1)
        ]
        return self.of(schemas.API_RESPONSES, records)

    def catalog(self, rows) -> DataFrame:
        """Build catalog entries from (entity, series) or (entity, series, name) tuples."""
        records = [
            (i, *(*row, "A name")[:3], None, "Percent", "Monthly")
            for i, row in enumerate(rows, 1)
        ]
        return self.of(schemas.SERIES_CATALOG, records)

    def dimension(self, *series_ids: str) -> DataFrame:
        rows = [
            (series_id, "Stored name", None, "Percent", "Monthly", LOADED_AT)
            for series_id in series_ids
        ]
        return self.of(schemas.DIM_SERIES, rows)

    def rules(self, *rows) -> DataFrame:
        return self.of(schemas.QUALITY_RULES, rows)
