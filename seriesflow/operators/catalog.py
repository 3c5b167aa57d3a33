"""Validate the catalog of series to load and build the series dimension from it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.dates import timestamp_literal
from seriesflow.operators.skew import join_by_series
from seriesflow.schemas import ENTITY_SERIES_KEY

DETAIL_COLUMNS = ["series_name", "description", "units", "frequency"]

# Maximum lengths of the dimension's string columns, in Unicode code points.
LENGTH_LIMITS = {"series_id": 20, "series_name": 100, "units": 50, "frequency": 20}


def _entry_validation_errors() -> Column:
    length_errors = [
        F.when(F.length(name) > limit, f"{name}_too_long")
        for name, limit in LENGTH_LIMITS.items()
    ]
    return F.array_compact(
        F.array(F.when(F.isnull("series_name"), "series_name_missing"), *length_errors)
    )


def _is_valid() -> Column:
    return F.size(_entry_validation_errors()) == 0


def find_invalid_entries(catalog: DataFrame) -> DataFrame:
    """Return the catalog entries that fail validation, with all their errors in ``problems``."""
    return catalog.select(
        "entry_id", *ENTITY_SERIES_KEY, _entry_validation_errors().alias("problems")
    ).filter("size(problems) > 0")


def get_catalog_pairs(catalog: DataFrame) -> DataFrame:
    """Return each distinct entity-series pair with its first valid ``entry_id``, or null if it has none."""
    return catalog.groupBy(*ENTITY_SERIES_KEY).agg(
        F.min(F.when(_is_valid(), F.col("entry_id"))).alias("entry_id")
    )


def build_new_series_rows(
    catalog: DataFrame, dimension: DataFrame, created_at: datetime
) -> DataFrame:
    """Build a dimension row for each new series from its first valid catalog entry."""
    return (
        catalog.filter(_is_valid())
        .groupBy("series_id")
        .agg(F.min_by(F.struct(*DETAIL_COLUMNS), "entry_id").alias("details"))
        .join(dimension, "series_id", "left_anti")
        .select(
            "series_id", "details.*", timestamp_literal(created_at).alias("created_at")
        )
    )


def detect_catalog_drift(
    catalog: DataFrame, dimension: DataFrame, facts: DataFrame
) -> DataFrame:
    """Reconcile the catalog, dimension and facts, returning one row per series and ``finding``.

    The dimension is append-only, so it can drift from the catalog. A series is ``not_added`` if it is in the
    catalog but not the dimension, ``retired`` if the reverse holds, ``outdated`` if all its valid entries
    differ from its dimension row, and ``orphaned`` if it has facts but no dimension row.
    """
    details = F.struct(*DETAIL_COLUMNS)
    entry_counts = catalog.groupBy(
        "series_id", F.when(_is_valid(), details).alias("listed")
    ).agg(F.count("*").alias("entries"))
    series_status = (
        entry_counts.join(
            dimension.select("series_id", details.alias("stored")), "series_id", "full"
        )
        .groupBy("series_id")
        .agg(
            F.sum("entries").alias("catalog_entries"),
            F.expr("bool_or(stored IS NOT NULL) AS in_dimension"),
            F.expr("bool_or(listed = stored) AS up_to_date"),
        )
    )
    findings_sql = """array(
        if(catalog_entries > 0 AND NOT in_dimension, 'not_added', NULL),
        if(catalog_entries = 0 AND in_dimension, 'retired', NULL),
        if(NOT up_to_date, 'outdated', NULL),
        if(stored_rows > 0 AND NOT in_dimension, 'orphaned', NULL))"""
    return (
        series_status.join(
            facts.groupBy("series_id").agg(F.count("*").alias("stored_rows")),
            "series_id",
            "full",
        )
        .fillna({"catalog_entries": 0, "stored_rows": 0, "in_dimension": False})
        .selectExpr(
            "series_id",
            f"explode({findings_sql}) AS finding",
            "catalog_entries",
            "stored_rows",
        )
        .filter("finding IS NOT NULL")
    )


def mark_known_series(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add an ``is_known`` flag indicating whether each row's series exists in the dimension."""
    known_series = dimension.select("series_id", F.lit(True).alias("is_known"))
    return join_by_series(rows, known_series).withColumn(
        "is_known", F.isnotnull("is_known")
    )
