"""Pivot long-format facts into wide tables with one row per entity and date, and derive inflation.

The pivot aggregates before the shuffle. Even an entity with many series is reduced to one row per date
before any window function runs, so each entity's window size is bounded by the number of calendar dates.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriesflow.domain import SERIES_COLUMN_NAMES, RECESSION_FLAG, ROWS_PER_YEAR
from seriesflow.functions.numbers import (
    float_percent_change,
    percent_change,
    whole_flag,
)
from seriesflow.operators.selection import get_top_n_per_key
from seriesflow.schemas import (
    INDICATOR_VIEW,
    PERCENT_TYPE,
    SNAPSHOT,
    WIDE_KEY,
    WIDE_TABLE,
)


def entity_date_window() -> WindowSpec:
    """Return a window partitioned by entity and ordered by date."""
    return Window.partitionBy("entity_id").orderBy("obs_date")


def lag_twelve_rows(column: str) -> Column:
    """Return the year-over-year baseline. The lag counts rows, not months, so missing or extra dates shift it."""
    return F.lag(column, ROWS_PER_YEAR).over(entity_date_window())


def pivot_series(
    facts: DataFrame, column_names: Mapping[str, str] = SERIES_COLUMN_NAMES
) -> DataFrame:
    """Pivot to one column per series in ``column_names``. Dates from unmapped series also produce rows."""
    series_col = F.col("series_id")
    value_col = F.col("value")
    return facts.groupBy(*WIDE_KEY).agg(
        *[
            F.max(F.when(series_col == series_id, value_col)).alias(name)
            for series_id, name in column_names.items()
        ]
    )


def with_inflation(
    wide: DataFrame, **changes: Callable[[Column, Column], Column]
) -> DataFrame:
    """Add one column per function in ``changes``, applied to ``cpi_index`` and its twelve-row lag."""
    cpi_index = F.col("cpi_index")
    base_index = F.col("base_index")
    with_base_index = wide.withColumn("base_index", lag_twelve_rows("cpi_index"))
    return with_base_index.withColumns(
        {name: change_fn(cpi_index, base_index) for name, change_fn in changes.items()}
    )


def build_wide_table(facts: DataFrame) -> DataFrame:
    """Build the indicator view columns plus the price index used to derive inflation."""
    wide = pivot_series(facts).withColumn("is_recession", whole_flag("is_recession"))
    return with_inflation(wide, cpi_yoy=percent_change).select(*WIDE_TABLE.names)


def indicator_view(facts: DataFrame) -> DataFrame:
    """Return policy rate, exact year-over-year inflation, unemployment and recession flag by entity and date."""
    return build_wide_table(facts).drop("cpi_index")


def indicator_view_sql(facts_table: str) -> str:
    """Return the SQL equivalent of ``indicator_view`` over ``facts_table``, for defining a permanent view."""
    pivot_sql = ", ".join(
        f"max(if(series_id = '{series_id}', value, NULL)) AS {name}"
        for series_id, name in SERIES_COLUMN_NAMES.items()
    )
    return f"""
        SELECT entity_id, obs_date, fed_funds_rate,
               CAST(try_divide((cpi_index - base_index) * 100, base_index) AS {PERCENT_TYPE.simpleString()}) AS cpi_yoy,
               unemployment, try_cast(round(is_recession) AS smallint) AS is_recession
        FROM (SELECT *, lag(cpi_index, {ROWS_PER_YEAR}) OVER (PARTITION BY entity_id ORDER BY obs_date) AS base_index
              FROM (SELECT entity_id, obs_date, {pivot_sql} FROM {facts_table} GROUP BY entity_id, obs_date))"""


def build_analytics_snapshot(facts: DataFrame) -> DataFrame:
    """Build the export table, with the headline series as unrounded doubles and floating-point inflation."""
    double_columns = [
        F.col(name).cast("double") for name in SERIES_COLUMN_NAMES.values()
    ]
    return with_inflation(pivot_series(facts), cpi_yoy=float_percent_change).select(
        *WIDE_KEY, *double_columns, "cpi_yoy"
    )


def build_snapshot_preview(snapshot: DataFrame, count: int = 5) -> DataFrame:
    """Return each entity's latest ``count`` snapshot rows, numbered oldest first."""
    latest = get_top_n_per_key(
        snapshot, ["entity_id"], [F.desc("obs_date")], count, rank="recency"
    )
    position = F.row_number().over(entity_date_window()).alias("preview_pos")
    return latest.select("entity_id", position, *SNAPSHOT.names[1:])


def wide_table_changes(wide: DataFrame, upserts: DataFrame) -> DataFrame:
    """Return the rows to write so that ``wide`` matches a full rebuild from the facts after ``upserts``.

    ``upserts`` must have at most one row per fact key. The facts are not read: the new values are merged
    into the wide rows and inflation is recomputed, since a changed index or new date also affects later rows.
    ``change_type`` is ``inserted``, ``updated``, or null if only ``cpi_index``, which the view omits, changed.
    """
    series_col = F.col("series_id")
    value_col = F.col("value")
    upsert_aggs, merged_columns = [], {}
    for series_id, name in SERIES_COLUMN_NAMES.items():
        new_value = F.max(F.when(series_col == series_id, value_col))
        upsert_aggs += [
            F.bool_or(series_col == series_id).alias(f"sets_{name}"),
            (whole_flag(new_value) if series_id == RECESSION_FLAG else new_value).alias(
                f"new_{name}"
            ),
        ]
        merged_columns[name] = F.expr(f"if(sets_{name}, new_{name}, {name})")

    view_values = F.struct(
        *[name for name in INDICATOR_VIEW.names if name not in WIDE_KEY]
    )
    change_type = F.when(F.isnull("shown_before"), "inserted").when(
        view_values != F.col("shown_before"), "updated"
    )
    return (
        wide.withColumns(
            {"shown_before": view_values, "index_before": F.col("cpi_index")}
        )
        .join(upserts.groupBy(*WIDE_KEY).agg(*upsert_aggs), WIDE_KEY, "full")
        .withColumns(merged_columns)
        .transform(with_inflation, cpi_yoy=percent_change)
        .withColumn("change_type", change_type)
        .filter("change_type IS NOT NULL OR cpi_index IS DISTINCT FROM index_before")
        .select(*WIDE_TABLE.names, "change_type")
    )
