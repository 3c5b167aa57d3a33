"""Time series transformations per entity-series pair.

Each pair has at most one row per date, so the date range bounds the size of its window partition.
"""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriesflow.domain import RECESSION_FLAG
from seriesflow.functions.aggregates import latest_non_null
from seriesflow.functions.dates import month_number, month_start
from seriesflow.functions.numbers import (
    exact_mean,
    from_unscaled,
    percent_change,
    divide_half_up,
    to_unscaled,
)
from seriesflow.runtime import compute_partition_count
from seriesflow.schemas import FACT_KEY, ENTITY_SERIES_KEY


def entity_series_window() -> WindowSpec:
    """Return a window partitioned by entity and series and ordered by date."""
    return Window.partitionBy(*ENTITY_SERIES_KEY).orderBy("obs_date")


def _repartition_by_entity_series(facts: DataFrame) -> DataFrame:
    """Repartition by entity and series into partitions of bounded size.

    Downstream windows and aggregations within an entity-series pair need no further shuffle.
    """
    return facts.repartition(compute_partition_count(facts), *ENTITY_SERIES_KEY)


def value_at_year_offset(
    column: str, partition_keys: list[str], year_offset: Literal[-1, 1]
) -> Column:
    """Return the value on the same month and day of the previous (-1) or next (1) year.

    29 February maps to 28 February. Encoding dates as yyyymmdd integers puts the target row at a fixed range
    offset, which avoids a self-join.
    """
    date_key = F.expr("year(obs_date) * 10000 + month(obs_date) * 100 + day(obs_date)")
    date_window = Window.partitionBy(*partition_keys).orderBy(date_key)
    range_offset = year_offset * 10_000
    same_day_value = F.max(column).over(
        date_window.rangeBetween(range_offset, range_offset)
    )
    previous_day_value = F.max(column).over(
        date_window.rangeBetween(range_offset - 1, range_offset - 1)
    )
    return F.when(date_key % 10_000 == 229, previous_day_value).otherwise(
        same_day_value
    )


def compute_calendar_yoy(facts: DataFrame) -> DataFrame:
    """Return each fact with its value one calendar year earlier and the year-over-year percent change."""
    with_base_value = facts.select(
        *FACT_KEY,
        "value",
        value_at_year_offset("value", ENTITY_SERIES_KEY, -1).alias("base_value"),
    )
    return with_base_value.withColumn(
        "yoy", percent_change(F.col("value"), F.col("base_value"))
    )


def resample_monthly(facts: DataFrame) -> DataFrame:
    """Compute monthly counts, mean and latest non-null value per entity-series pair, omitting months without rows."""
    return (
        _repartition_by_entity_series(facts)
        .groupBy(*ENTITY_SERIES_KEY, F.trunc("obs_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count("value").alias("value_count"),
            exact_mean(F.sum(to_unscaled(F.col("value"))), F.count("value")).alias(
                "mean_value"
            ),
            latest_non_null("value").alias("closing_value"),
        )
    )


def fill_monthly_gaps(
    facts: DataFrame, forward_fill_series: Sequence[str] = (RECESSION_FLAG,)
) -> DataFrame:
    """Return one row per month from each entity-series pair's first non-null value to its last.

    Observed months use their latest value. Gaps are forward-filled for ``forward_fill_series`` and linearly
    interpolated with exact arithmetic for all other series. ``origin`` is ``observed``, ``carried`` or
    ``interpolated`` respectively, and ``gap_months`` is the length of the gap.
    """
    latest_value = F.max(F.struct("obs_date", "value"))["value"]
    observed_months = (
        facts.filter("value IS NOT NULL")
        .groupBy(*ENTITY_SERIES_KEY, month_number("obs_date").alias("month"))
        .agg(to_unscaled(latest_value).alias("units"))
    )
    month_window = Window.partitionBy(*ENTITY_SERIES_KEY).orderBy("month")
    months_to_next = F.coalesce(
        F.lead("month").over(month_window) - F.col("month"), F.lit(1)
    )
    interpolated_value = divide_half_up(
        F.expr("units * (span - step) + next_units * step"), F.col("span")
    )
    is_observed = F.col("step") == 0
    is_forward_filled = F.col("series_id").isin(*forward_fill_series)
    return (
        observed_months.withColumns(
            {"span": months_to_next, "next_units": F.lead("units").over(month_window)}
        )
        .withColumn("step", F.explode(F.expr("sequence(0, span - 1)")))
        .select(
            *ENTITY_SERIES_KEY,
            month_start(F.col("month") + F.col("step")).alias("month_start"),
            from_unscaled(
                F.when(is_observed | is_forward_filled, F.col("units")).otherwise(
                    interpolated_value
                )
            ).alias("value"),
            F.when(is_observed, "observed")
            .when(is_forward_filled, "carried")
            .otherwise("interpolated")
            .alias("origin"),
            F.expr("if(step = 0, 0, span - 1) AS gap_months"),
        )
    )


def compute_rolling_stats(facts: DataFrame, window_days: int = 365) -> DataFrame:
    """Compute count, mean, min and max per entity-series pair over the ``window_days`` days ending on each date."""
    rolling_window = (
        Window.partitionBy(*ENTITY_SERIES_KEY)
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(1 - window_days, 0)
    )
    aggregations = {"value_count": F.count, "total": F.sum, "low": F.min, "high": F.max}
    return (
        facts.withColumn("units", to_unscaled(F.col("value")))
        .withColumns(
            {
                name: agg_func("units").over(rolling_window)
                for name, agg_func in aggregations.items()
            }
        )
        .select(
            *FACT_KEY,
            "value_count",
            exact_mean(F.col("total"), F.col("value_count")).alias("mean_value"),
            from_unscaled(F.col("low")).alias("low_value"),
            from_unscaled(F.col("high")).alias("high_value"),
        )
    )


def smooth_exponentially(facts: DataFrame, weight: float = 0.3) -> DataFrame:
    """Add ``smoothed``, the exponentially weighted moving average ``weight * value + (1 - weight) * previous_level``.

    The first non-null value initializes the level, and nulls leave it unchanged. The recurrence is computed as a
    windowed cumulative sum of values divided by powers of the decay factor. To avoid double overflow and underflow,
    rows are split into blocks that each reset the exponent and continue from the previous block's final level.
    A block ends when the cumulative decay reaches 1e-200, so older blocks are negligible at double precision.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie strictly between 0 and 1")
    decay = 1 - weight
    block_length = math.ceil(-200 / math.log10(decay))

    cumulative_window = entity_series_window().rowsBetween(Window.unboundedPreceding, 0)
    block_window = (
        Window.partitionBy(*ENTITY_SERIES_KEY, "block")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_blocks_window = (
        Window.partitionBy(*ENTITY_SERIES_KEY)
        .orderBy("block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    weighted_term = F.expr(f"if(seen = 1, 1, {weight!r}D) * double(value) / faded")
    return (
        _repartition_by_entity_series(facts)
        .select(
            *FACT_KEY, "value", F.count("value").over(cumulative_window).alias("seen")
        )
        .withColumn("block", F.expr(f"(seen - 1) div {block_length}"))
        .withColumn("faded", F.pow(decay, F.expr(f"seen - block * {block_length}")))
        .withColumn(
            "block_level", F.col("faded") * F.sum(weighted_term).over(block_window)
        )
        .withColumn(
            "opening", F.max_by("block_level", "seen").over(prior_blocks_window)
        )
        .selectExpr(
            *FACT_KEY, "value", "block_level + faded * coalesce(opening, 0) AS smoothed"
        )
    )
