"""Detect recessions as runs of consecutive flagged rows in the indicator view.

A recession starts on its first flagged date and ends on the next unflagged date. A null flag is treated as
unflagged, and an ongoing recession does not count as an interval by default.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.domain import RECESSION_FLAG
from seriesflow.functions.aggregates import earliest_non_null, latest_non_null
from seriesflow.functions.numbers import whole_flag
from seriesflow.operators.indicators import entity_date_window
from seriesflow.operators.selection import filter_by_series

IS_RECESSION = "is_recession <=> 1"


def summarize_recessions(
    view: DataFrame, *agg_exprs: Column, include_open: bool = False
) -> DataFrame:
    """Return one row per recession, aggregating its flagged rows and the unflagged row that ends it.

    ``agg_exprs`` may reference the ``flagged`` column. If ``include_open`` is set, ongoing recessions are
    also returned, with a null ``end_date``.
    """
    window = entity_date_window()
    recessions = (
        view.withColumn("flagged", F.expr(IS_RECESSION))
        .withColumn("follows_flag", F.lag("flagged", default=False).over(window))
        .filter("flagged OR follows_flag")
        .withColumn(
            "start_date", F.expr("max(if(follows_flag, NULL, obs_date))").over(window)
        )
        .groupBy("entity_id", "start_date")
        .agg(F.expr("max(obs_date) FILTER (WHERE NOT flagged) AS end_date"), *agg_exprs)
    )
    return recessions if include_open else recessions.filter("end_date IS NOT NULL")


def find_recession_intervals(view: DataFrame, include_open: bool = False) -> DataFrame:
    """Return the start date, end date and flagged row count of each recession."""
    return summarize_recessions(
        view, F.count_if("flagged").alias("flagged_rows"), include_open=include_open
    )


def find_open_recessions(view: DataFrame) -> DataFrame:
    """Return ongoing recessions with the change in unemployment so far. These are not shaded on charts."""
    recessions = summarize_recessions(
        view,
        F.max("obs_date").alias("last_date"),
        F.count("*").alias("flagged_rows"),
        (latest_non_null("unemployment") - earliest_non_null("unemployment")).alias(
            "unemployment_change"
        ),
        include_open=True,
    )
    return recessions.filter("end_date IS NULL").drop("end_date")


def compute_recession_impact(view: DataFrame) -> DataFrame:
    """Compute the rise in unemployment and the cut in the federal funds rate for each completed recession."""
    peak_sort_key = F.expr(
        "if(unemployment IS NULL, NULL, struct(-unemployment, obs_date))"
    )
    return summarize_recessions(
        view,
        F.max("unemployment").alias("peak_unemployment"),
        F.min_by("obs_date", peak_sort_key).alias("peak_date"),
        (F.max("unemployment") - earliest_non_null("unemployment")).alias(
            "unemployment_rise"
        ),
        (earliest_non_null("fed_funds_rate") - F.min("fed_funds_rate")).alias(
            "rate_cut"
        ),
    )


def compute_recession_breadth(facts: DataFrame) -> DataFrame:
    """For each month, count the entities that report the flag, are in recession, and have just entered one."""
    month_window = Window.partitionBy("entity_id").orderBy("month_start")
    prev_month_unflagged = (
        F.lag("month_start").over(month_window) == F.add_months("month_start", -1)
    ) & ~F.lag("flagged").over(month_window)
    return (
        filter_by_series(facts, [RECESSION_FLAG])
        .filter("value IS NOT NULL")
        .repartition("entity_id")
        .groupBy("entity_id", F.trunc("obs_date", "month").alias("month_start"))
        .agg(whole_flag(F.max_by("value", "obs_date")).alias("is_recession"))
        .withColumn("flagged", F.expr(IS_RECESSION))
        .withColumn("enters", F.col("flagged") & prev_month_unflagged)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("reporting"),
            F.count_if("flagged").alias("in_recession"),
            F.expr("count_if(flagged) / count(*) AS recession_share"),
            F.count_if("enters").alias("entered"),
        )
    )
