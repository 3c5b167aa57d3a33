"""Evaluate a log of year-range requests in bulk.

Requests are never joined directly to the view's rows. Each entity's history is pre-aggregated into a small
array with one entry per recession or year. Each request is joined to that array and filters it by year.
"""

from datetime import MAXYEAR

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.domain import DEFAULT_YEAR_FROM
from seriesflow.operators.dashboard import HAS_COORDINATES
from seriesflow.operators.recessions import summarize_recessions
from seriesflow.operators.skew import salted_join


def _with_history(requests: DataFrame, entries: DataFrame, how: str) -> DataFrame:
    """Fill in each request's default year range and add its entity's entries as a ``history`` array."""
    entry_struct = F.struct(
        *[column for column in entries.columns if column != "entity_id"]
    )
    histories = entries.groupBy("entity_id").agg(
        F.collect_list(entry_struct).alias("history")
    )
    requests_with_defaults = requests.fillna(
        {"year_from": DEFAULT_YEAR_FROM, "year_to": MAXYEAR}
    )
    return salted_join(
        requests_with_defaults, histories, ["entity_id"], how, "request_id"
    )


def get_request_recession_bands(requests: DataFrame, view: DataFrame) -> DataFrame:
    """Return the recession bands for each request's chart.

    A band that starts before the requested year range is clipped. A band that ends outside it is dropped.
    """
    bands = summarize_recessions(
        view, F.expr("collect_list(obs_date) FILTER (WHERE flagged) AS dates")
    )
    clipped_bands = """transform(
        filter(history, band -> year(band.end_date) BETWEEN year_from AND year_to),
        band -> struct(
            if(year(band.start_date) >= year_from,
               band.start_date,
               array_min(filter(band.dates, day -> year(day) >= year_from))) AS start_date,
            band.end_date AS end_date))"""
    return (
        _with_history(requests, bands, "inner")
        .selectExpr("request_id", "entity_id", f"inline({clipped_bands})")
        .filter("start_date IS NOT NULL")
    )


def summarize_request_tradeoffs(requests: DataFrame, view: DataFrame) -> DataFrame:
    """Summarize each request's scatter plot: point count, colour scale bounds and latest point."""
    yearly_stats = (
        view.filter(HAS_COORDINATES)
        .groupBy("entity_id", F.year("obs_date").alias("year"))
        .agg(
            F.count("fed_funds_rate").alias("points"),
            F.min("fed_funds_rate").alias("rate_low"),
            F.max("fed_funds_rate").alias("rate_high"),
            F.max("obs_date").alias("now_date"),
            F.max_by("unemployment", "obs_date").alias("now_unemployment"),
            F.max_by("cpi_yoy", "obs_date").alias("now_cpi_yoy"),
        )
    )
    return (
        _with_history(requests, yearly_stats, "left")
        .withColumn(
            "shown",
            F.expr(
                "filter(history, entry -> entry.year BETWEEN year_from AND year_to)"
            ),
        )
        .withColumn("last_year", F.array_max("shown"))
        .selectExpr(
            "request_id",
            "entity_id",
            "coalesce(aggregate(shown.points, 0L, (total, points) -> total + points), 0L) AS points",
            "array_min(shown.rate_low) AS rate_low",
            "array_max(shown.rate_high) AS rate_high",
            "last_year.now_date",
            "last_year.now_unemployment",
            "last_year.now_cpi_yoy",
        )
    )
