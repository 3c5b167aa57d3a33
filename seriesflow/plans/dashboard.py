"""Queries that produce the dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.domain import DEFAULT_YEAR_FROM
from seriesflow.jobs.dashboard import refresh_dashboard, refresh_latest_values
from seriesflow.operators import dashboard, recessions, request_log
from seriesflow.operators.selection import filter_by_year_range
from seriesflow.operators.snapshot_files import split_lines, parse_snapshot_lines
from seriesflow.plans.context import (
    read_facts,
    create_store_from_facts,
    load_indicator_view,
)
from seriesflow.runtime import new_scratch_path
from seriesflow.sources.inputs import Inputs


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard datasets and return each entity's latest values and dataset row counts."""
    store = create_store_from_facts(Inputs(spark, data_dir))
    return refresh_dashboard(
        spark, store.view, store.snapshot.read, f"{store.root}/dashboard"
    )


def dashboard_source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest values from the ``indicator_view`` table, falling back to CSV snapshots if it is unreadable."""
    inputs = Inputs(spark, data_dir)
    return refresh_latest_values(
        spark,
        read_view=lambda: spark.read.parquet(inputs.path("indicator_view")),
        read_snapshot=lambda: parse_snapshot_lines(
            split_lines(inputs["snapshot_files"])
        ),
        folder=new_scratch_path(spark, "dashboard"),
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's KPI cards: latest rate, inflation and unemployment, with labels and targets."""
    return dashboard.kpi_cards(load_indicator_view(spark, data_dir)).drop("latest_date")


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI values as of each date."""
    return dashboard.kpi_history(load_indicator_view(spark, data_dir))


def slider_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's date coverage, default range and decade marks for the year slider."""
    return dashboard.slider_extent(read_facts(spark, data_dir))


def time_series_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line chart data for the default year range."""
    return dashboard.time_series(
        filter_by_year_range(load_indicator_view(spark, data_dir), DEFAULT_YEAR_FROM)
    )


def tradeoff_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inflation vs. unemployment scatter plot data for the default year range."""
    return dashboard.build_tradeoff_scatter(
        filter_by_year_range(load_indicator_view(spark, data_dir), DEFAULT_YEAR_FROM)
    )


def tradeoff_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the scatter plot points of all entities into a 2D histogram per decade."""
    return dashboard.tradeoff_density(load_indicator_view(spark, data_dir))


def similar_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five historical months closest to each entity's latest inflation and unemployment."""
    return dashboard.similar_months(load_indicator_view(spark, data_dir))


def recession_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end dates of each completed recession."""
    return recessions.find_recession_intervals(load_indicator_view(spark, data_dir))


def open_recessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ongoing recessions, which the chart leaves unshaded because they have no end date."""
    return recessions.find_open_recessions(load_indicator_view(spark, data_dir))


def request_recession_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart's recession bands for the year range of each logged request."""
    return request_log.get_request_recession_bands(
        Inputs(spark, data_dir)["dashboard_requests"],
        load_indicator_view(spark, data_dir),
    )


def request_tradeoff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scatter plot's point count, colour range and latest point for each logged request's year range."""
    return request_log.summarize_request_tradeoffs(
        Inputs(spark, data_dir)["dashboard_requests"],
        load_indicator_view(spark, data_dir),
    )
