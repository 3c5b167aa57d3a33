"""Queries on the release log of published and revised values."""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.domain import POLICY_RATE, PRICE_INDEX, UNEMPLOYMENT
from seriesflow.jobs.derived import rebuild_wide_table, refresh_wide_table
from seriesflow.operators import revisions
from seriesflow.operators.as_of import values_as_of
from seriesflow.plans.context import create_store_from_facts
from seriesflow.sources.inputs import Inputs


def missed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published revisions that an incremental load will never fetch."""
    inputs = Inputs(spark, data_dir)
    return revisions.missed_revisions(
        inputs["observation_releases"], inputs["observations"]
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each observation's published values and their validity intervals."""
    return revisions.build_revision_history(
        Inputs(spark, data_dir)["observation_releases"]
    )


def revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revision frequency, magnitude and delay per series to help choose a lookback window."""
    return revisions.compute_revision_stats(
        Inputs(spark, data_dir)["observation_releases"]
    )


def request_values_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published policy rate, price index and unemployment rate as of each dashboard request."""
    inputs = Inputs(spark, data_dir)
    series_ids = [POLICY_RATE, PRICE_INDEX, UNEMPLOYMENT]
    return values_as_of(
        inputs["dashboard_requests"], inputs["observation_releases"], series_ids
    )


def view_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the materialized wide table with the latest releases and return the inserted or updated rows."""
    inputs = Inputs(spark, data_dir)
    store = create_store_from_facts(inputs)
    rebuild_wide_table(store)
    return refresh_wide_table(
        store, revisions.get_latest_releases(inputs["observation_releases"])
    )
