"""Streaming queries that process all available input and return the contents of their sink."""

from pyspark.sql import DataFrame, SparkSession

from seriesflow.jobs.derived import sync_latest_values, sync_wide_table
from seriesflow.plans.context import (
    create_empty_store,
    create_store_from_inputs,
    create_store_from_facts,
)
from seriesflow.schemas import FACT_KEY, INDICATOR_VIEW
from seriesflow.sources.inputs import Inputs
from seriesflow.streaming import releases, responses


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available API responses and return the fact table with each row's source response ID."""
    inputs = Inputs(spark, data_dir)
    store = create_store_from_inputs(inputs)
    responses.ingest(
        store, inputs.stream("api_responses"), inputs["quality_rules"]
    ).awaitTermination()
    return store.facts.read().selectExpr(*FACT_KEY, "value", "source_id AS response_id")


def stream_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of timed-out, rate-limited, failed, empty and valid API responses."""
    store = create_empty_store(spark)
    responses.start_health_stream(
        store, Inputs(spark, data_dir).stream("api_responses")
    ).awaitTermination()
    return store.daily_health.read()


def stream_indicator_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all releases and return the materialized wide table."""
    inputs = Inputs(spark, data_dir)
    store = create_store_from_facts(inputs)
    releases.start_release_upsert_stream(
        store, inputs.stream("observation_releases"), [sync_wide_table]
    ).awaitTermination()
    return store.wide.read().select(*INDICATOR_VIEW.names)


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date and latest non-null value for each entity/series pair in the release stream."""
    inputs = Inputs(spark, data_dir)
    store = create_empty_store(spark)
    releases.start_release_upsert_stream(
        store, inputs.stream("observation_releases"), [sync_latest_values]
    ).awaitTermination()
    return store.latest_values.read()


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each released value outside its series' valid range."""
    inputs = Inputs(spark, data_dir)
    store = create_empty_store(spark)
    release_stream = inputs.stream("observation_releases")
    releases.start_range_alert_stream(
        store, release_stream, inputs["quality_rules"]
    ).awaitTermination()
    return store.range_alerts.read()
