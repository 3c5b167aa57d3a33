"""Queries that extract, load and merge data."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seriesflow.jobs import loads, publishing, staged
from seriesflow.jobs.extract import extract
from seriesflow.jobs.setup import set_up_store
from seriesflow.operators import incremental
from seriesflow.plans.context import (
    create_empty_store,
    create_store_from_inputs,
    create_store_from_facts,
)
from seriesflow.runtime import materialize, new_scratch_path
from seriesflow.schemas import FACT_KEY, ENTITY_SERIES_KEY
from seriesflow.sources.inputs import Inputs
from seriesflow.sources.service import RecordedService

# Fixed run timestamp for ``observation_upsert``, so its audit columns are deterministic.
UPSERT_RUN_AT = datetime(2026, 2, 1)


def store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new catalog series to the series dimension and return it, with ``is_new`` marking inserted rows."""
    inputs = Inputs(spark, data_dir)
    store = create_empty_store(spark)
    store.dimension.start_from(inputs["dim_series"])
    write_result = set_up_store(store, inputs["series_catalog"])
    return store.dimension.read_numbered().selectExpr(
        "series_id",
        "series_name",
        "description",
        "units",
        "frequency",
        f"write_no = {write_result.number} AS is_new",
    )


def resume_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last stored date and next request start date for each entity-series pair in the catalog."""
    inputs = Inputs(spark, data_dir)
    watermarks = incremental.get_resume_dates(
        inputs["series_catalog"], inputs["observations"]
    )
    return watermarks.selectExpr(
        *ENTITY_SERIES_KEY, "last_date", "string(start_date) AS observation_start"
    )


def api_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded API responses and return the landed response for each entity-series pair in the catalog."""
    inputs = Inputs(spark, data_dir)
    service = RecordedService(inputs["api_responses"])
    responses = extract(
        inputs["series_catalog"],
        inputs["observations"],
        service,
        new_scratch_path(spark, "landing"),
    )
    return responses.select(
        *ENTITY_SERIES_KEY,
        "observation_start",
        "response_id",
        "http_status",
        "body",
        "error_text",
        "outcome",
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load and return the fact table, with ``is_new`` marking inserted rows."""
    inputs = Inputs(spark, data_dir)
    store = create_store_from_inputs(inputs)
    result = loads.load_increment(
        store,
        inputs["series_catalog"],
        inputs["quality_rules"],
        inputs["api_responses"],
    )
    return store.facts_after(result.change).selectExpr(
        *FACT_KEY, "value", "action = 'inserted' AS is_new"
    )


def incremental_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the incremental load status per catalog entity-series pair: loaded, no new data, or the failure reason."""
    inputs = Inputs(spark, data_dir)
    plan = incremental.plan_incremental_load(
        inputs["series_catalog"], inputs["api_responses"], inputs["observations"]
    )
    return loads.write_load_report(create_empty_store(spark), "incremental_load", plan)


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the full history and return the fact table with the ``action`` taken on each row."""
    inputs = Inputs(spark, data_dir)
    store = create_store_from_inputs(inputs)
    result = loads.load_history(
        store, inputs["series_catalog"], inputs["api_responses"]
    )
    return store.facts_after(result.change).select(*FACT_KEY, "value", "action")


def scheduled_load_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a backlog of incremental runs and return the inserted rows with their source ``response_id``."""
    inputs = Inputs(spark, data_dir)
    result = loads.replay_backlog(
        create_store_from_facts(inputs), inputs["api_responses"]
    )
    return result.change.written.rows.selectExpr(
        *FACT_KEY, "value", "source_id AS response_id"
    )


def responses_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table using only archived responses and return its indicator view."""
    return loads.rebuild_from_archive(
        create_empty_store(spark), Inputs(spark, data_dir)["api_responses"]
    )


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows newer than the last stored date for their entity-series pair."""
    inputs = Inputs(spark, data_dir)
    return incremental.filter_from_start_date(
        inputs["staged_observations"], inputs["observations"]
    )


def observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batches and return the fact table with observation IDs and audit timestamps."""
    inputs = Inputs(spark, data_dir)
    store = create_store_from_inputs(inputs)
    result = staged.upsert_staged(store, inputs["staged_observations"], UPSERT_RUN_AT)
    merged_facts = store.facts_after(result.change)
    return merged_facts.select(
        *FACT_KEY, "observation_id", "value", "loaded_at", "updated_at", "action"
    )


def published_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data consumers read from the fact table, view and CSV after each of two loads into an empty store.

    The first load ingests the input facts and the second the staged rows, both without data quality checks.
    """
    inputs = Inputs(spark, data_dir)
    store = create_empty_store(spark)
    view_name = f"indicators_{uuid.uuid4().hex}"
    store.dimension.replace(inputs["dim_series"])
    publishing.publish_store(store, view_name)
    load_outputs = []
    for load_no, table_name in enumerate(["observations", "staged_observations"], 1):
        publishing.load_and_export(store, inputs[table_name])
        published = publishing.read_published(
            spark, store.facts.path, view_name, store.snapshot.path
        )
        load_outputs.append(
            materialize(published.selectExpr(f"{load_no} AS load_no", "*"), "published")
        )
    return load_outputs[0].union(load_outputs[1])


def apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged rows with a twelve-month lookback for revisions and return the old and new values."""
    inputs = Inputs(spark, data_dir)
    return staged.apply_revisions(
        create_store_from_facts(inputs), inputs["staged_observations"]
    ).report
