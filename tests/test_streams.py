"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seriesflow.jobs.derived import sync_latest_values
from seriesflow.jobs.extract import read_landed_responses
from seriesflow.plans import streams_sql
from seriesflow.schemas import FACT_KEY, INDICATOR_VIEW
from seriesflow.sources.inputs import Inputs
from seriesflow.streaming import releases, responses
from tests.builders import body, collect_sorted
from tests.comparison import assert_matches_sql
from tests.hostile import EdgeCaseTables
from tests.plans import (
    BODY_SHUFFLE_PATTERN,
    UNSCALABLE_OPERATOR_PATTERN,
    get_recent_plans,
)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> Inputs:
    return Inputs(
        spark, EdgeCaseTables(seed=2).write(tmp_path_factory.mktemp("hostile"))
    )


@pytest.fixture
def deliver_in_pieces(spark, inputs, store, tmp_path):
    """Return a helper that writes a table out of order across three files, running the stream after each.

    The checkpoint's commit log is deleted after the first run to simulate a failure just before the commit.
    The next run must then replay that micro-batch.
    """

    def run_in_batches(table_name: str, start_stream) -> None:
        table = pq.read_table(inputs.path(table_name))
        source = Inputs(spark, tmp_path / "feed")
        Path(source.path(table_name)).mkdir(parents=True)
        for file_index in range(3):
            pq.write_table(
                table.take(list(range(file_index, len(table), 3))),
                f"{source.path(table_name)}/{file_index}.parquet",
            )
            query = start_stream(source.stream(table_name))
            query.awaitTermination()
            plans = get_recent_plans(spark, query.runId)
            assert plans and not any(
                UNSCALABLE_OPERATOR_PATTERN.search(plan)
                or BODY_SHUFFLE_PATTERN.search(plan)
                for plan in plans
            )
            if file_index == 0:
                (commits_dir,) = Path(store.root).glob("checkpoints/*/commits")
                shutil.rmtree(commits_dir)

    return run_in_batches


def test_ingest_stream_matches_batch(inputs, store, deliver_in_pieces):
    store.facts.start_from(inputs["observations"])
    store.dimension.replace(inputs["dim_series"])
    deliver_in_pieces(
        "api_responses",
        lambda stream: responses.ingest(store, stream, inputs["quality_rules"]),
    )

    facts = store.facts.read().selectExpr(
        *FACT_KEY, "value", "source_id AS response_id"
    )
    assert_matches_sql(facts, streams_sql.STREAM_INGEST, inputs.folder)
    rejected = collect_sorted(store.rejected_responses.read(), "response_id", "reason")
    assert len(dict(rejected)) == len(rejected)
    reasons = {reason for _, reason in rejected}
    assert reasons == {
        "http_error",
        "bad_payload",
        "bad_date",
        "duplicate_date",
        "overflow",
        "unknown_series",
    }


def test_ingest_loads_response_that_fails_quality_checks(
    spark, frames, store, tmp_path
):
    store.dimension.replace(frames.dimension("A"))
    landing_dir = str(tmp_path / "landing")
    frames.responses(
        [(1, "A", 200, body(("2020-01-01", "."), ("2020-02-01", "99")))]
    ).write.parquet(f"{landing_dir}/1")
    response_stream = read_landed_responses(spark, landing_dir, stream=True)
    responses.ingest(
        store, response_stream, frames.rules(("A", 0.0, 25.0, 1))
    ).awaitTermination()
    assert store.facts.read().count() == 2
    warnings = store.response_warnings.read()
    assert collect_sorted(warnings, "check_name", "observed") == [
        ("null_share", 0.5),
        ("range", 1.0),
    ]


def test_health_stream_matches_batch(inputs, store, deliver_in_pieces):
    deliver_in_pieces(
        "api_responses", lambda stream: responses.start_health_stream(store, stream)
    )
    assert_matches_sql(
        store.daily_health.read(), streams_sql.STREAM_RESPONSE_HEALTH, inputs.folder
    )


def test_wide_table_stream_matches_batch(inputs, store, deliver_in_pieces):
    store.facts.replace(inputs["observations"])
    deliver_in_pieces(
        "observation_releases",
        lambda stream: releases.start_release_upsert_stream(store, stream),
    )
    view = store.wide.read().select(*INDICATOR_VIEW.names)
    assert_matches_sql(view, streams_sql.STREAM_INDICATOR_VIEW, inputs.folder)


def test_latest_values_stream_matches_batch(inputs, store, deliver_in_pieces):
    deliver_in_pieces(
        "observation_releases",
        lambda stream: releases.start_release_upsert_stream(store, stream),
    )
    assert_matches_sql(
        store.latest_values.read(), streams_sql.STREAM_LATEST_VALUES, inputs.folder
    )


def test_stream_recovers_from_failure_between_fact_and_derived_table_writes(
    inputs, store
):
    def simulate_failure(_):
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        releases.start_release_upsert_stream(
            store, inputs.stream("observation_releases"), [simulate_failure]
        ).awaitTermination()
    releases.start_release_upsert_stream(
        store, inputs.stream("observation_releases")
    ).awaitTermination()
    assert_matches_sql(
        store.latest_values.read(), streams_sql.STREAM_LATEST_VALUES, inputs.folder
    )


def test_range_alert_stream_matches_batch(inputs, store, deliver_in_pieces):
    rules = inputs["quality_rules"]
    deliver_in_pieces(
        "observation_releases",
        lambda stream: releases.start_range_alert_stream(store, stream, rules),
    )
    assert_matches_sql(
        store.range_alerts.read(), streams_sql.STREAM_RANGE_ALERTS, inputs.folder
    )
