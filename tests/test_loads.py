from datetime import date

import pytest

from seriesflow.jobs import loads
from seriesflow.operators import incremental
from seriesflow.operators.indicators import build_analytics_snapshot
from seriesflow.plans.context import create_store_from_inputs
from seriesflow.schemas import FACT_KEY
from seriesflow.sources.datasets import Dataset
from seriesflow.sources.inputs import Inputs
from tests.builders import body, month, monthly, collect_sorted


def history(*values) -> str:
    return body(*[(month(offset), value) for offset, value in enumerate(values)])


def read_stored_values(store) -> list[tuple]:
    return collect_sorted(store.facts.read(), *FACT_KEY, "value")


def test_null_value_still_advances_resume_date(frames):
    resume_dates = incremental.get_resume_dates(
        frames.catalog([(1, "A"), (1, "A ")]), frames.facts(monthly("A", [1, None]))
    )
    assert collect_sorted(resume_dates, "series_id", "start_date") == [
        ("A", date(2020, 2, 2)),
        ("A ", date(1950, 1, 1)),
    ]


@pytest.mark.usefixtures("ready_store")
def test_load_history_skips_invalid_series_and_aborts_only_failing_entity(
    frames, store
):
    store.insert(frames.delivery(monthly("A", [1, 1])))
    catalog = frames.catalog(
        [(1, "A"), (1, "GAPS"), (1, "B"), (1, "DOWN"), (1, "C"), (2, "C")]
    )
    responses = frames.responses(
        [
            (1, "A", 200, history("5")),
            (1, "GAPS", 200, history(".", "1e9")),
            (1, "B", 200, history("6")),
            (1, "DOWN", 500, None),
            (1, "C", 200, history("7")),
            (2, "C", 200, history("8")),
        ]
    )
    result = loads.load_history(store, catalog, responses)
    assert read_stored_values(store) == monthly("A", [5, 1]) + monthly(
        "B", [6]
    ) + monthly("C", [8], entity_id=2)
    assert [
        row[1:]
        for row in collect_sorted(
            result.report, "entry_id", "outcome", "reason", "rows_upserted"
        )
    ] == [
        ("loaded", None, 1),
        ("skipped", "null_share", 0),
        ("loaded", None, 1),
        ("stopped", "http_error", 0),
        ("not_reached", None, 0),
        ("loaded", None, 1),
    ]


def test_replay_backlog_ignores_revisions_and_does_not_backfill_gaps(frames, store):
    responses = frames.responses(
        [
            (1, "A", 200, body((month(0), "1"), (month(2), "."))),
            (1, "A", 200, body((month(9), "1"), (month(9), "1"))),
            (1, "A", 200, history("9", "9", "9", "4")),
            (1, "A", 200, history("8", "8", "8", "8")),
        ]
    )
    result = loads.replay_backlog(store, responses.union(responses))
    inserted_rows = collect_sorted(store.facts.read(), "obs_date", "value", "source_id")
    assert inserted_rows == [(month(0), 1, 1), (month(2), None, 1), (month(3), 4, 3)]
    assert collect_sorted(result.report, "response_id", "reason") == [
        (2, "duplicate_date")
    ]


def test_replay_backlog_resumes_using_only_stored_dates(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    responses = inputs["api_responses"]
    single_run_store = create_store_from_inputs(inputs)
    resumed_store = create_store_from_inputs(inputs)
    loads.replay_backlog(single_run_store, responses)
    assert (
        loads.replay_backlog(
            resumed_store, responses.filter("fetched_at < '2025-11-01'")
        ).rows_upserted
        > 0
    )
    assert loads.replay_backlog(resumed_store, responses).rows_upserted > 0
    assert read_stored_values(resumed_store) == read_stored_values(single_run_store)


JOBS = {
    "increment": lambda store, inputs: loads.load_increment(
        store,
        inputs["series_catalog"],
        inputs["quality_rules"],
        inputs["api_responses"],
    ),
    "history": lambda store, inputs: loads.load_history(
        store, inputs["series_catalog"], inputs["api_responses"]
    ),
    "rebuild": lambda store, inputs: loads.rebuild_from_archive(
        store, inputs["api_responses"]
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_interrupted_job_recovers_idempotently_on_retry(
    spark, sample_dir, monkeypatch, job
):
    inputs = Inputs(spark, sample_dir)
    baseline_store = create_store_from_inputs(inputs)
    retried_store = create_store_from_inputs(inputs)
    JOBS[job](baseline_store, inputs)

    original_commit = Dataset._commit

    def fail_on_facts_commit(dataset, *args):
        if dataset is retried_store.facts:
            raise InterruptedError
        return original_commit(dataset, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Dataset, "_commit", fail_on_facts_commit)
        JOBS[job](retried_store, inputs)
    assert read_stored_values(retried_store) == collect_sorted(
        inputs["observations"], *FACT_KEY, "value"
    )

    for _ in range(2):
        JOBS[job](retried_store, inputs)
        assert read_stored_values(retried_store) == read_stored_values(baseline_store)
        assert collect_sorted(
            retried_store.dimension.read(), "series_id"
        ) == collect_sorted(baseline_store.dimension.read(), "series_id")
