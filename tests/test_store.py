from datetime import datetime
from pathlib import Path

import pytest

from seriesflow.jobs import derived, publishing
from seriesflow.jobs.loads import replay_backlog
from seriesflow.jobs.snapshots import restore_snapshots
from seriesflow.operators import narrowing
from seriesflow.operators.incremental import get_latest_values
from seriesflow.operators.indicators import build_wide_table
from seriesflow.operators.merge import assign_surrogate_keys
from seriesflow.schemas import DIM_SERIES, FACT_KEY, FACTS, SNAPSHOT_FILES
from seriesflow.sources.store import Store
from tests.builders import month, monthly, collect_sorted
from tests.plans import capture_plans

MONDAY, TUESDAY, WEDNESDAY = (datetime(2026, 2, day, 6) for day in (2, 3, 4))


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
@pytest.mark.usefixtures("ready_store")
def test_upsert_preserves_ids_and_loaded_at_and_overwrites_even_with_null(
    frames, store, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_KEYS", broadcast_limit)
    store.upsert(frames.delivery(monthly("A", [1, 2, 3])), MONDAY)
    ids_before = collect_sorted(store.facts.read(), "obs_date", "observation_id")

    reopened_store = Store(store.spark, store.root)
    change = reopened_store.upsert(
        frames.delivery(monthly("A", [0, 2, None, 4])[1:]), TUESDAY
    )
    assert collect_sorted(
        store.facts_after(change),
        "obs_date",
        "value",
        "loaded_at",
        "updated_at",
        "action",
    ) == [
        (month(0), 1, MONDAY, MONDAY, "kept"),
        (month(1), 2, MONDAY, TUESDAY, "updated"),
        (month(2), None, MONDAY, TUESDAY, "updated"),
        (month(3), 4, TUESDAY, TUESDAY, "inserted"),
    ]
    *existing_ids, (_, new_id) = collect_sorted(
        store.facts.read(), "obs_date", "observation_id"
    )
    assert existing_ids == ids_before
    assert (
        new_id == store.last_observation_id() > max(old_id for _, old_id in ids_before)
    )


def test_surrogate_keys_do_not_depend_on_partitioning(frames):
    df = frames.delivery(
        [row for entity_id in range(40) for row in monthly("A", range(5), entity_id)]
    )
    single_partition_rows, multi_partition_rows = (
        collect_sorted(assign_surrogate_keys(df.repartition(n), "id", 7, ["obs_date"]))
        for n in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    assert len({row[-1] for row in single_partition_rows if row[-1] > 7}) == 200


@pytest.mark.usefixtures("ready_store")
def test_single_cpi_revision_updates_two_wide_table_rows(frames, store):
    store.insert(frames.delivery(monthly("CPIAUCSL", [100] * 30)))
    derived.rebuild_wide_table(store)
    changes = derived.refresh_wide_table(
        store, frames.delivery([(1, "CPIAUCSL", month(13), 125)])
    )
    assert collect_sorted(changes, "obs_date", "cpi_yoy", "change_type") == [
        (month(13), 25, "updated"),
        (month(25), -20, "updated"),
    ]


@pytest.mark.usefixtures("ready_store")
def test_published_view_reflects_subsequent_loads_in_other_sessions(
    spark, frames, store
):
    store.publish_view("default.published_indicators")
    other_session = spark.newSession()
    assert other_session.table("published_indicators").dtypes == store.view().dtypes
    for cpi_values in (
        [32, 32, 0, 0.0001] * 3,
        [32, 32, 0, 0.0001] * 3 + [33, 31, 1, 99_999_999],
    ):
        store.upsert(
            frames.delivery(
                monthly("CPIAUCSL", cpi_values) + monthly("USREC", [0.5, 1e6])
            )
        )
        assert collect_sorted(
            other_session.table("published_indicators")
        ) == collect_sorted(store.view())


@pytest.mark.usefixtures("ready_store")
@pytest.mark.parametrize("write", [Store.insert, Store.upsert, Store.rebuild])
def test_writes_reject_batches_with_constraint_violations(frames, store, write):
    invalid_rows = (
        monthly("A", [1, 2])
        + monthly("A", [1])
        + monthly("UNKNOWN", [1])
        + [(None, "A", month(0), 1)]
    )
    change = write(store, frames.delivery(invalid_rows + monthly("B", [7])))
    assert collect_sorted(store.facts.read(), *FACT_KEY, "value") == monthly("B", [7])
    assert collect_sorted(change.rejected.rows, "reason") == [
        ("duplicate_date",),
        ("null_id",),
        ("unknown_series",),
    ]


@pytest.mark.usefixtures("ready_store")
def test_facts_are_plain_parquet_and_upsert_rewrites_only_affected_year_partitions(
    spark, frames, store
):
    store.upsert(frames.delivery(monthly("A", [1] * 24)))
    files_before = set(Path(store.facts.path).rglob("*.parquet"))
    store.upsert(frames.delivery(monthly("A", [2], start=2021)))
    assert {path.parent.name for path in files_before if not path.exists()} == {
        "obs_year=2021"
    }
    assert collect_sorted(
        spark.read.parquet(store.facts.path), *FACT_KEY, "value"
    ) == monthly("A", [1] * 12 + [2] + [1] * 11)
    _, (plan,) = capture_plans(spark, store.facts.read().collect)
    assert "Exchange" not in plan and "Join" not in plan


@pytest.mark.usefixtures("ready_store")
def test_synced_derived_tables_match_full_rebuild(frames, store):
    def sync_and_compare():
        derived.sync_wide_table(store)
        derived.sync_latest_values(store)
        assert collect_sorted(store.wide.read()) == collect_sorted(
            build_wide_table(store.facts.read())
        )
        assert collect_sorted(store.latest_values.read()) == collect_sorted(
            get_latest_values(store.facts.read())
        )

    store.insert(
        frames.delivery(
            monthly("CPIAUCSL", range(100, 112)) + monthly("USREC", [0, 1], entity_id=2)
        )
    )
    sync_and_compare()
    # This CPI value is not exposed in the view and only becomes a year-over-year base in the next step.
    store.upsert(
        frames.delivery([(1, "CPIAUCSL", month(1), 50), (2, "USREC", month(1), None)])
    )
    sync_and_compare()
    store.insert(
        frames.delivery(
            [(1, "B", month(5).replace(day=9), 1), (3, "USREC", month(0), 0.5)]
        )
    )
    store.upsert(frames.delivery([(1, "CPIAUCSL", month(12), 120)]))
    sync_and_compare()
    store.facts.replace(store.facts.read().filter("entity_id != 2"))
    sync_and_compare()


@pytest.mark.usefixtures("ready_store")
def test_initial_load_assigns_surrogate_keys_without_merge(
    spark, frames, store, tmp_path
):
    incoming = frames.delivery(
        monthly("A", [1, None, 3]) + monthly("B", [4], entity_id=2)
    )
    _, plans = capture_plans(spark, lambda: store.upsert(incoming, MONDAY))
    assert plans and not any("lag(stored" in plan for plan in plans)

    merged_store = Store(spark, tmp_path / "matched")
    merged_store.upsert(
        incoming, MONDAY, any_series=True, audit=merged_store.report("audit")
    )
    assert collect_sorted(store.facts.read()) == collect_sorted(
        merged_store.facts.read()
    )


@pytest.mark.usefixtures("ready_store")
def test_read_published_avoids_joins_and_returns_nulls_for_stale_output(
    spark, frames, store
):
    publishing.publish_store(store, "combined_indicators")
    publishing.load_and_export(
        store, frames.delivery(monthly("CPIAUCSL", [7]) + monthly("UNRATE", [4]))
    )
    store.upsert(frames.delivery(monthly("UNRATE", [4, 5])))
    published = publishing.read_published(
        spark, store.facts.path, "combined_indicators", store.snapshot.path
    )
    rows, (plan,) = capture_plans(spark, lambda: collect_sorted(published))
    assert rows == [
        (1, month(0), 2, None, 4, None, 7, None),
        (1, month(1), 1, None, 5, None, None, None),
    ]
    assert "Join" not in plan
