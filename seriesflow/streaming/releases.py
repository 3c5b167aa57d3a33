"""Streaming jobs over observation releases: fact upserts, derived table syncs and range alerts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seriesflow.jobs.derived import sync_latest_values, sync_wide_table
from seriesflow.operators.quality import flag_out_of_range
from seriesflow.operators.revisions import get_latest_releases
from seriesflow.sources.store import Store
from seriesflow.streaming.control import start


def start_release_upsert_stream(
    store: Store,
    releases_df: DataFrame,
    sync_jobs: Sequence[Callable[[Store], None]] = (
        sync_wide_table,
        sync_latest_values,
    ),
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert releases into the fact table and sync the derived tables after each micro-batch.

    The latest release of each observation takes precedence, regardless of arrival order.
    """

    def process_batch(batch_df: DataFrame) -> None:
        store.upsert(get_latest_releases(batch_df), any_series=True, newest_wins=True)
        for sync in sync_jobs:
            sync(store)

    store.facts.create_if_absent()
    return start(releases_df, process_batch, store, "releases", interval)


def start_range_alert_stream(
    store: Store,
    releases_df: DataFrame,
    rules_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each release outside its series' valid range to ``store.range_alerts`` exactly once."""

    def process_batch(batch_df: DataFrame) -> None:
        store.range_alerts.add_absent(
            flag_out_of_range(batch_df, rules_df).filter("side IS NOT NULL")
        )

    store.range_alerts.create_if_absent()
    return start(releases_df, process_batch, store, "range_alerts", interval)
