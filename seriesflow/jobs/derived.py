"""Sync tables derived from the fact table: the wide indicator table, latest values per pair and a database replica."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from seriesflow.operators.incremental import get_latest_values
from seriesflow.operators.indicators import build_wide_table, wide_table_changes
from seriesflow.operators.narrowing import build_pruning_filter
from seriesflow.runtime import cached
from seriesflow.schemas import INDICATOR_VIEW, ENTITY_SERIES_KEY
from seriesflow.sources import files
from seriesflow.sources.database import DatabaseFacts
from seriesflow.sources.datasets import WriteResult
from seriesflow.sources.store import Store


def rebuild_wide_table(store: Store) -> WriteResult:
    """Fully rebuild the wide table from the fact table."""
    return store.wide.replace(build_wide_table(store.facts.read()))


def refresh_wide_table(store: Store, upserts: DataFrame) -> DataFrame:
    """Incrementally apply ``upserts`` to the wide table and return the changed rows.

    Only affected entities are recomputed and only changed rows are written, but the result matches a full
    rebuild. The refresh is idempotent. Writes the ``wide_table_changes`` report.
    """
    store.wide.finish_renames()
    with cached(upserts):
        affected_df = build_pruning_filter(upserts, ["entity_id"])(store.wide.read())
        changes = (
            store.report("wide_table_changes")
            .replace(wide_table_changes(affected_df, upserts))
            .rows
        )
    store.wide.upsert(changes)
    return changes.filter("change_type IS NOT NULL").select(
        *INDICATOR_VIEW.names, "change_type"
    )


def sync_wide_table(store: Store) -> None:
    """Sync the wide table with fact table changes from any job."""
    _sync_downstream(
        store,
        "wide_indicators",
        partial(rebuild_wide_table, store),
        partial(refresh_wide_table, store),
    )


def sync_latest_values(store: Store) -> None:
    """Sync the latest values table with fact table changes from any job.

    Retracting a value can make an earlier one the latest, so the stored history of each changed pair is reread.
    """

    def rebuild() -> None:
        store.latest_values.replace(get_latest_values(store.facts.read()))

    def apply_changes(changes: DataFrame) -> None:
        store.latest_values.upsert(
            get_latest_values(
                build_pruning_filter(changes, ENTITY_SERIES_KEY)(store.facts.read())
            )
        )

    _sync_downstream(store, "latest_values", rebuild, apply_changes)


def sync_database(store: Store, table: DatabaseFacts) -> None:
    """Upsert facts changed since the last sync into a database table. Rows are never deleted from the target."""

    def rebuild() -> None:
        if table.exists():
            table.upsert(store.facts.read())
        else:
            table.create_if_absent(store.facts.read())

    _sync_downstream(store, f"database_{table.name}", rebuild, table.upsert)


def _sync_downstream(
    store: Store,
    consumer: str,
    rebuild: Callable[[], object],
    apply_changes: Callable[[DataFrame], object],
) -> None:
    """Apply unprocessed fact changes to a downstream table, or rebuild it if the fact table was fully rewritten.

    The checkpoint is written last. If the job stops before then, the changes are safely reapplied on the next run.
    """
    checkpoint_dir = f"{store.root}/progress/{consumer}"
    synced_version = max(
        map(int, files.list_names(store.spark, checkpoint_dir)), default=0
    )
    last_write = store.facts.last_write()
    if last_write is None or last_write.number == synced_version:
        return
    changes = store.facts.changed_since(synced_version)
    if changes is None:
        rebuild()
    else:
        apply_changes(changes)
    files.write_text(store.spark, f"{checkpoint_dir}/{last_write.number}", "")
