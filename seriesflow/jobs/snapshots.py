"""Jobs that export the CSV snapshot and import snapshots from other installations."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from seriesflow.operators import snapshot_files as parsing
from seriesflow.operators.indicators import build_analytics_snapshot
from seriesflow.runtime import run_concurrently
from seriesflow.sources.datasets import WriteResult, compact_partitions
from seriesflow.sources.store import FactChange, Store

log = logging.getLogger(__name__)


def export_snapshot(store: Store) -> WriteResult:
    """Overwrite the store's CSV snapshot with one built from the current fact table. Report: ``snapshot_size``."""
    result = store.snapshot.replace(build_analytics_snapshot(store.facts.read()))
    size_df = result.rows.selectExpr(
        "count(*) AS row_count", f"{len(result.rows.columns)} AS column_count"
    )
    store.report("snapshot_size").replace(size_df)
    log.info("Exported the snapshot to %s", result.path)
    return result


def scan_snapshots(store: Store, snapshot_files: DataFrame) -> DataFrame:
    """Parse the files into one typed DataFrame. Reports: ``snapshot_headers`` and ``dropped_snapshot_lines``."""
    lines = parsing.split_lines(snapshot_files)
    header_errors, dropped_lines = run_concurrently(
        store.spark,
        lambda: store.report("snapshot_headers").replace(
            compact_partitions(parsing.find_header_errors(snapshot_files))
        ),
        lambda: store.report("dropped_snapshot_lines").replace(
            compact_partitions(parsing.find_rejected_lines(lines))
        ),
    )
    log.info("Unusual headers: %s. Dropped lines: %s", header_errors, dropped_lines)
    return parsing.parse_snapshot_lines(lines)


def restore_snapshots(
    store: Store, snapshot_files: DataFrame, run_at: datetime | None = None
) -> FactChange:
    """Insert the files' headline series into the fact table. Existing rows are kept, even if their value is null."""
    return store.insert(
        parsing.restore_facts(parsing.split_lines(snapshot_files)),
        run_at,
        any_series=True,
    )
