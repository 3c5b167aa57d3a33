"""Job that initializes the store."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from seriesflow.operators.catalog import find_invalid_entries, build_new_series_rows
from seriesflow.runtime import run_concurrently, utc_now
from seriesflow.sources.datasets import WriteResult, compact_partitions
from seriesflow.sources.store import Store

log = logging.getLogger(__name__)


def set_up_store(
    store: Store, catalog: DataFrame, run_at: datetime | None = None
) -> WriteResult:
    """Create the tables and the view if absent, and append the catalog's new series to the dimension table.

    Existing series are never updated. Invalid entries are written to the ``invalid_catalog_entries`` report.
    Returns the write result for the appended rows.
    """
    store.create_if_absent()
    append_result, invalid_result, _ = run_concurrently(
        store.spark,
        lambda: store.dimension.append(
            build_new_series_rows(catalog, store.dimension.read(), run_at or utc_now())
        ),
        lambda: store.report("invalid_catalog_entries").replace(
            compact_partitions(find_invalid_entries(catalog))
        ),
        store.register_view,
    )
    log.info(
        "New series: %s. Invalid catalog entries: %s", append_result, invalid_result
    )
    return append_result
