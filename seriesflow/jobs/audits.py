"""Data quality audits of stored data."""

from pyspark.sql import DataFrame

from seriesflow.operators.quality import run_full_checks
from seriesflow.runtime import cached
from seriesflow.schemas import ENTITY_SERIES_KEY
from seriesflow.sources.store import Store


def audit_histories(store: Store, catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Run quality checks on the full stored history of every entity-series pair in the store or catalog.

    Loads only warn on failed checks, so issues can accumulate unnoticed. Failed mandatory checks are written to the
    ``failed_history_checks`` report and returned. Failures of the advisory row count check, including pairs with no
    data, are written to ``short_histories``.
    """
    with cached(
        run_full_checks(store.facts.read(), catalog, rules).filter("NOT passed")
    ) as failed:
        advisory = failed.filter("NOT affects_verdict")
        short_histories = advisory.selectExpr(
            *ENTITY_SERIES_KEY,
            "bigint(observed) AS row_count",
            "bigint(threshold) AS min_rows"
        )
        store.report("short_histories").replace(short_histories)
        mandatory = failed.filter("affects_verdict").select(
            *ENTITY_SERIES_KEY, "check_name", "observed", "threshold"
        )
        return store.report("failed_history_checks").replace(mandatory).rows
