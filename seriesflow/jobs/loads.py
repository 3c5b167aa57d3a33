"""Jobs that load landed responses into the store: incremental load, full load, backlog replay and rebuild."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.jobs.setup import set_up_store
from seriesflow.jobs.snapshots import export_snapshot
from seriesflow.operators import incremental, quality
from seriesflow.operators import responses as answers
from seriesflow.runtime import cached, run_concurrently
from seriesflow.schemas import ENTITY_SERIES_KEY
from seriesflow.sources.datasets import WriteResult
from seriesflow.sources.store import FactChange, Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The fact table changes made by a load, and the report it wrote."""

    change: FactChange
    report: DataFrame

    @property
    def rows_upserted(self) -> int:
        return self.change.written.row_count


def load_increment(
    store: Store,
    catalog: DataFrame,
    rules: DataFrame,
    responses: DataFrame,
    run_at: datetime | None = None,
) -> LoadResult:
    """Run the routine incremental load: set up the store, insert new dates and export the snapshot.

    New dates come from the latest response for each entity-series pair. A pair that cannot be read or stored is
    reported without blocking the others. Failed quality checks only produce warnings.
    Reports: ``incremental_load``, ``incremental_load_totals`` and ``quality_checks``.
    """
    store.create_if_absent()
    with cached(
        incremental.plan_incremental_load(catalog, responses, store.facts.read())
    ) as plan:
        readable_df = plan.filter(
            "outcome IN ('loaded', 'empty', 'duplicate_date', 'overflow')"
        )
        _, report, _ = run_concurrently(
            store.spark,
            lambda: set_up_store(store, catalog, run_at),
            lambda: write_load_report(store, "incremental_load", plan),
            lambda: store.report("quality_checks").replace(
                quality.run_response_checks(readable_df, rules)
            ),
        )
        change = store.insert(
            answers.fact_rows(plan.filter("outcome = 'loaded'")), run_at
        )
    export_snapshot(store)
    return LoadResult(change, report)


def load_history(
    store: Store,
    catalog: DataFrame,
    responses: DataFrame,
    run_at: datetime | None = None,
) -> LoadResult:
    """Run a full load: set up the store and upsert each entity-series pair's latest history, including revisions.

    A pair that fails basic validation is skipped. A pair that cannot be read or stored aborts the load for its
    entity, but the pairs listed before it are still loaded. Reports: ``full_load`` and ``full_load_totals``.
    """
    with cached(incremental.plan_full_load(catalog, responses)) as plan:
        _, report = run_concurrently(
            store.spark,
            lambda: set_up_store(store, catalog, run_at),
            lambda: write_load_report(
                store, "full_load", incremental.mark_unreached_pairs(plan)
            ),
        )
        loaded_df = plan.join(
            report.filter("outcome = 'loaded'"), ENTITY_SERIES_KEY, "left_semi"
        )
        change = store.upsert(answers.fact_rows(loaded_df), run_at)
    return LoadResult(change, report)


def write_load_report(store: Store, name: str, plan: DataFrame) -> DataFrame:
    """Write and return a report with one row per entity-series pair. Also write per-outcome and overall totals."""
    report = store.report(name).replace(plan.drop("records", "fetched_at")).rows
    agg_exprs = [
        F.count("*").alias("pairs"),
        F.expr("coalesce(sum(rows_upserted), 0) AS rows_upserted"),
    ]
    total_df = report.agg(*agg_exprs).withColumn("outcome", F.lit("total"))
    store.report(f"{name}_totals").replace(
        report.groupBy("outcome").agg(*agg_exprs).unionByName(total_df)
    )
    return report


def replay_backlog(
    store: Store, responses: DataFrame, run_at: datetime | None = None
) -> LoadResult:
    """Backfill missed incremental runs, as if each response had been loaded on arrival.

    Responses that could not be loaded are listed in the ``unusable_responses`` report.
    """
    store.facts.create_if_absent()
    with cached(answers.validate_responses(responses)) as validated:
        change, unusable_result = run_concurrently(
            store.spark,
            lambda: store.insert(
                incremental.get_replay_rows(validated, store.facts.read()),
                run_at,
                any_series=True,
            ),
            lambda: _report_unusable_responses(store, validated),
        )
    return LoadResult(change, unusable_result.rows)


def rebuild_from_archive(
    store: Store, responses: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Rebuild the fact table from archived responses, export the snapshot and return the view.

    Each date takes its value from the latest usable response that contains it. Report: ``unusable_responses``.
    """
    with cached(answers.validate_responses(responses)) as validated:
        run_concurrently(
            store.spark,
            lambda: store.rebuild(
                answers.get_latest_fact_rows(validated), run_at, any_series=True
            ),
            lambda: _report_unusable_responses(store, validated),
        )
    export_snapshot(store)
    return store.view()


def clean_responses(store: Store, responses: DataFrame) -> DataFrame:
    """Parse the responses into typed rows without loading them.

    Reports: ``clean_rows``, which is returned, and ``unusable_responses`` (e.g. responses with an invalid date).
    """
    with cached(
        answers.parse_responses(answers.deduplicate_responses(responses))
    ) as parsed:
        clean_result, _ = run_concurrently(
            store.spark,
            lambda: store.report("clean_rows").replace(
                answers.clean_rows(parsed.filter("problem IS NULL"))
            ),
            lambda: _report_unusable_responses(store, parsed),
        )
    return clean_result.rows


def _report_unusable_responses(store: Store, validated: DataFrame) -> WriteResult:
    result = store.report("unusable_responses").replace(
        answers.get_rejected_responses(validated)
    )
    log.info("Unusable responses: %s", result)
    return result
