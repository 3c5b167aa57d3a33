"""Streaming jobs over landed API responses: ingestion and service health monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesflow.operators import responses as answers
from seriesflow.operators.catalog import mark_known_series
from seriesflow.operators.quality import run_response_checks
from seriesflow.runtime import cached, run_concurrently
from seriesflow.sources.store import Store
from seriesflow.streaming.control import start


def ingest(
    store: Store,
    responses_df: DataFrame,
    rules_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate, clean and upsert responses as they land. The latest fetch wins, regardless of arrival order.

    Responses that load no rows go to ``store.rejected_responses``. Failed quality checks do not block the load and
    are recorded in ``store.response_warnings``.
    """
    run_concurrently(
        store.spark,
        store.create_if_absent,
        store.rejected_responses.create_if_absent,
        store.response_warnings.create_if_absent,
    )
    return start(
        responses_df,
        lambda batch_df: _ingest_batch(store, batch_df, rules_df),
        store,
        "ingest",
        interval,
    )


def _ingest_batch(store: Store, responses_df: DataFrame, rules_df: DataFrame) -> None:
    checked_df = (
        answers.validate_responses(responses_df)
        .transform(mark_known_series, store.dimension.read())
        .withColumn(
            "problem", F.expr("coalesce(problem, if(is_known, NULL, 'unknown_series'))")
        )
    )
    with cached(checked_df):
        valid_df = checked_df.filter("problem IS NULL")
        run_concurrently(
            store.spark,
            lambda: store.upsert(
                answers.get_latest_fact_rows(checked_df), newest_wins=True
            ),
            lambda: store.rejected_responses.add_absent(
                answers.get_rejected_responses(checked_df)
            ),
            lambda: store.response_warnings.add_absent(
                run_response_checks(valid_df, rules_df).filter("NOT passed")
            ),
        )


def start_health_stream(
    store: Store, responses_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track daily counts of timed-out, rate-limited, malformed, empty and valid responses in ``store.daily_health``.

    Per-response metrics are stored in ``store.response_log``. The dates in each micro-batch are
    re-aggregated from that log, so a duplicate response is counted only once.
    """

    def process_batch(batch_df: DataFrame) -> None:
        dated_df = batch_df.withColumn("fetch_date", F.to_date("fetched_at"))
        # Dates have low cardinality, so collecting the distinct values to the driver is safe.
        date_filter = F.col("fetch_date").isin(
            [day for (day,) in dated_df.select("fetch_date").distinct().collect()]
        )
        store.response_log.add_absent(
            answers.check_structure(dated_df), within=date_filter
        )
        store.daily_health.upsert(
            answers.daily_health(store.response_log.read().filter(date_filter))
        )

    run_concurrently(
        store.spark,
        store.response_log.create_if_absent,
        store.daily_health.create_if_absent,
    )
    return start(responses_df, process_batch, store, "health", interval)
