"""Validate and clean raw responses from the statistics service.

A response is accepted or rejected as a whole, so its elements stay in an array column until validation is
complete. This avoids a shuffle, and an invalid response produces a row with a reason instead of an exception.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.numbers import finite_or_null
from seriesflow.functions.parsing import parse_date, parse_numeral, parse_stored_decimal
from seriesflow.functions.payloads import (
    payload_error_reason,
    parse_payload_observations,
    extract_payload_fields,
)
from seriesflow.operators.narrowing import MAX_BROADCAST_KEYS
from seriesflow.operators.selection import get_latest_per_key, with_costly_column
from seriesflow.runtime import materialize
from seriesflow.schemas import FACT_KEY, ENTITY_SERIES_KEY, PROVENANCE

ARRIVAL_ORDER = ["fetched_at", "response_id"]
HTTP_OK = "http_status <=> 200"


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``. Rows with the same id are assumed to be identical.

    Duplicate ids are found from the id column alone, so only their bodies are shuffled. If there are too
    many ids to broadcast, all responses are shuffled.
    """
    duplicate_ids = materialize(
        responses.groupBy("response_id").count().filter("count > 1").drop("count"),
        "repeated",
    )
    if duplicate_ids.count() > MAX_BROADCAST_KEYS:
        return responses.dropDuplicates(["response_id"])
    unique_rows, duplicate_rows = (
        responses.join(F.broadcast(duplicate_ids), "response_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(duplicate_rows.dropDuplicates(["response_id"]))


def get_latest_responses(
    responses: DataFrame, keys: list[str] = ENTITY_SERIES_KEY
) -> DataFrame:
    """Return the most recently fetched response per key, by default per entity-series pair."""
    return get_latest_per_key(responses, keys, ARRIVAL_ORDER)


def with_elements(
    responses: DataFrame, verbatim: Sequence[str] = ("date", "value")
) -> DataFrame:
    """Add an ``elements`` array of raw dates and values, which is null for failed requests and invalid bodies."""
    elements = F.when(
        F.expr(HTTP_OK), parse_payload_observations(F.col("body"), verbatim)
    )
    return with_costly_column(responses, "elements", elements)


def check_structure(responses: DataFrame) -> DataFrame:
    """Validate each response's structure, adding a ``verdict`` and, if it has an array, its ``record_count``.

    The verdict is ``http_error``, ``not_object``, ``missing_key``, ``not_array``, ``empty`` or ``ok``.
    """
    verdict = (
        F.when(~F.expr(HTTP_OK), "http_error")
        .when(F.isnull("elements"), payload_error_reason(F.col("body")))
        .otherwise(F.expr("if(size(elements) = 0, 'empty', 'ok')"))
    )
    result_columns = {
        "verdict": verdict,
        "record_count": F.array_size("elements").cast("long"),
    }
    return (
        with_elements(responses, verbatim=())
        .withColumns(result_columns)
        .drop("elements")
    )


def daily_health(checked_responses: DataFrame) -> DataFrame:
    """Return response counts by outcome and the total record count for each ``fetch_date``."""
    conditions = {
        "responses": "true",
        "timeouts": "http_status IS NULL",
        "throttled": "http_status = 429",
        "http_errors": "http_status NOT IN (200, 429)",
        "bad_payloads": "http_status = 200 AND record_count IS NULL",
        "empty_payloads": "record_count = 0",
        "good_payloads": "record_count > 0",
    }
    return checked_responses.groupBy("fetch_date").agg(
        *[
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ],
        F.expr("coalesce(sum(record_count), 0) AS record_count"),
    )


def summarize_field_drift(responses: DataFrame) -> DataFrame:
    """Summarize schema drift across distinct, successful responses.

    Returns counts and first and last seen timestamps for each field and JSON type.
    """
    field_key = ["level", "field_name", "json_type"]
    return (
        responses.filter(HTTP_OK)
        .select(
            "response_id", "fetched_at", F.inline(extract_payload_fields(F.col("body")))
        )
        .groupBy(*field_key, "response_id", "fetched_at")
        .count()
        .groupBy(*field_key)
        .agg(
            F.sum("count").alias("occurrences"),
            F.count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Explode well-formed responses into one row per element, with its position and unparsed date and value."""
    return (
        with_elements(responses)
        .select(
            "response_id",
            *ENTITY_SERIES_KEY,
            F.posexplode("elements").alias("pos", "element"),
        )
        .selectExpr(
            "response_id",
            "pos",
            *ENTITY_SERIES_KEY,
            "element.date AS date_text",
            "element.value AS value_text",
        )
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response body into typed ``records``, setting ``problem`` if it cannot be parsed.

    ``problem`` is ``http_error``, ``bad_payload`` or ``bad_date``. Elements without a date are dropped but
    still counted in ``received``. Each record has ``pos``, ``obs_date``, ``number`` as a double and
    ``value`` in the storage type.
    """

    def parse_element(element: Column, pos: Column) -> Column:
        date_text = element["date"]
        value_text = element["value"]
        fields = F.struct(
            pos.alias("pos"),
            parse_date(date_text).alias("obs_date"),
            parse_numeral(value_text).alias("number"),
            value_text.alias("value"),
        )
        return F.when(date_text != "", fields)

    def with_decimal_value(record: Column) -> Column:
        return record.withField(
            "value", parse_stored_decimal(record["value"], record["number"])
        )

    records = F.transform(
        F.array_compact(F.transform("elements", parse_element)), with_decimal_value
    )
    return with_costly_column(
        with_elements(responses, verbatim=["value"]), "records", records
    ).selectExpr(
        "response_id",
        *ENTITY_SERIES_KEY,
        "fetched_at",
        f"""CASE WHEN NOT {HTTP_OK} THEN 'http_error'
                 WHEN elements IS NULL THEN 'bad_payload'
                 WHEN exists(records, record -> record.obs_date IS NULL) THEN 'bad_date'
            END AS problem""",
        "bigint(coalesce(array_size(elements), 0)) AS received",
        "records",
    )


def has_duplicate_dates() -> Column:
    """Return whether ``records`` contains duplicate dates."""
    return F.expr("size(array_distinct(records.obs_date)) < size(records)")


def has_overflow() -> Column:
    """Return whether any number in ``records`` overflows the storage type."""
    return F.expr(
        "exists(records, record -> record.number IS NOT NULL AND record.value IS NULL)"
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Run ``parse_responses`` and also flag ``duplicate_date`` and ``overflow``, which the store rejects."""
    rejection_reason = F.when(has_duplicate_dates(), "duplicate_date").when(
        has_overflow(), "overflow"
    )
    return parse_responses(responses).withColumn(
        "problem", F.coalesce("problem", rejection_reason)
    )


def get_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return the distinct rejected responses, with the reason and the number of elements discarded."""
    columns = [
        "response_id",
        *ENTITY_SERIES_KEY,
        "fetched_at",
        "problem AS reason",
        "received AS rows_received",
    ]
    return parsed.filter("problem IS NOT NULL").selectExpr(*columns).distinct()


def clean_rows(parsed: DataFrame) -> DataFrame:
    """Explode ``records`` into a long-format table of dates and unrounded doubles."""
    return parsed.select("response_id", *ENTITY_SERIES_KEY, F.inline("records")).select(
        "response_id", "pos", *FACT_KEY, finite_or_null(F.col("number")).alias("value")
    )


def fact_rows(parsed: DataFrame) -> DataFrame:
    """Explode ``records`` into fact rows, with provenance columns identifying the source response."""
    return parsed.select(
        *ENTITY_SERIES_KEY, *ARRIVAL_ORDER, F.inline("records")
    ).selectExpr(
        *FACT_KEY, "value", "fetched_at AS source_at", "response_id AS source_id"
    )


def get_latest_fact_rows(validated: DataFrame) -> DataFrame:
    """For each entity, series and date, return the value from the latest valid response that contains it."""
    return get_latest_per_key(
        fact_rows(validated.filter("problem IS NULL")), FACT_KEY, PROVENANCE.names
    )
