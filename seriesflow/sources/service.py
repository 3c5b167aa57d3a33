"""Clients for the statistics service: one calls the live HTTP API, the other replays recorded responses.

Both accept requests with ``entity_id``, ``series_id`` and ``observation_start`` and return one row per request in
the ``api_responses`` schema. Failures are also returned as rows, so one failed request never aborts the others.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from seriesflow.functions.parsing import redact_api_key
from seriesflow.operators.merge import assign_surrogate_keys
from seriesflow.operators.responses import get_latest_responses
from seriesflow.runtime import register_module_by_value
from seriesflow.schemas import API_RESPONSES, ENTITY_SERIES_KEY

register_module_by_value(__name__)

REQUEST_KEY = [*ENTITY_SERIES_KEY, "observation_start"]
TIMEOUT_SECONDS = 30

# (url, timeout) -> (status code, response body)
HttpGet = Callable[[str, float], tuple[int, str]]


class Service(Protocol):
    def answer(self, requests_df: DataFrame) -> DataFrame: ...


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status and body, even for HTTP errors. Raises if no response is received."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class LiveService:
    """HTTP client that sends one GET per request from the executors, without retries or pagination.

    ``url`` may contain an ``{entity_id}`` placeholder for services with one endpoint per economy. ``connections``
    limits concurrent requests. A retried task resends its requests, which is safe because they are read-only.
    """

    url: str
    api_key: str = field(repr=False)
    connections: int = 8
    get: HttpGet = http_get

    def answer(self, requests_df: DataFrame) -> DataFrame:
        # Offset IDs by the current timestamp so that later runs get higher IDs.
        df = assign_surrogate_keys(
            requests_df.select(*REQUEST_KEY),
            "response_id",
            time.time_ns(),
            REQUEST_KEY[2:],
        )
        fetch = partial(
            _fetch_all, address=self.url, api_key=self.api_key, get=self.get
        )
        return _redact_error_text(
            df.repartition(self.connections, "response_id").mapInArrow(
                fetch, API_RESPONSES
            )
        )


def _fetch_all(
    batches: Iterator[pa.RecordBatch], address: str, api_key: str, get: HttpGet
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(API_RESPONSES)
    for batch in batches:
        for request in batch.to_pylist():
            response = _fetch(_build_request_url(request, address, api_key), get)
            fetched_at = datetime.now(UTC).replace(tzinfo=None)
            yield pa.RecordBatch.from_pylist(
                [{**request, **response, "fetched_at": fetched_at}], schema
            )


def _build_request_url(request: dict, address: str, api_key: str) -> str:
    query_params = {
        "series_id": request["series_id"],
        "api_key": api_key,
        "file_type": "json",
        "observation_start": request["observation_start"].isoformat(),
    }
    address = address.replace("{entity_id}", str(request["entity_id"]))
    return f"{address}{'&' if '?' in address else '?'}{urlencode(query_params)}"


def _fetch(url: str, get: HttpGet) -> dict:
    try:
        status, body = get(url, TIMEOUT_SECONDS)
    except (OSError, HTTPException, ValueError) as error:
        return {"error_text": f"{type(error).__name__}: {error} for {url}"}
    error_text = None if status == 200 else f"status {status} for {url}"
    return {"http_status": status, "body": body, "error_text": error_text}


@dataclass(frozen=True)
class RecordedService:
    """Client that replays the latest recorded response for each request key, or nulls if there is no exact match."""

    responses: DataFrame

    def answer(self, requests_df: DataFrame) -> DataFrame:
        latest_df = get_latest_responses(self.responses, REQUEST_KEY)
        responses_df = requests_df.select(*REQUEST_KEY).join(
            latest_df, REQUEST_KEY, "left"
        )
        return _redact_error_text(responses_df.select(*API_RESPONSES.names))


def _redact_error_text(responses_df: DataFrame) -> DataFrame:
    return responses_df.withColumn("error_text", redact_api_key(F.col("error_text")))
