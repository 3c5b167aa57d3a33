import io
import json
from datetime import date
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

from seriesflow.jobs.extract import extract, read_landed_responses
from seriesflow.sources import service
from seriesflow.sources.service import LiveService
from tests.builders import monthly, collect_sorted

# The API key and the URL below are dummy values. These tests make no network requests.
API_KEY = "made up&key"


def make_stub_service() -> LiveService:
    def stub_get(url: str, timeout: float) -> tuple[int, str]:
        parsed_url = urlsplit(url)
        query = dict(parse_qsl(parsed_url.query))
        if query["series_id"] == "SLOW":
            raise TimeoutError(f"gave up on {url}")
        if query.pop("api_key") != "made up&key" or query["series_id"] == "DOWN":
            return 503, "Back shortly"
        return 200, json.dumps({**query, "path": parsed_url.path, "timeout": timeout})

    return LiveService(
        "https://figures.example/{entity_id}/series",
        API_KEY,
        connections=2,
        get=stub_get,
    )


def test_extract_requests_each_entity_series_pair_once_from_its_resume_date(
    spark, frames, tmp_path
):
    catalog = frames.catalog(
        [(1, "A &b"), (1, "A &b"), (2, "A &b"), (1, "SLOW"), (1, "DOWN")]
    )
    responses = extract(
        catalog, frames.facts(monthly("A &b", [1])), make_stub_service(), str(tmp_path)
    )

    assert collect_sorted(
        responses, "entity_id", "series_id", "http_status", "outcome"
    ) == [
        (1, "A &b", 200, "ok"),
        (1, "DOWN", 503, "http_error"),
        (1, "SLOW", None, "timeout"),
        (2, "A &b", 200, "ok"),
    ]
    sent_requests = [
        json.loads(text)
        for _, text in collect_sorted(
            responses.filter("outcome = 'ok'"), "entity_id", "body"
        )
    ]
    common_params = {"series_id": "A &b", "file_type": "json", "timeout": 30}
    assert sent_requests == [
        {**common_params, "observation_start": "2020-01-02", "path": "/1/series"},
        {**common_params, "observation_start": "1950-01-01", "path": "/2/series"},
    ]


def test_api_key_does_not_leak_into_output_query_plan_or_repr(frames, tmp_path, capsys):
    stub_service = make_stub_service()
    responses = extract(
        frames.catalog([(1, "SLOW"), (1, "DOWN")]),
        frames.facts([]),
        stub_service,
        str(tmp_path),
    )
    stub_service.answer(responses).explain(extended=True)
    assert all(
        "api_key=***&" in text for (text,) in collect_sorted(responses, "error_text")
    )
    assert (
        "made"
        not in f"{collect_sorted(responses)} {stub_service!r} {capsys.readouterr().out}"
    )


def test_subsequent_extracts_append_to_landing_directory_with_higher_ids(
    spark, frames, tmp_path
):
    catalog = frames.catalog([(1, "A"), (2, "A")])
    facts = frames.facts(monthly("A", [1]))
    first = extract(catalog, facts, make_stub_service(), str(tmp_path))
    second = extract(
        catalog, facts, make_stub_service(), str(tmp_path), full_history=True
    )
    assert max(collect_sorted(first, "response_id")) < min(
        collect_sorted(second, "response_id")
    )
    assert set(collect_sorted(second, "observation_start")) == {(date(1950, 1, 1),)}
    assert (
        read_landed_responses(spark, str(tmp_path))
        .select("response_id")
        .distinct()
        .count()
        == 4
    )


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO(b"Slow down"))

    monkeypatch.setattr(service, "urlopen", raise_http_error)
    assert service.http_get("https://figures.example/series", 30) == (429, "Slow down")
