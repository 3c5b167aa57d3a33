"""Test named queries on small inputs against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from seriesflow.plans.lookup import discover_queries
from seriesflow.schemas import DASHBOARD_REQUESTS
from tests.builders import LOADED_AT, decimal, month, monthly, collect_sorted


@pytest.fixture
def query(spark, tmp_path):
    def run_query(query_name: str, **tables) -> list[tuple]:
        for table_name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
        return collect_sorted(discover_queries()[query_name](spark, str(tmp_path)))

    return run_query


@pytest.fixture
def requests(frames):
    """Return a factory that builds dashboard requests from (entity ID, first year, last year) tuples."""
    return lambda *rows: frames.of(
        DASHBOARD_REQUESTS, [(i, *row, LOADED_AT) for i, row in enumerate(rows, 1)]
    )


def make_economy_rows(points, entity_id: int = 1) -> list[tuple]:
    """Build fact rows with a constant CPI in 2019, then up to twelve months of rate, inflation and unemployment."""
    rates, inflation, unemployment = zip(*points)
    cpi_values = [100] * 12 + [
        None if percent is None else 100 + percent for percent in inflation
    ]
    cpi_rows = monthly("CPIAUCSL", cpi_values, entity_id, start=2019)
    return (
        cpi_rows
        + monthly("FEDFUNDS", rates, entity_id)
        + monthly("UNRATE", unemployment, entity_id)
    )


def test_kpi_history_forward_fills_each_measure_independently(frames, query):
    rows = query(
        "kpi_history",
        observations=frames.facts(
            make_economy_rows([(1, 2, None), (None, None, 4), (3, None, None)])
        ),
    )
    assert rows[11:] == [
        (1, month(-1), None, None, None, None, None, None),
        (1, month(0), 1, month(0), 2, month(0), None, None),
        (1, month(1), 1, month(0), 2, month(0), 4, month(1)),
        (1, month(2), 3, month(2), 2, month(0), 4, month(1)),
    ]


def test_slider_extent_includes_null_values_and_starts_marks_at_1954(frames, query):
    facts = [
        (1, "A", date(1968, 5, 1), 1),
        (1, "B", date(1974, 2, 1), None),
        (2, "A", date(1953, 12, 1), 1),
    ]
    assert query("slider_extent", observations=frames.facts(facts)) == [
        (1, date(1974, 2, 1), 1968, 1974, 1970, [1954, 1964, 1974]),
        (2, date(1953, 12, 1), 1953, 1953, 1970, []),
    ]


def test_similar_months_excludes_trailing_year_and_breaks_ties_by_latest_date(
    frames, query
):
    # March 2021 has 0% inflation and 5% unemployment. April 2020 matches exactly but is too recent to qualify.
    historical_rows = make_economy_rows(
        [(1, 3, 9), (1, -4, 2), (1, 0, 6), (1, 0, 5)] + [(1, 0, None)] * 8
    )
    current_rows = monthly("CPIAUCSL", [100] * 3, start=2021) + [
        (1, "UNRATE", month(14), 5)
    ]
    assert query(
        "similar_months", observations=frames.facts(historical_rows + current_rows)
    ) == [
        (1, 1, month(14), month(2), 6, 0, 1.0),
        (1, 2, month(14), month(1), 2, -4, 5.0),
        (1, 3, month(14), month(0), 9, 3, 5.0),
    ]


def test_tradeoff_density_rounds_bins_down(frames, query):
    facts = make_economy_rows(
        [(1, -0.25, 4), (1, -1, 4.9), (None, 2, 4), (7, 0, 5)]
    ) + make_economy_rows([(2, -0.5, 4.5)], entity_id=2)
    assert query("tradeoff_density", observations=frames.facts(facts)) == [
        (2020, 4, -1, 3, 2, decimal(1.3333)),
        (2020, 5, 0, 1, 1, 7),
    ]


def test_request_recession_bands_clips_start_and_drops_bands_ending_outside_range(
    frames, query, requests
):
    flags = [
        (1, "USREC", month(offset), flag)
        for offset, flag in [(-2, 0), (-1, 1), (0, 0.5), (1, None)]
    ]
    dashboard_requests = requests(
        (1, None, None),
        (1, 2020, 2020),
        (1, 2019, 2019),
        (1, 2020, 2019),
        (2, None, None),
    )
    assert query(
        "request_recession_bands",
        observations=frames.facts(flags),
        dashboard_requests=dashboard_requests,
    ) == [
        (1, 1, month(-1), month(1)),
        (2, 1, month(0), month(1)),
    ]


def test_request_tradeoff_summary_allows_null_rate_in_latest_point(
    frames, query, requests
):
    facts = frames.facts(
        make_economy_rows([(3, 1, 4), (2, 1, 4), (None, 6, 7), (9, None, 8)])
    )
    dashboard_requests = requests((1, None, None), (1, 2019, 2019), (2, None, None))
    assert query(
        "request_tradeoff_summary",
        observations=facts,
        dashboard_requests=dashboard_requests,
    ) == [
        (1, 1, 2, 2, 3, month(2), 7, 6),
        (2, 1, 0, None, None, None, None, None),
        (3, 2, 0, None, None, None, None, None),
    ]


def test_missed_revisions_detects_all_revision_types(frames, query):
    stored_rows = monthly("A", [1, None, 1, 1, 1]) + [(1, "A", month(6), 1)]
    later = datetime(2025, 8, 1)
    earlier = datetime(2025, 6, 1)
    release_rows = [
        (0, 2, later),
        (1, 3, later),
        (2, None, later),
        (3, 1, later),
        (4, 9, earlier),
        (5, None, earlier),
    ]
    releases = frames.releases(
        [
            (1, "A", month(offset), *rest)
            for offset, *rest in [*release_rows, (7, 9, later)]
        ]
    )
    missed_revisions = query(
        "missed_revisions",
        observations=frames.facts(stored_rows),
        observation_releases=releases,
    )
    assert [row[2:] for row in missed_revisions] == [
        (month(0), "revised", 1, 2, later),
        (month(1), "filled", None, 3, later),
        (month(2), "withdrawn", 1, None, later),
        (month(5), "backfill", None, None, earlier),
    ]


def test_series_freshness_is_relative_to_latest_date_in_store(frames, query):
    facts = (
        monthly("A", [None, 1, None, None])
        + monthly("B", [None])
        + [(2, "UNLISTED", date(2020, 7, 20), None)]
    )
    catalog = frames.catalog([(1, "A"), (1, "A"), (1, "B"), (1, "C")])
    assert query(
        "series_freshness", observations=frames.facts(facts), series_catalog=catalog
    ) == [
        (1, "A", month(3), month(1), LOADED_AT, 5, 2),
        (1, "B", month(0), None, LOADED_AT, None, 1),
        (1, "C", None, None, None, None, 0),
    ]


def test_series_profile_averages_over_rows_not_entities(frames, query):
    facts = (
        monthly("A", [1, 1, None]) + monthly("A", [3], entity_id=2) + monthly("a", [50])
    )
    assert query(
        "series_profile",
        observations=frames.facts(facts),
        dim_series=frames.dimension("A", "B"),
    ) == [
        ("A", "Stored name", 2, 4, 1, month(0), month(2), 1, 3, decimal(1.6667)),
        ("B", "Stored name", 0, 0, 0, None, None, None, None, None),
    ]


def test_load_summary_validates_batches_after_cleaning(frames, query):
    staged_rows = (
        monthly("A", [1.0, math.nan])
        + [(1, "A", None, 1e9)] * 2
        + monthly("A", [1.0], entity_id=2) * 2
    )
    tables = {
        "series_catalog": frames.catalog([(1, "LISTED")]),
        "dim_series": frames.dimension("A"),
    }
    assert query(
        "load_summary",
        staged_observations=frames.staged(staged_rows + monthly("NEW", [1.0])),
        **tables,
    ) == [
        ("series", "A", 2, 6, 4, 2),
        ("series", "LISTED", 0, 0, 0, 0),
        ("series", "NEW", 1, 1, 1, 0),
        ("total", "*", 3, 7, 5, 2),
    ]


def test_reconciliation_detects_mismatch_on_rounding_tie(frames, query):
    facts = monthly("CPIAUCSL", [32] * 12 + [40, 33, None]) + monthly(
        "A", [1], entity_id=2
    )
    rows = query("view_snapshot_reconcile", observations=frames.facts(facts))
    assert rows == [(1, 15, 2, 1, month(13)), (2, 1, 0, 0, None)]


def test_stored_history_checks_apply_given_rules_and_skip_advisory_checks(
    frames, query
):
    facts = frames.facts(monthly("A", [1, 11, None, 2]) + monthly("SHORT", [1]))
    rules = frames.rules(("A", 0.0, 10.0, 1), ("SHORT", None, None, 800))
    failed_checks = query(
        "stored_history_checks",
        observations=facts,
        series_catalog=frames.catalog([]),
        quality_rules=rules,
    )
    assert failed_checks == [
        (1, "A", "null_share", 0.25, 0.05),
        (1, "A", "range", 1.0, 0.0),
    ]


def test_published_outputs_reflect_each_load(frames, query):
    facts = frames.facts(
        monthly("UNRATE", [4, 5]) + monthly("USREC", [0.5]) + monthly("UNKNOWN", [1])
    )
    staged = frames.staged(
        monthly("UNRATE", [math.nan, 5.00005, 6.0]) + monthly("USREC", [1.0, 1e8])
    )
    tables = {
        "observations": facts,
        "staged_observations": staged,
        "dim_series": frames.dimension("UNRATE", "USREC"),
    }
    assert query("published_store", **tables) == [
        (1, 1, month(0), 2, None, 4, None, None, 0.5),
        (1, 1, month(1), 1, None, 5, None, None, None),
        (2, 1, month(0), 2, None, None, None, None, 0.5),
        (2, 1, month(1), 1, None, decimal(5.0001), None, None, None),
        (2, 1, month(2), 1, None, 6, None, None, None),
    ]
