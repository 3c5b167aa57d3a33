from datetime import date

import pytest

from seriesflow.models import least_squares
from seriesflow.operators import policy, recessions
from seriesflow.operators.indicators import indicator_view
from seriesflow.schemas import INDICATOR_VIEW
from tests.builders import decimal, month, monthly, collect_sorted


def make_history_view(frames, *histories):
    """Build an indicator view with one entity per history of monthly (rate, inflation, unemployment) tuples."""
    rows = [
        (entity_id, month(offset), *map(decimal, point), 0)
        for entity_id, history in enumerate(histories, 1)
        for offset, point in enumerate(history)
    ]
    return frames.of(INDICATOR_VIEW, rows)


def test_scorecard_target_thresholds_are_inclusive(frames):
    view = make_history_view(
        frames, [(0, 2, 4), (0, 2, 4.0001), (0, 2.01, 4), (0, 9, 8), (0, None, 99)]
    )
    assert collect_sorted(policy.build_target_scorecard(view)) == [
        (1, 2020, 4, 1, 1, 1, 1, 9, 8)
    ]


def test_null_measures_do_not_end_or_extend_stagflation_spells(frames):
    view = make_history_view(
        frames,
        [
            (0, 3, 5),
            (0, None, 1),
            (0, 4, 6),
            (0, 2, 9),
            (0, 7, 5),
            (0, 3, 5),
            (0, 1, None),
        ],
    )
    assert collect_sorted(policy.find_stagflation_spells(view, min_rows=2)) == [
        (1, month(0), month(2), 2, 4, 6, False),
        (1, month(4), month(5), 2, 7, 5, True),
    ]


def test_unchanged_and_null_rates_do_not_end_rate_cycle(frames):
    facts = frames.facts(
        monthly("FEDFUNDS", [1, 2, 2, None, 4, 3]) + monthly("UNRATE", [*[5] * 16, 7])
    )
    assert collect_sorted(policy.find_rate_cycles(facts)) == [
        (1, month(1), month(4), "raise", 2, 3, 2),
        (1, month(5), month(5), "cut", 1, -1, None),
    ]


def test_lead_correlation_is_one_for_lagged_copy_and_null_for_constant_rate(frames):
    rates = [offset**2 % 17 for offset in range(40)]
    lagged_rows = monthly("FEDFUNDS", rates) + monthly("UNRATE", [*[None] * 6, *rates])
    constant_rate_rows = monthly("FEDFUNDS", [3.3] * 40, entity_id=2) + monthly(
        "UNRATE", rates, entity_id=2
    )
    correlations = policy.compute_rate_lead_correlation(
        frames.facts(lagged_rows + constant_rate_rows), leads=(6,)
    )
    assert collect_sorted(correlations) == [
        (1, 6, 28, pytest.approx(1)),
        (2, 6, 22, None),
    ]


def test_inflation_ranking_breaks_ties_by_lowest_entity_id(frames):
    view = make_history_view(
        frames, [(0, 3, 0)], [(0, 5, 0)], [(0, 3, 0)], [(0, None, 0)]
    )
    assert collect_sorted(policy.rank_by_inflation(view, count=2)) == [
        (month(0), 1, 2, 5, 3),
        (month(0), 2, 1, 3, 3),
    ]


def test_recession_impact_includes_end_date(frames):
    facts = frames.facts(
        monthly("USREC", [0, 1, 1, 1, 0, 0])
        + monthly("UNRATE", [1, None, 5, 8, 8, 9])
        + monthly("FEDFUNDS", [9, 4, 6, 3, 1, 0])
    )
    assert collect_sorted(
        recessions.compute_recession_impact(indicator_view(facts))
    ) == [(1, month(1), month(4), 8, month(3), 3, 3)]


def test_recession_entry_requires_observation_in_previous_month(frames):
    corrected_rows = [*monthly("USREC", [0, 0], 3), (3, "USREC", date(2020, 2, 20), 1)]
    facts = frames.facts(
        monthly("USREC", [0, 0]) + monthly("USREC", [None, 1], 2) + corrected_rows
    )
    assert collect_sorted(recessions.compute_recession_breadth(facts)) == [
        (month(0), 2, 0, 0, 0),
        (month(1), 3, 2, 2 / 3, 1),
    ]


def test_policy_rule_fit_recovers_coefficients_and_is_null_for_collinear_or_insufficient_data(
    frames,
):
    gaps = [(offset % 5, offset % 7) for offset in range(24)]
    exact = [
        (
            3 + 1.5 * inflation_gap - 0.5 * unemployment_gap,
            2 + inflation_gap,
            4 + unemployment_gap,
        )
        for inflation_gap, unemployment_gap in gaps
    ]
    collinear = [
        (unemployment_gap, inflation_gap, 2 * inflation_gap)
        for inflation_gap, unemployment_gap in gaps
    ]
    fitted, *undetermined = collect_sorted(
        least_squares.fit_policy_rules(
            make_history_view(frames, exact, collinear, exact[:23])
        )
    )
    assert fitted == pytest.approx((1, 24, 3, 1.5, -0.5, exact[-1][0]))
    assert undetermined == [
        (2, 24, None, None, None, None),
        (3, 23, None, None, None, None),
    ]


def test_tradeoff_fit_requires_three_points_and_nonzero_unemployment_variance(frames):
    horizontal = [(0, 2, x) for x in (3, 4, 5)]
    vertical = [(0, y, 4.1) for y in (1, 2, 3)]
    assert collect_sorted(
        least_squares.fit_tradeoff_lines(
            make_history_view(frames, horizontal, vertical, horizontal[:2])
        )
    ) == [
        (1, 2020, 3, 2, 0, None),
        (2, 2020, 3, None, None, None),
        (3, 2020, 2, None, None, None),
    ]
