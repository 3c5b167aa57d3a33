import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from seriesflow.operators import monitoring, timeseries
from seriesflow.runtime import ROWS_PER_TASK_SETTING
from tests.builders import DataFrameFactory, decimal, month, monthly, collect_sorted


def test_calendar_yoy_maps_leap_day_to_feb_28_and_otherwise_requires_exact_date(frames):
    dates = [
        date(2019, 2, 28),
        date(2020, 2, 28),
        date(2020, 2, 29),
        date(2020, 3, 1),
        date(2021, 2, 28),
    ]
    facts = frames.facts(
        [
            (1, "A", obs_date, value)
            for obs_date, value in zip(dates, [32, 33, 31, 5, 66])
        ]
    )
    changes = [
        yoy
        for _, yoy in collect_sorted(
            timeseries.compute_calendar_yoy(facts), "obs_date", "yoy"
        )
    ]
    assert changes == list(map(decimal, [None, 3.13, -3.13, None, 100]))


def test_rolling_window_spans_365_days(frames):
    start = date(2021, 1, 1)
    values = {0: 0.0001, 364: 0, 365: None}
    facts = frames.facts(
        [(1, "A", start + timedelta(days), value) for days, value in values.items()]
    )
    assert [
        row[3:] for row in collect_sorted(timeseries.compute_rolling_stats(facts))
    ] == [
        (1, decimal(0.0001), decimal(0.0001), decimal(0.0001)),
        (2, decimal(0.0001), 0, decimal(0.0001)),
        (1, 0, 0, 0),
    ]


def test_monthly_resampling_uses_last_non_null_value_as_close(frames):
    facts = frames.facts(
        [
            (1, "A", date(2020, 1, day), value)
            for day, value in [(1, -1), (9, -2.0001), (31, None)]
        ]
    )
    assert collect_sorted(timeseries.resample_monthly(facts)) == [
        (1, "A", month(0), 3, 2, decimal(-1.5001), decimal(-2.0001))
    ]


@pytest.mark.parametrize("weight", [0.001, 0.3, 0.999])
def test_smoothing_matches_recursive_formula_on_long_series(frames, weight):
    rng = random.Random(2)
    values = [None, None, 7] + [
        rng.choice([None, 0, 99_999_999, rng.randrange(-500, 500)]) for _ in range(5000)
    ]
    facts = frames.facts(
        [
            (1, "A", date(1990, 1, 1) + timedelta(i), value)
            for i, value in enumerate(values)
        ]
    )

    expected, level = [], None
    for value in values:
        if value is not None:
            level = value if level is None else weight * value + (1 - weight) * level
        expected.append(level)
    smoothed = [
        level
        for _, level in collect_sorted(
            timeseries.smooth_exponentially(facts, weight), "obs_date", "smoothed"
        )
    ]
    assert smoothed[:2] == [None, None]
    assert smoothed[2:] == pytest.approx(expected[2:], rel=1e-11, abs=1e-9)


def test_smoothing_rejects_invalid_weight(frames):
    with pytest.raises(ValueError):
        timeseries.smooth_exponentially(frames.facts([]), 1.0)


def test_calendar_gaps_are_bounded_by_months_with_non_null_values(frames):
    rows = monthly("A", [None, 1, None, None, 2, None])
    facts = frames.facts([*rows[:3], *rows[4:], (1, "A", date(2020, 2, 20), None)])
    assert collect_sorted(
        monitoring.find_calendar_gaps(facts, frames.dimension("A"))
    ) == [(1, "A", month(2), month(3), 2, 1)]


def test_spike_detection_reports_both_steps_of_outlier_and_ignores_flag_change(frames):
    facts = frames.facts(
        monthly("A", [1, 2, 3, 400, 5, None, 6]) + monthly("USREC", [0, 0, 0, 1, 1, 1])
    )
    assert collect_sorted(
        monitoring.find_spike_outliers(facts), "obs_date", "step", "typical_step"
    ) == [
        (month(3), 397, 1),
        (month(4), -395, 1),
    ]


def count_rows_per_task(spark, operator, series_count: int) -> list[int]:
    """Return output row counts per task for one entity's five-month series, with a target of 100 rows per task."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "100")
    facts = DataFrameFactory(session).facts(
        [row for i in range(series_count) for row in monthly(f"S{i}", range(5))]
    )
    rows = operator(facts).withColumn("task", F.spark_partition_id()).collect()
    return list(Counter(row.task for row in rows).values())


@pytest.mark.parametrize("series_count", [100, 400])
def test_smoothing_partition_size_stays_bounded_as_input_grows(spark, series_count):
    counts = count_rows_per_task(spark, timeseries.smooth_exponentially, series_count)
    assert sum(counts) == 5 * series_count and max(counts) <= 200


@pytest.mark.parametrize("series_count", [100, 400])
def test_resampling_partition_size_stays_bounded_as_input_grows(spark, series_count):
    counts = count_rows_per_task(spark, timeseries.resample_monthly, series_count)
    assert sum(counts) == 5 * series_count and max(counts) <= 200
