import random
from datetime import datetime, timedelta

import pytest

from seriesflow.operators import revisions
from seriesflow.operators.as_of import values_as_of
from seriesflow.schemas import DASHBOARD_REQUESTS
from tests.builders import DataFrameFactory, month, collect_sorted


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2025, 8, 1, hour)


@pytest.fixture(params=["whole", "split"])
def releases(request, frames):
    if request.param == "split":
        request.getfixturevalue("tiny_hot_groups")
    df = frames.releases(
        [
            (1, "A", month(0), 1, timestamp_at_hour(1)),
            (1, "A", month(1), 9, timestamp_at_hour(2)),
            (1, "A", month(1), 2, timestamp_at_hour(2)),
            (1, "A", month(1), 2, timestamp_at_hour(3)),
            (1, "A", month(0), 5, timestamp_at_hour(4)),
            (1, "A", month(1), None, timestamp_at_hour(5)),
            (1, "A", month(1), None, timestamp_at_hour(6)),
            (1, "A", month(1), 3, timestamp_at_hour(7)),
        ]
    )
    return df.union(df)


def test_revision_history_creates_contiguous_versions_only_on_value_change(releases):
    versions = revisions.build_revision_history(releases).filter(
        "obs_date = '2020-02-01'"
    )
    assert collect_sorted(
        versions, "version_no", "value", "valid_from", "valid_to"
    ) == [
        (1, 2, timestamp_at_hour(2), timestamp_at_hour(5)),
        (2, None, timestamp_at_hour(5), timestamp_at_hour(7)),
        (3, 3, timestamp_at_hour(7), None),
    ]


def test_as_of_falls_back_to_current_value_of_previous_date_after_withdrawal(
    frames, releases
):
    requests = frames.of(
        DASHBOARD_REQUESTS,
        [(hour, 1, None, None, timestamp_at_hour(hour)) for hour in range(9)],
    )
    rows = collect_sorted(
        values_as_of(requests, releases, ["A"]), "request_id", "value", "release_id"
    )
    _, values, release_ids = zip(*rows)
    assert values == (None, 1, 2, 2, 2, 5, 5, 3, 3)
    assert release_ids == (None, 1, 3, 4, 4, 5, 5, 8, 8)


def test_as_of_preserves_timestamp_order_across_dst_gap(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    frames = DataFrameFactory(session)
    releases = frames.releases([(1, "A", month(0), 1, datetime(2025, 3, 9, 3, 10))])
    requests = frames.of(
        DASHBOARD_REQUESTS, [(1, 1, None, None, datetime(2025, 3, 9, 2, 30))]
    )
    assert collect_sorted(values_as_of(requests, releases, ["A"])) == [
        (1, "A", None, None, None)
    ]


def test_as_of_matches_sequential_replay_with_many_dates_and_withdrawals(frames):
    rng = random.Random(0)
    changes = [(month(offset), offset) for offset in rng.sample(range(100), 100)]
    for offset in range(99, -1, -1):
        changes += [
            (month(max(offset - rng.randrange(3), 0)), rng.choice([7, None])),
            (month(offset), None),
        ]
    timestamps = [
        timestamp_at_hour(0) + timedelta(minutes=step // 2)
        for step in range(len(changes))
    ]
    releases = frames.releases(
        [(1, "A", *change, ts) for change, ts in zip(changes, timestamps)]
    )
    requests = frames.of(
        DASHBOARD_REQUESTS,
        [(step, 1, None, None, ts) for step, ts in enumerate(timestamps[::2])],
    )

    expected = []
    for step in range(len(changes) // 2):
        current = [
            (obs_date, value)
            for obs_date, value in dict(changes[: 2 * step + 2]).items()
            if value is not None
        ]
        expected.append((step, *max(current, default=(None, None))))
    assert (
        collect_sorted(
            values_as_of(requests, releases, ["A"]), "request_id", "obs_date", "value"
        )
        == expected
    )


def test_revision_stats_ignore_withdrawals_and_duplicates(releases):
    assert collect_sorted(revisions.compute_revision_stats(releases)) == [
        ("A", 2, 6, 2, -2, 6, 2039)
    ]
