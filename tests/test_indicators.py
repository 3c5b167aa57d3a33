import re
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException

from seriesflow.operators import indicators, monitoring, reshape
from seriesflow.schemas import FACT_KEY, WIDE_KEY
from seriesflow.sources.inputs import Inputs
from tests.builders import decimal, month, monthly, collect_sorted


def make_yoy_cpi_rows(base, value, entity_id: int = 1) -> list[tuple]:
    return monthly("CPIAUCSL", [base, *[None] * 11, value], entity_id)


def test_yoy_inflation_matches_published_cpi(frames):
    # Published CPI levels one year apart and their inflation rate. The last case is an exact rounding tie.
    published = [
        (23.51, 25.38, 7.95),
        (26.85, 26.85, 0.0),
        (219.016, 214.726, -1.96),
        (147.2, 151.8, 3.13),
    ]
    facts = frames.facts(
        [
            row
            for i, (base, value, _) in enumerate(published)
            for row in make_yoy_cpi_rows(base, value, i)
        ]
    )
    for df in (
        indicators.indicator_view(facts),
        indicators.build_analytics_snapshot(facts),
    ):
        actual = collect_sorted(
            df.filter("cpi_yoy IS NOT NULL"), "entity_id", "cpi_yoy"
        )
        assert [float(inflation) for _, inflation in actual] == [
            inflation for *_, inflation in published
        ]


def test_inflation_lag_is_row_based_across_all_series(frames):
    cpi_rows = monthly("CPIAUCSL", range(100, 115))
    missing_month_df = frames.facts(cpi_rows[:5] + cpi_rows[6:])
    extra_date_df = frames.facts([*cpi_rows, (1, "OTHER", date(2020, 6, 15), None)])
    last_month_filter = "obs_date = '2021-03-01'"
    assert collect_sorted(monitoring.audit_inflation_lag(frames.facts(cpi_rows))) == []
    mismatches_df = monitoring.audit_inflation_lag(missing_month_df).filter(
        last_month_filter
    )
    assert collect_sorted(mismatches_df) == [
        (1, month(14), month(1), decimal(12.87), decimal(11.76))
    ]
    assert collect_sorted(
        indicators.indicator_view(extra_date_df).filter(last_month_filter), "cpi_yoy"
    ) == [(decimal(10.68),)]


def test_preview_numbers_latest_rows_chronologically(frames):
    snapshot = indicators.build_analytics_snapshot(
        frames.facts(monthly("UNRATE", range(7)) + monthly("A", [1], 2))
    )
    assert collect_sorted(
        indicators.build_snapshot_preview(snapshot, 2),
        "entity_id",
        "preview_pos",
        "unemployment",
    ) == [
        (1, 1, 5.0),
        (1, 2, 6.0),
        (2, 1, None),
    ]


def test_dynamic_pivot_columns_are_sorted_renamed_and_unique(frames):
    ids = ["b", "UNRATE", "B", "x.y`z", "entity_id", "unemployment"]
    wide_df = reshape.pivot_to_columns(
        frames.facts([(1, series_id, month(0), i) for i, series_id in enumerate(ids)])
    )
    assert wide_df.columns == [
        *WIDE_KEY,
        "B",
        "unemployment",
        "b_",
        "entity_id_",
        "unemployment_",
        "x.y`z",
    ]
    assert collect_sorted(wide_df) == [(1, month(0), 2, 1, 0, 4, 5, 3)]


def test_dynamic_pivot_round_trips_through_unpivot(spark, sample_dir):
    facts = Inputs(spark, sample_dir)["observations"]
    long_df = reshape.pivot_to_columns(facts, names={}).unpivot(
        WIDE_KEY, None, "series_id", "value"
    )
    assert collect_sorted(long_df.dropna(), *FACT_KEY, "value") == collect_sorted(
        facts.dropna(), *FACT_KEY, "value"
    )


def test_dynamic_pivot_rejects_duplicate_keys(frames):
    with pytest.raises(PySparkException, match="Duplicate key for entity 1"):
        reshape.pivot_to_columns(
            frames.facts(monthly("A", [1]) + monthly("A", [None]))
        ).collect()


def test_wide_pivot_preserves_values_without_one_lookup_per_column(frames, capsys):
    ids = [f"S{number:03}" for number in range(300)] + [
        "s",
        "x.y`z",
        "\u017f",
        "\U0001f4c8",
    ]
    values = ["-99999999.9999", "0.0001", "100", "0", None]
    rows = [
        (1, series_id, month(offset), offset)
        for series_id in ids[100:110]
        for offset in range(3)
    ]
    rows += [
        (2**40, series_id, month(i % 7 - 900), values[i % 5])
        for i, series_id in enumerate(ids)
    ]
    facts = frames.facts(
        [*rows, (3, ids[-1], month(0), None), (None, ids[-1], None, 1)]
    )
    expected = {}
    for entity_id, series_id, obs_date, value in facts.select(
        *FACT_KEY, "value"
    ).collect():
        expected.setdefault((entity_id, obs_date), dict.fromkeys(ids))[
            series_id
        ] = value

    wide_df = reshape.pivot_to_columns(facts)
    wide_df.explain("formatted")
    assert wide_df.dtypes == [
        *facts.select(*WIDE_KEY).dtypes,
        *[(series_id, "decimal(12,4)") for series_id in ids],
    ]
    assert Counter(map(tuple, wide_df.collect())) == Counter(
        (*key, *cells.values()) for key, cells in expected.items()
    )
    assert (
        0 < len(set(re.findall(r"cells#\d+\[(\d+)\]", capsys.readouterr().out))) < 100
    )


def test_wide_pivot_partition_count_scales_with_cell_count(spark, frames, monkeypatch):
    monkeypatch.setattr(reshape, "CELLS_PER_TASK", 1_000)
    num_series = max(100, spark.sparkContext.defaultParallelism)
    wide_df = reshape.pivot_to_columns(
        frames.facts(
            [(i, f"S{i % num_series}", month(0), i) for i in range(3 * num_series)]
        )
    )
    assert wide_df.rdd.getNumPartitions() >= 0.8 * 3 * num_series * num_series / 1_000


@pytest.mark.parametrize("series_id", ["S00", "T"])
def test_wide_pivot_rejects_duplicate_keys_in_dense_and_sparse_series(
    frames, series_id
):
    rows = [row for number in range(70) for row in monthly(f"S{number:02}", [1, 2, 3])]
    with pytest.raises(PySparkException, match="Duplicate key for entity 2"):
        reshape.pivot_to_columns(
            frames.facts(rows + 2 * [(2, series_id, month(0), None)])
        ).collect()
