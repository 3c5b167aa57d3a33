"""Compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from seriesflow.operators.monitoring import VALUE_QUANTILES
from seriesflow.operators.policy import BAND_QUANTILES
from seriesflow.plans import economy, monitoring
from seriesflow.plans.context import read_facts, load_indicator_view
from tests.builders import collect_sorted


def assert_quantiles_close(
    estimates_df, key_value_df, quantiles, rank_error: float
) -> None:
    values_by_key = defaultdict(list)
    for key, value in collect_sorted(key_value_df.dropna()):
        values_by_key[key].append(value)
    rows = estimates_df.collect()
    assert sorted(row[0] for row in rows) == sorted(values_by_key)
    for key, count, *estimates in rows:
        values = values_by_key[key]
        assert count == len(values) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, quantiles.values(), strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = rank_error * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_value_quantiles(spark, larger_sample_dir):
    values = read_facts(spark, larger_sample_dir).select("series_id", "value")
    assert_quantiles_close(
        monitoring.approx_value_quantiles(spark, larger_sample_dir),
        values,
        VALUE_QUANTILES,
        0.001,
    )


def test_inflation_bands(spark, larger_sample_dir):
    values = load_indicator_view(spark, larger_sample_dir).select("obs_date", "cpi_yoy")
    assert_quantiles_close(
        economy.approx_inflation_bands(spark, larger_sample_dir),
        values,
        BAND_QUANTILES,
        0.005,
    )


def test_yearly_coverage(spark, larger_sample_dir):
    pairs_by_year = defaultdict(list)
    for obs_date, *pair in collect_sorted(
        read_facts(spark, larger_sample_dir).dropna(),
        "obs_date",
        "entity_id",
        "series_id",
    ):
        pairs_by_year[obs_date.year].append(tuple(pair))
    rows = monitoring.approx_yearly_coverage(spark, larger_sample_dir).collect()
    assert sorted(row.obs_year for row in rows) == sorted(pairs_by_year)
    for year, value_count, *estimates in rows:
        pairs = pairs_by_year[year]
        assert value_count == len(pairs)
        for estimate, keys in zip(estimates, [*zip(*pairs), pairs], strict=True):
            assert abs(estimate - len(set(keys))) <= max(2, 0.05 * len(set(keys)))
