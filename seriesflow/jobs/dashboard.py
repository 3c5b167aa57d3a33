"""Refresh the dashboard datasets from the indicator view, with CSV snapshots as a fallback."""

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.domain import DEFAULT_YEAR_FROM, MEASURES
from seriesflow.functions.numbers import whole_flag
from seriesflow.operators import dashboard
from seriesflow.operators.recessions import find_recession_intervals
from seriesflow.operators.selection import filter_by_year_range
from seriesflow.runtime import cached, run_concurrently
from seriesflow.schemas import INDICATOR_VIEW, WIDE_KEY
from seriesflow.sources.datasets import Dataset

log = logging.getLogger(__name__)

Reader = Callable[[], DataFrame]


@dataclass(frozen=True)
class IndicatorData:
    """Indicator rows, their ``source`` (``view`` or ``snapshot``) and the reason that source was used."""

    rows: DataFrame
    source: str
    reason: str

    def provenance(self) -> DataFrame:
        return self.rows.sparkSession.range(1).select(
            F.lit(self.source).alias("source"), F.lit(self.reason).alias("reason")
        )


@contextmanager
def open_indicators(
    read_view: Reader, read_snapshot: Reader, as_doubles: bool = False
) -> Iterator[IndicatorData]:
    """Read the indicator view, falling back to the snapshot on any error. An empty view is not an error.

    Spark evaluates lazily, so the view is fully materialized here and cached until the context exits. This ensures
    that a corrupt file late in the scan also triggers the fallback. Both sources are cast to the view's schema,
    with measures as doubles if ``as_doubles`` is set.
    """

    def conform_schema(df: DataFrame) -> DataFrame:
        types = {
            name: "double" if as_doubles else INDICATOR_VIEW[name].dataType
            for name in MEASURES
        }
        measures = [
            F.col(name).try_cast(data_type).alias(name)
            for name, data_type in types.items()
        ]
        return df.select(
            *WIDE_KEY, *measures, whole_flag("is_recession").alias("is_recession")
        )

    with ExitStack() as stack:
        try:
            view_df = stack.enter_context(cached(conform_schema(read_view())))
            indicators = IndicatorData(
                view_df, "view", f"The view was read, with {view_df.count()} rows"
            )
        except Exception as error:
            first_line = str(error).strip().partition("\n")[0]
            reason = f"The view could not be read: {type(error).__name__}: {first_line}"
            log.warning("%s. Using the snapshot.", reason)
            indicators = IndicatorData(
                conform_schema(read_snapshot()), "snapshot", reason
            )
        yield indicators


def refresh_dashboard(
    spark: SparkSession,
    read_view: Reader,
    read_snapshot: Reader,
    folder: str,
    year_from: int = DEFAULT_YEAR_FROM,
    year_to: int | None = None,
) -> DataFrame:
    """Write ``kpi_cards``, ``time_series``, ``recession_bands``, ``scatter`` and ``source`` under ``folder``.

    KPI cards ignore the year filter. Returns one summary row per entity, with counts from the written datasets.
    """
    with open_indicators(read_view, read_snapshot) as indicators:
        filtered_df = filter_by_year_range(indicators.rows, year_from, year_to)
        datasets = {
            "kpi_cards": dashboard.kpi_cards(indicators.rows),
            "time_series": dashboard.time_series(filtered_df),
            "recession_bands": find_recession_intervals(filtered_df),
            "scatter": dashboard.build_tradeoff_scatter(filtered_df),
            "source": indicators.provenance(),
        }
        write_tasks = [
            partial(Dataset(spark, f"{folder}/{name}").replace, df)
            for name, df in datasets.items()
        ]
        cards, chart, bands, scatter, _ = [
            result.rows for result in run_concurrently(spark, *write_tasks)
        ]
    return dashboard.summarize_datasets(cards, chart, bands, scatter)


def refresh_latest_values(
    spark: SparkSession, read_view: Reader, read_snapshot: Reader, folder: str
) -> DataFrame:
    """Write and return only each entity's ``latest_values``, as doubles and tagged with their ``source``.

    This is enough to serve the KPI cards when the store is unavailable. Snapshots may contain duplicate dates.
    """
    with open_indicators(read_view, read_snapshot, as_doubles=True) as indicators:
        latest_df = dashboard.latest_values(
            dashboard.merge_duplicate_dates(indicators.rows),
            F.lit(indicators.source).alias("source"),
            F.sum("lines").alias("line_count"),
        )
        write_result, _ = run_concurrently(
            spark,
            lambda: Dataset(spark, f"{folder}/latest_values").replace(latest_df),
            lambda: Dataset(spark, f"{folder}/source").replace(indicators.provenance()),
        )
    return write_result.rows
