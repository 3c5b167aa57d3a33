"""Dashboard datasets derived from the indicator view.

Apply year filters to the view, never to the facts: inflation needs the twelve rows before the first one shown.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriesflow import domain
from seriesflow.functions.aggregates import (
    date_if_not_null,
    latest_non_null,
    overflow_safe_sum,
)
from seriesflow.functions.dates import decade, decade_marks
from seriesflow.functions.labels import month_label, format_percent, short_month_label
from seriesflow.functions.numbers import exact_mean, min_max_scale, to_unscaled
from seriesflow.operators.indicators import entity_date_window
from seriesflow.operators.recessions import IS_RECESSION
from seriesflow.operators.selection import drop_incomplete_rows, get_top_n_per_key
from seriesflow.schemas import WIDE_KEY

# Source column and label precision for each KPI card.
KPI_CARD_COLUMNS = {
    "rate": "fed_funds_rate",
    "inflation": "cpi_yoy",
    "unemployment": "unemployment",
}
LABEL_DECIMAL_PLACES = {"rate": 2, "inflation": 2, "unemployment": 1}

# Every scatter row needs both coordinates. Rows of kind "point" also need a rate, which sets their colour.
HAS_COORDINATES = "unemployment IS NOT NULL AND cpi_yoy IS NOT NULL"
HAS_ALL_MEASURES = f"{HAS_COORDINATES} AND fed_funds_rate IS NOT NULL"


def _full_entity_window() -> WindowSpec:
    return entity_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def latest_values(view: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each entity's latest date and latest non-null measures, which may come from different dates."""
    return view.groupBy("entity_id").agg(
        *extra_aggs,
        F.max("obs_date").alias("latest_date"),
        *[
            latest_non_null(measure).alias(f"latest_{card}")
            for card, measure in KPI_CARD_COLUMNS.items()
        ],
    )


def merge_duplicate_dates(df: DataFrame) -> DataFrame:
    """Deduplicate by entity and date, taking each column's maximum and counting merged rows in ``lines``."""
    max_aggs = [
        F.max(column).alias(column) for column in df.columns if column not in WIDE_KEY
    ]
    return df.groupBy(*WIDE_KEY).agg(*max_aggs, F.count("*").alias("lines"))


def kpi_cards(view: DataFrame) -> DataFrame:
    """Return the latest values with formatted labels, a last-updated label and both policy targets."""
    labels = [
        format_percent(F.col(f"latest_{card}"), decimal_places).alias(f"{card}_label")
        for card, decimal_places in LABEL_DECIMAL_PLACES.items()
    ]
    return latest_values(view).select(
        "*",
        *labels,
        month_label("latest_date").alias("last_updated"),
        F.lit(domain.INFLATION_TARGET).alias("inflation_target"),
        F.lit(domain.UNEMPLOYMENT_TARGET).alias("unemployment_target"),
    )


def kpi_history(view: DataFrame) -> DataFrame:
    """Return the forward-filled KPI values as of every date, with the date each was observed."""
    cumulative_window = entity_date_window().rowsBetween(Window.unboundedPreceding, 0)
    columns = []
    for card, measure in KPI_CARD_COLUMNS.items():
        columns.append(
            F.last(measure, ignorenulls=True)
            .over(cumulative_window)
            .alias(f"latest_{card}")
        )
        columns.append(
            F.max(date_if_not_null(measure))
            .over(cumulative_window)
            .alias(f"{card}_date")
        )
    return view.select(*WIDE_KEY, *columns)


def slider_extent(df: DataFrame) -> DataFrame:
    """Return each entity's year range, default start year and decade marks. Accepts the facts or the view."""
    last_year = F.year(F.max("obs_date"))
    return df.groupBy("entity_id").agg(
        F.max("obs_date").alias("latest_date"),
        F.year(F.min("obs_date")).alias("first_year"),
        last_year.alias("last_year"),
        F.lit(domain.DEFAULT_YEAR_FROM).alias("default_from"),
        decade_marks(domain.FIRST_DECADE_MARKER_YEAR, last_year).alias("decade_marks"),
    )


def time_series(view: DataFrame) -> DataFrame:
    """Unpivot the view for the line chart, keeping null values and shading completed recessions."""
    last_non_recession_date = F.expr(f"max(if({IS_RECESSION}, NULL, obs_date))").over(
        _full_entity_window()
    )
    return (
        view.withColumn("last_unflagged", last_non_recession_date)
        .withColumn(
            "shaded", F.expr(f"({IS_RECESSION} AND obs_date < last_unflagged) IS TRUE")
        )
        .unpivot([*WIDE_KEY, "shaded"], domain.MEASURES, "measure", "value")
        .withColumn(
            "target", F.when(F.col("measure") == "cpi_yoy", domain.INFLATION_TARGET)
        )
        .select(*WIDE_KEY, "measure", "value", "target", "shaded")
    )


def build_tradeoff_scatter(view: DataFrame) -> DataFrame:
    """Build the inflation vs. unemployment scatter: ``point`` rows, plus each entity's latest coordinates as ``now``."""
    entity_window = _full_entity_window()
    point_rate = F.expr(f"if({HAS_ALL_MEASURES}, fed_funds_rate, NULL)")
    scaled_rate = min_max_scale(
        point_rate,
        F.min(point_rate).over(entity_window),
        F.max(point_rate).over(entity_window),
    )
    kinds = F.expr(
        f"array(if({HAS_ALL_MEASURES}, 'point', NULL), if(obs_date = now_date, 'now', NULL))"
    )
    is_point = F.col("kind") == "point"
    return (
        view.filter(HAS_COORDINATES)
        .withColumns(
            {"position": scaled_rate, "now_date": F.max("obs_date").over(entity_window)}
        )
        .withColumn("kind", F.explode(kinds))
        .filter("kind IS NOT NULL")
        .select(
            *WIDE_KEY,
            "kind",
            "unemployment",
            "cpi_yoy",
            "fed_funds_rate",
            F.when(is_point, short_month_label("obs_date"))
            .otherwise("NOW")
            .alias("label"),
            F.when(is_point, F.col("position")).alias("color_position"),
        )
    )


def tradeoff_density(view: DataFrame) -> DataFrame:
    """Bin all entities' scatter points by decade and whole percent, for when there are too many to plot."""
    bin_columns = {
        "decade": decade("obs_date"),
        "unemployment_bin": F.floor("unemployment").cast("long"),
        "inflation_bin": F.floor("cpi_yoy").cast("long"),
    }
    return (
        drop_incomplete_rows(view, domain.MEASURES)
        .groupBy(
            "entity_id", *[column.alias(name) for name, column in bin_columns.items()]
        )
        .agg(
            F.count("*").alias("points"),
            F.sum(to_unscaled(F.col("fed_funds_rate"))).alias("units"),
        )
        .groupBy(*bin_columns)
        .agg(
            F.sum("points").alias("points"),
            F.count("*").alias("entities"),
            exact_mean(overflow_safe_sum("units"), F.sum("points")).alias("mean_rate"),
        )
    )


def similar_months(
    view: DataFrame, count: int = 5, min_age_days: int = 365
) -> DataFrame:
    """Find each entity's past dates nearest to its latest inflation and unemployment by Euclidean distance."""
    # The casts keep the sum of squares within 38 digits, so that distances compare exactly.
    unemployment_diff = F.expr("unemployment - now.unemployment")
    inflation_diff = F.expr("cpi_yoy - now.cpi_yoy").cast("decimal(17,2)")
    squared_distance = unemployment_diff * unemployment_diff + (
        inflation_diff * inflation_diff
    ).cast("decimal(33,4)")
    candidates = (
        view.filter(HAS_COORDINATES)
        .withColumn(
            "now",
            F.last(F.struct("obs_date", "unemployment", "cpi_yoy")).over(
                _full_entity_window()
            ),
        )
        .filter(F.datediff("now.obs_date", "obs_date") >= min_age_days)
        .withColumn("squared", squared_distance)
    )
    nearest = get_top_n_per_key(
        candidates,
        ["entity_id"],
        ["squared", F.desc("obs_date")],
        count,
        "closeness_rank",
    )
    return nearest.selectExpr(
        "entity_id",
        "closeness_rank",
        "now.obs_date AS now_date",
        "obs_date",
        "unemployment",
        "cpi_yoy",
        "sqrt(squared) AS distance",
    )


def summarize_datasets(
    cards: DataFrame, chart: DataFrame, bands: DataFrame, scatter: DataFrame
) -> DataFrame:
    """Return one row per entity with its latest values and the size of each of its datasets."""

    def aggregate_by_entity(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return df.groupBy("entity_id").agg(*map(F.expr, agg_exprs))

    dataset_stats = [
        aggregate_by_entity(chart, "count_if(measure = 'cpi_yoy') AS chart_rows"),
        aggregate_by_entity(bands, "count(*) AS recession_bands"),
        aggregate_by_entity(
            scatter,
            "count_if(kind = 'point') AS scatter_points",
            "max(obs_date) FILTER (WHERE kind = 'now') AS now_date",
        ),
    ]
    summary = cards.select(
        "entity_id", *[f"latest_{card}" for card in KPI_CARD_COLUMNS], "latest_date"
    )
    for stats in dataset_stats:
        summary = summary.join(stats, "entity_id", "left")
    return summary.fillna(0, ["chart_rows", "recession_bands", "scatter_points"])
