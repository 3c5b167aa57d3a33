"""Filter rows by series, year, completeness and rank."""

from collections.abc import Iterable
from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_by_series(rows: DataFrame, series_ids: Iterable[str]) -> DataFrame:
    """Filter to the given series ids. Matching is case- and whitespace-sensitive."""
    return rows.filter(F.col("series_id").isin(*series_ids))


def filter_by_year_range(
    rows: DataFrame, year_from: int, year_to: int | None = None
) -> DataFrame:
    """Filter to an inclusive range of calendar years, using date bounds to allow predicate pushdown."""
    year_from = max(year_from, MINYEAR)
    year_to = MAXYEAR if year_to is None else min(year_to, MAXYEAR)
    if year_from > year_to:
        return rows.filter(F.lit(False))
    return rows.filter(
        F.col("obs_date").between(date(year_from, 1, 1), date(year_to, 12, 31))
    )


def drop_incomplete_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``."""
    return rows.dropna(subset=columns)


def with_costly_column(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column, ensuring that its expression is evaluated only once per row.

    Spark inlines a regular column's expression into downstream filters and may defer it into the loop of a
    downstream ``explode``. Wrapping the expression in a generator prevents both.
    """
    return rows.withColumn(name, F.explode(F.array(expression)))


def get_latest_per_key(
    rows: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key. Each task shuffles one candidate per key."""
    non_key_columns = [column for column in rows.columns if column not in keys]
    latest = F.max_by(F.struct(*non_key_columns), F.struct(*order_by)).alias("latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def get_top_n_per_key(
    rows: DataFrame, keys: list[str], order_by: list[Column | str], n: int, rank: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in the column named by ``rank``.

    Spark also applies the limit within each task before the shuffle, so hot keys do not cause
    skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank, row_number).filter(f"{rank} <= {n}")
