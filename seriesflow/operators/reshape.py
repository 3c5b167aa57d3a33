"""Pivot facts from long to wide format when the series are not known in advance."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegerType, StringType

from seriesflow.domain import SERIES_COLUMN_NAMES
from seriesflow.operators.selection import filter_by_series, with_costly_column
from seriesflow.runtime import create_small_dataframe
from seriesflow.schemas import WIDE_KEY, build_schema

COLUMN_LIMIT_SETTING = "spark.sql.pivotMaxValues"
PLACES = build_schema(place=IntegerType(), series_id=StringType(), rare=BooleanType())

# Number of series, ranked by fact count, that get an individual map lookup. The rest are treated as sparse.
COMMON_SERIES = 64

# Approximate maximum number of output cells per task.
CELLS_PER_TASK = 1_000_000_000


def pivot_to_lists(facts: DataFrame) -> DataFrame:
    """Return one row per entity and date, with parallel arrays of sorted series ids and their values."""
    entries = F.expr("sort_array(collect_list(struct(series_id, value))) AS entries")
    return (
        facts.groupBy(*WIDE_KEY)
        .agg(entries)
        .selectExpr(
            *WIDE_KEY,
            "size(entries) AS series_count",
            "entries.series_id AS series_ids",
            "entries.value AS series_values",
        )
    )


def pivot_to_columns(
    facts: DataFrame,
    names: Mapping[str, str] = SERIES_COLUMN_NAMES,
    series_ids: Iterable[str] | None = None,
) -> DataFrame:
    """Pivot ``series_ids`` (default: all series present) into columns, ordered by id and renamed by ``names``.

    A duplicate key fails the job because its value is ambiguous. Having more series than
    ``spark.sql.pivotMaxValues`` also fails: pass ``series_ids``, which filters the scan too, or use
    ``pivot_to_lists``.
    """
    limit = int(facts.sparkSession.conf.get(COLUMN_LIMIT_SETTING))
    if series_ids is None:
        series_ids = sorted(
            row.series_id
            for row in facts.select("series_id").distinct().take(limit + 1)
        )
    else:
        series_ids = sorted(set(series_ids))
        facts = filter_by_series(facts, series_ids)
    if len(series_ids) > limit:
        raise ValueError(
            f"There are more than {limit} series. Choose some, raise {COLUMN_LIMIT_SETTING}, "
            "or use pivot_all_series, which takes any number"
        )

    columns = _disambiguate_column_names(
        [*WIDE_KEY, *[names.get(series_id, series_id) for series_id in series_ids]]
    )
    sparse_series = _find_sparse_series(facts, series_ids)
    series_positions = [
        (position, series_id, series_id in sparse_series)
        for position, series_id in enumerate(series_ids)
    ]
    indexed_facts = facts.join(
        F.broadcast(
            create_small_dataframe(facts.sparkSession, series_positions, PLACES)
        ),
        "series_id",
    )
    if sparse_series:
        indexed_facts = indexed_facts.repartition(
            _estimate_pivot_partitions(facts, len(columns)), *WIDE_KEY
        )

    # Keep rows narrow through the shuffle and expand them into columns only at the end.
    cells_expr = """if(
        size(array_distinct(entries.place)) < size(entries),
        raise_error(concat('Duplicate key for entity ', entity_id, ' on ', obs_date)),
        map_from_entries(entries))"""
    grouped = (
        indexed_facts.groupBy(*WIDE_KEY)
        .agg(
            F.expr("collect_list(struct(place, value)) AS entries"),
            F.expr("bool_or(rare) AS has_rare"),
        )
        .transform(with_costly_column, "cells", F.expr(cells_expr))
    )

    # Rows with no sparse series get null literals in those columns, which are much cheaper than map lookups.
    value_type = facts.schema["value"].dataType
    null_expr = f"CAST(NULL AS {value_type.simpleString()})"
    value_exprs = [
        null_expr if is_sparse else f"cells[{position}]"
        for position, _, is_sparse in series_positions
    ]
    common_rows = grouped.filter("NOT has_rare").selectExpr(*WIDE_KEY, *value_exprs)
    if not sparse_series:
        return common_rows.toDF(*columns)
    return _expand_map_to_columns(
        grouped.filter("has_rare"), columns, value_type
    ).union(common_rows)


def _find_sparse_series(facts: DataFrame, series_ids: list[str]) -> set[str]:
    """Return all but the ``COMMON_SERIES`` most frequent series. This affects pivot speed, not the result."""
    if len(series_ids) <= COMMON_SERIES:
        return set()
    top_series = (
        facts.groupBy("series_id")
        .count()
        .orderBy(F.desc("count"), "series_id")
        .take(COMMON_SERIES)
    )
    return set(series_ids) - {row.series_id for row in top_series}


def _estimate_pivot_partitions(facts: DataFrame, column_count: int) -> int:
    """Estimate the partition count from the number of output cells, rounded up to a multiple of the core count.

    Shuffle size does not reflect the cost of the pivot because rows are still narrow at that point.
    """
    (row_count,) = facts.select(F.approx_count_distinct(F.xxhash64(*WIDE_KEY))).first()
    cores = facts.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(row_count * column_count / CELLS_PER_TASK / cores))


def _expand_map_to_columns(
    df: DataFrame, columns: list[str], value_type: DataType
) -> DataFrame:
    """Expand the key and the ``cells`` map into ``columns``.

    Uses a variant-to-struct cast, which visits only the entries present in the map.
    """
    fields = {name: df.schema[name].dataType for name in WIDE_KEY}
    fields |= {
        str(position): value_type for position in range(len(columns) - len(WIDE_KEY))
    }
    key_entries = ", ".join(f"'{name}', CAST({name} AS variant)" for name in WIDE_KEY)
    value_entries = "transform(map_entries(cells), cell -> (string(cell.key), CAST(cell.value AS variant)))"
    row_variant = F.expr(
        f"to_variant_object(map_concat(map({key_entries}), map_from_entries({value_entries})))"
    )
    return df.select(
        F.inline(F.array(row_variant.cast(build_schema(**fields)))).alias(*columns)
    )


def _disambiguate_column_names(names: list[str]) -> list[str]:
    """Append underscores to duplicate names until they are unique, comparing case-insensitively as Spark does."""
    unique_names: dict[str, str] = {}
    for name in names:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())
