"""Data quality checks on typed rows before they are stored. A batch is the rows of one entity-series pair.

Results are returned as DataFrames, never logged or raised. All counts come from a single pass,
``compute_batch_stats``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from seriesflow.functions.aggregates import month_bitmask
from seriesflow.functions.dates import month_block
from seriesflow.functions.numbers import nan_to_null, overflows, stored_value
from seriesflow.operators import skew
from seriesflow.operators.catalog import LENGTH_LIMITS, mark_known_series
from seriesflow.operators.narrowing import build_pruning_filter
from seriesflow.operators.selection import get_top_n_per_key
from seriesflow.runtime import materialize
from seriesflow.schemas import FACT_KEY, ENTITY_SERIES_KEY, VALUE_TYPE

# A batch fails if its ratio of null values exceeds this threshold.
MAX_NULL_RATIO = 0.05
NULL_RATIO_EXPR = "coalesce(try_divide(null_count, row_count), 0)"


def normalize_missing_values(df: DataFrame) -> DataFrame:
    """Cast ``value`` to double and replace NaN with null."""
    return df.withColumn("value", nan_to_null(F.col("value").try_cast("double")))


def _range_side(value: Column) -> Column:
    return F.when(value < nan_to_null("lo"), "low").when(
        value > nan_to_null("hi"), "high"
    )


def flag_out_of_range(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the series bounds ``lo`` and ``hi``, and a ``side`` column indicating which bound is violated.

    ``side`` is ``low``, ``high`` or null. Bounds are inclusive, and missing rules or bounds are skipped.
    """
    side = _range_side(nan_to_null(F.col("value").try_cast("double")))
    return skew.join_by_series(df, rules.select("series_id", "lo", "hi")).withColumn(
        "side", side
    )


def compute_batch_stats(df: DataFrame, **conditions: Column) -> DataFrame:
    """Compute ``row_count``, ``null_count``, ``undated_count`` and ``duplicate_count`` for each batch.

    Each entry in ``conditions`` adds a count of the rows that match it.

    Every row after the first for a date is a duplicate, and null dates are treated as equal. Distinct dates
    are counted exactly using one bitmask per day of month and month block, so a task shuffles one row for up
    to 60 dates regardless of how many duplicates it reads.
    """
    conditions = {
        "null_count": F.isnull("value"),
        "undated_count": F.isnull("obs_date"),
        **conditions,
    }
    partial_counts = (
        normalize_missing_values(df)
        .groupBy(*ENTITY_SERIES_KEY, F.day("obs_date"), month_block("obs_date"))
        .agg(
            F.coalesce(F.bit_count(month_bitmask()), F.lit(1)).alias("dates"),
            F.count("*").alias("row_count"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )
    totals = [F.sum(name).alias(name) for name in ["row_count", *conditions]]
    return partial_counts.groupBy(*ENTITY_SERIES_KEY).agg(
        *totals, F.expr("sum(row_count - dates) AS duplicate_count")
    )


def _select_duplicate_candidates(staged: DataFrame) -> DataFrame:
    """Return a superset of the rows in batches with duplicate dates, materialized because it is usually small."""
    batches_with_duplicates = materialize(
        compute_batch_stats(staged)
        .filter("duplicate_count > 0")
        .select(*ENTITY_SERIES_KEY),
        "repeating",
    )
    return materialize(
        build_pruning_filter(batches_with_duplicates, ENTITY_SERIES_KEY)(staged),
        "suspects",
    )


def _with_empty_batches(stats: DataFrame, expected: DataFrame) -> DataFrame:
    count_columns = [
        column for column in stats.columns if column not in ENTITY_SERIES_KEY
    ]
    return stats.join(
        expected.select(*ENTITY_SERIES_KEY).distinct(), ENTITY_SERIES_KEY, "full"
    ).fillna(0, count_columns)


def run_full_checks(df: DataFrame, expected: DataFrame, rules: DataFrame) -> DataFrame:
    """Run all five checks and return one row per batch and check, including the batch's ``verdict``.

    Every pair in ``expected`` is reported, even if it has no rows. The row count check is advisory because
    incremental batches are small by design, so an empty batch passes.
    """
    stats = compute_batch_stats(
        flag_out_of_range(df, rules), range_count=F.isnotnull("side")
    )
    batches = skew.join_by_series(_with_empty_batches(stats, expected), rules)
    return _build_check_report(
        batches, ENTITY_SERIES_KEY, isinstance(df.schema["value"].dataType, NumericType)
    )


def run_response_checks(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Run all five checks on each parsed response, counting within its ``records`` array to avoid a shuffle."""
    stats = {
        "row_count": F.size("records"),
        "null_count": F.expr("size(filter(records.number, number -> number IS NULL))"),
        "duplicate_count": F.expr(
            "size(records) - size(array_distinct(records.obs_date))"
        ),
        "range_count": F.size(
            F.filter("records.number", lambda number: _range_side(number).isNotNull())
        ),
    }
    number_type = parsed.schema["records"].dataType.elementType["number"].dataType
    batches = skew.join_by_series(parsed, rules).withColumns(stats)
    return _build_check_report(
        batches,
        ["response_id", *ENTITY_SERIES_KEY],
        isinstance(number_type, NumericType),
    )


def _build_check_report(
    batches: DataFrame, keys: list[str], is_numeric: bool
) -> DataFrame:
    # Check name -> (observed value, comparison required to pass, threshold).
    checks = {
        "null_share": (NULL_RATIO_EXPR, "<=", MAX_NULL_RATIO),
        "duplicates": ("duplicate_count", "<=", 0),
        "range": ("range_count", "<=", 0),
        "row_count": ("row_count", ">=", "coalesce(min_rows, 1)"),
        "numeric_type": (int(is_numeric), ">=", 1),
    }
    result_exprs = [
        f"""struct('{name}' AS check_name, double({observed}) AS observed, double({threshold}) AS threshold,
                   {observed} {comparison} {threshold} AS passed, {name != "row_count"} AS affects_verdict)"""
        for name, (observed, comparison, threshold) in checks.items()
    ]
    return batches.withColumn(
        "results", F.array(*map(F.expr, result_exprs))
    ).selectExpr(
        *keys,
        "inline(results)",
        "forall(results, result -> result.passed OR NOT result.affects_verdict) AS verdict",
    )


def _basic_failure_reasons() -> Column:
    return F.array_compact(
        F.array(
            F.expr("if(row_count = 0, 'empty', NULL)"),
            F.when(F.expr(NULL_RATIO_EXPR) > MAX_NULL_RATIO, "null_share"),
            F.expr("if(duplicate_count > 0, 'duplicate_date', NULL)"),
        )
    )


def run_basic_checks(df: DataFrame, expected: DataFrame) -> DataFrame:
    """Run the basic checks and return one row per batch.

    ``passed`` is true if the batch is non-empty, is within ``MAX_NULL_RATIO`` and has no duplicate dates.
    """
    return _with_empty_batches(compute_batch_stats(df), expected).select(
        *ENTITY_SERIES_KEY,
        "row_count",
        "null_count",
        F.expr(NULL_RATIO_EXPR).alias("null_share"),
        "duplicate_count",
        (F.size(_basic_failure_reasons()) == 0).alias("passed"),
    )


def find_failed_batches(stats: DataFrame) -> DataFrame:
    """Return the batches from ``compute_batch_stats`` that fail the basic checks, with all failure ``reasons``."""
    return stats.select(
        *ENTITY_SERIES_KEY, "row_count", _basic_failure_reasons().alias("reasons")
    ).filter("size(reasons) > 0")


def find_rejected_batches(df: DataFrame, dimension: DataFrame | None) -> DataFrame:
    """Return batches that violate a fact table constraint, with their ``row_count`` and the first ``reason``.

    If ``dimension`` is None, every series is allowed.
    """
    stats = compute_batch_stats(df, overflow_count=overflows("value"))
    flagged_stats = (
        stats.withColumn("is_known", F.lit(True))
        if dimension is None
        else mark_known_series(stats, dimension)
    )
    reason = """CASE WHEN entity_id IS NULL OR series_id IS NULL THEN 'null_id'
                     WHEN NOT is_known THEN 'unknown_series'
                     WHEN undated_count > 0 THEN 'null_date'
                     WHEN duplicate_count > 0 THEN 'duplicate_date'
                     WHEN overflow_count > 0 THEN 'overflow'
                END AS reason"""
    return flagged_stats.selectExpr(*ENTITY_SERIES_KEY, "row_count", reason).filter(
        "reason IS NOT NULL"
    )


def select_accepted_rows(df: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``rejected`` batches and cast ``value`` to the storage type."""
    if not rejected.isEmpty():
        df = skew.salted_join(
            df.dropna(subset=ENTITY_SERIES_KEY),
            rejected.select(*ENTITY_SERIES_KEY),
            ENTITY_SERIES_KEY,
            "left_anti",
            *df.columns,
        )
    if df.schema["value"].dataType == VALUE_TYPE:
        return df
    return normalize_missing_values(df).withColumn(
        "value", stored_value(F.col("value"))
    )


def find_duplicate_rows(staged: DataFrame) -> DataFrame:
    """Return every row after the first for each entity, series and date.

    Each row includes its ``occurrence`` number and whether its value ``conflicts`` with the first row's.
    """
    # Null dates form one group, so key on the date as an integer with a sentinel for null.
    keys = [*ENTITY_SERIES_KEY, "day"]
    day = F.expr("coalesce(unix_date(obs_date), -2147483648)")
    candidates = normalize_missing_values(
        _select_duplicate_candidates(staged)
    ).withColumn("day", day)
    candidates = skew.split_into_segments(candidates, keys, "staged_id")

    staged_record = F.struct("staged_id", "value")
    preceding_window = skew.preceding_segments_window(keys)
    candidates = skew.with_cross_segment_aggregates(
        candidates,
        keys,
        rows_before=F.sum(F.count("*")).over(preceding_window),
        first_before=F.min(F.min(staged_record)).over(preceding_window),
    )
    segment_window = skew.segment_window(keys, "staged_id")
    ranked = candidates.withColumns(
        {
            "occurrence": F.expr("coalesce(rows_before, 0)")
            + F.row_number().over(segment_window),
            "first": F.coalesce(
                "first_before", F.first(staged_record).over(segment_window)
            ),
        }
    )
    return ranked.filter("occurrence > 1").selectExpr(
        "staged_id",
        *FACT_KEY,
        "occurrence",
        "first.staged_id AS first_staged_id",
        "value IS DISTINCT FROM first.value AS conflicts",
    )


def find_range_violations(
    staged: DataFrame, rules: DataFrame, sample_count: int = 3
) -> DataFrame:
    """Count the out-of-range values in each affected batch and list the first ``sample_count`` by ``staged_id``."""
    violations = flag_out_of_range(staged, rules).filter("side IS NOT NULL")
    counts = violations.groupBy(*ENTITY_SERIES_KEY).agg(
        F.max("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.count("*").alias("violation_count"),
    )
    samples = (
        get_top_n_per_key(
            violations.select(*ENTITY_SERIES_KEY, "staged_id", "value"),
            ENTITY_SERIES_KEY,
            ["staged_id"],
            sample_count,
            "rank",
        )
        .groupBy(*ENTITY_SERIES_KEY)
        .agg(F.expr("sort_array(collect_list(struct(rank, value))).value AS samples"))
    )
    return counts.join(samples, ENTITY_SERIES_KEY)


def find_constraint_violations(staged: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return one row per staged row and violated fact table constraint."""
    violation_conditions = {
        "null_date": F.isnull("obs_date"),
        "unknown_series": ~F.col("is_known"),
        "id_too_long": F.length("series_id") > LENGTH_LIMITS["series_id"],
        "value_overflow": overflows("value"),
    }
    violation_names = F.array(
        *[F.when(condition, name) for name, condition in violation_conditions.items()]
    )
    row_violations = mark_known_series(staged, dimension).select(
        "staged_id", F.explode(violation_names).alias("violation"), *ENTITY_SERIES_KEY
    )

    candidates = _select_duplicate_candidates(staged).filter("obs_date IS NOT NULL")
    duplicate_keys = candidates.groupBy(*FACT_KEY).count().filter("count > 1")
    duplicate_rows = skew.salted_join(
        candidates, duplicate_keys, FACT_KEY, "left_semi", "staged_id"
    )
    return row_violations.filter("violation IS NOT NULL").unionByName(
        duplicate_rows.selectExpr(
            "staged_id", "'duplicate_key' AS violation", *ENTITY_SERIES_KEY
        )
    )


def load_summary(
    staged: DataFrame, catalog: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Count batches and rows received, cleaned and upserted per catalog or staged series, plus a grand total.

    Cleaning drops rows with a null date. A cleaned batch is upserted unless the store rejects it.
    """
    stats = compute_batch_stats(
        staged, overflow_count=overflows("value") & F.isnotnull("obs_date")
    )
    passes_constraints = (
        "duplicate_count = greatest(undated_count - 1, 0) AND overflow_count = 0"
    )
    count_columns = ["batches", "rows_received", "rows_cleaned", "rows_upserted"]
    batches = mark_known_series(stats, dimension).selectExpr(
        "series_id",
        "1 AS batches",
        "row_count AS rows_received",
        "row_count - undated_count AS rows_cleaned",
        f"if(is_known AND {passes_constraints}, row_count - undated_count, 0) AS rows_upserted",
    )
    # A rollup over empty input has no grand total row, so always add a placeholder row with a null series.
    placeholder = staged.sparkSession.range(1).selectExpr("string(NULL) AS series_id")
    return (
        batches.unionByName(
            catalog.select("series_id").union(placeholder), allowMissingColumns=True
        )
        .rollup("series_id")
        .agg(
            F.expr("if(grouping(series_id) = 1, 'total', 'series') AS scope"),
            *[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns],
        )
        .filter("scope = 'total' OR series_id IS NOT NULL")
        .selectExpr("scope", "coalesce(series_id, '*') AS series_id", *count_columns)
    )
