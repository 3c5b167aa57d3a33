"""Storage layer: one root directory holding the fact table, the series dimension and all job outputs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesflow import schemas
from seriesflow.operators import quality
from seriesflow.operators.indicators import indicator_view, indicator_view_sql
from seriesflow.operators.merge import build_fact_inserts, build_fact_upserts
from seriesflow.operators.narrowing import build_pruning_filter
from seriesflow.runtime import cached, run_concurrently, utc_now
from seriesflow.schemas import FACT_KEY, ENTITY_SERIES_KEY, WIDE_KEY
from seriesflow.sources import files
from seriesflow.sources.datasets import Dataset, KeyedTable, WriteResult
from seriesflow.sources.snapshots import SnapshotExport

log = logging.getLogger(__name__)

VIEW_NAME = "indicator_view"

# Most loads cover recent dates, so partitioning by year lets an upsert skip older partitions.
YEAR_PARTITIONING = {"obs_year": "year(obs_date)"}


@dataclass(frozen=True)
class FactChange:
    """Rows written and batches rejected by one fact table write. IDs above ``last_id_before`` are inserts."""

    written: WriteResult
    rejected: WriteResult
    last_id_before: int


@dataclass(frozen=True)
class _ValidatedLoad:
    """The valid rows of a load, and a superset of the existing facts that match their keys."""

    rows: DataFrame
    nearby: DataFrame
    rejected: WriteResult
    last_id: int


class Store:
    """The tables under ``root``. Nothing is created until ``create_if_absent`` or a job is run.

    A *load* has the fact key, a ``value`` and optionally ``source_at`` and ``source_id``. Every write validates
    it against the fact table's constraints: all rows of an entity/series pair are rejected, and listed in the
    ``rejected_batches`` report, if an ID or date is null, a date is duplicated, a value overflows, or the series is
    missing from the dimension. Only jobs that opt in with ``any_series`` skip the dimension check.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.snapshot = SnapshotExport(spark, f"{self.root}/snapshot")
        self.facts = self._table(
            "observations",
            schemas.FACTS,
            ["observation_id"],
            ENTITY_SERIES_KEY,
            YEAR_PARTITIONING,
        )
        self.dimension = self._table("dim_series", schemas.DIM_SERIES, ["series_id"])

        # Derived from the fact table.
        self.wide = self._table(
            "wide_indicators",
            schemas.WIDE_TABLE,
            WIDE_KEY,
            ["entity_id"],
            YEAR_PARTITIONING,
        )
        self.latest_values = self._table(
            "latest_values", schemas.LATEST_VALUES, ENTITY_SERIES_KEY
        )

        # Maintained by the streaming jobs.
        self.rejected_responses = self._table(
            "rejected_responses", schemas.REJECTED_RESPONSES, ["response_id"]
        )
        self.response_warnings = self._table(
            "response_warnings", schemas.WARNINGS, ["response_id", "check_name"]
        )
        self.response_log = self._table(
            "response_log", schemas.RESPONSE_LOG, ["response_id"]
        )
        self.daily_health = self._table(
            "daily_health", schemas.DAILY_HEALTH, ["fetch_date"]
        )
        self.range_alerts = self._table(
            "range_alerts", schemas.RANGE_ALERTS, ["release_id"]
        )

        self._last_id, self._scanned_write = 0, -1

    def _table(
        self, name: str, schema: StructType, key_columns: list[str], *partitioning
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/{name}", schema, key_columns, *partitioning
        )

    def tables(self) -> list[KeyedTable]:
        """Return the tables that exist in storage."""
        return [
            table
            for table in vars(self).values()
            if isinstance(table, KeyedTable) and table.exists()
        ]

    def report(self, name: str) -> Dataset:
        """Return the dataset holding the report from a job's latest run."""
        return Dataset(self.spark, f"{self.root}/reports/{name}")

    def create_if_absent(self) -> None:
        """Create the fact and dimension tables if they do not exist."""
        self.facts.create_if_absent()
        self.dimension.create_if_absent()

    def view(self) -> DataFrame:
        return indicator_view(self.facts.read())

    def register_view(self) -> DataFrame:
        """Create or replace this session's temporary view over the facts. Every fact write refreshes it."""
        return register_view(self.facts.read())

    def publish_view(self, name: str) -> None:
        """Create or replace a permanent view over the fact table, visible to all users of the catalog.

        The view references the fact table's path, so it reflects later loads without being republished.
        """
        quoted_name = ".".join(map(_quote_identifier, name.split(".")))
        facts_table = f"parquet.{_quote_identifier(files.qualify_path(self.spark, self.facts.path))}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_name} AS {indicator_view_sql(facts_table)}"
        )

    def insert(
        self,
        load_df: DataFrame,
        run_at: datetime | None = None,
        any_series: bool = False,
    ) -> FactChange:
        """Append rows with new keys. Existing rows are unchanged, and none of their files is rewritten."""
        with self._screened(load_df, any_series) as validated:
            new_df = validated.rows.join(validated.nearby, FACT_KEY, "left_anti")
            written = self.facts.append(
                build_fact_inserts(new_df, validated.last_id, run_at or utc_now())
            )
        return self._committed(
            FactChange(written, validated.rejected, validated.last_id)
        )

    def upsert(
        self,
        load_df: DataFrame,
        run_at: datetime | None = None,
        any_series: bool = False,
        newest_wins: bool = False,
        audit: Dataset | None = None,
    ) -> FactChange:
        """Insert rows with new keys and update the values of existing ones.

        If ``audit`` is given, the rows are first written there together with those they replace.
        """
        run_at = run_at or utc_now()
        with self._screened(load_df, any_series) as validated:
            # An initial load has no existing rows to match, so assign IDs as for a plain insert.
            if not audit and validated.last_id == 0 and self.facts.read().isEmpty():
                changes_df = build_fact_inserts(validated.rows, 0, run_at)
            else:
                changes_df = build_fact_upserts(
                    validated.rows,
                    validated.nearby,
                    validated.last_id,
                    run_at,
                    newest_wins,
                )
            written = self.facts.upsert(
                audit.replace(changes_df).rows if audit else changes_df
            )
        return self._committed(
            FactChange(written, validated.rejected, validated.last_id)
        )

    def rebuild(
        self,
        load_df: DataFrame,
        run_at: datetime | None = None,
        any_series: bool = False,
    ) -> FactChange:
        """Overwrite the fact table with a load. Existing facts are not read, so this works even if they are corrupt."""
        with cached(load_df):
            valid_df, rejected = self._storable(load_df, any_series)
            written = self.facts.replace(
                build_fact_inserts(valid_df, 0, run_at or utc_now())
            )
        return self._committed(FactChange(written, rejected, 0))

    def facts_after(self, change: FactChange) -> DataFrame:
        """Return the full fact table with the ``action`` that the latest change applied to each row."""
        action_sql = f"""CASE WHEN write_no != {change.written.number} THEN 'kept'
                          WHEN observation_id > {change.last_id_before} THEN 'inserted'
                          ELSE 'updated' END"""
        return (
            self.facts.read_numbered()
            .withColumn("action", F.expr(action_sql))
            .drop("write_no")
        )

    def last_observation_id(self) -> int:
        """Return the highest ID in use. File statistics let Spark skip files scanned by an earlier call."""
        unscanned_df = self.facts.read_numbered().filter(
            F.col("write_no") > self._scanned_write
        )
        max_id, max_write_no = unscanned_df.agg(
            F.max("observation_id"), F.max("write_no")
        ).first()
        if max_write_no is not None:
            self._last_id, self._scanned_write = (
                max(self._last_id, max_id),
                max_write_no,
            )
        return self._last_id

    def _storable(
        self, load_df: DataFrame, any_series: bool
    ) -> tuple[DataFrame, WriteResult]:
        rejected_df = quality.find_rejected_batches(
            load_df, None if any_series else self.dimension.read()
        )
        rejected = self.report("rejected_batches").replace(rejected_df)
        return quality.select_accepted_rows(load_df, rejected.rows), rejected

    @contextmanager
    def _screened(
        self, load_df: DataFrame, any_series: bool
    ) -> Iterator[_ValidatedLoad]:
        self.facts.create_if_absent()
        with cached(load_df):
            (valid_df, rejected), pruning_filter, last_id = run_concurrently(
                self.spark,
                lambda: self._storable(load_df, any_series),
                lambda: build_pruning_filter(load_df, ENTITY_SERIES_KEY, by_date=True),
                self.last_observation_id,
            )
            yield _ValidatedLoad(
                valid_df, pruning_filter(self.facts.read()), rejected, last_id
            )

    def _committed(self, change: FactChange) -> FactChange:
        self.register_view()
        log.info(
            "Wrote facts: %s. Rejected batches: %s", change.written, change.rejected
        )
        return change


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"


def register_view(facts_df: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Create or replace the indicator view as a temporary view for SQL queries in this session."""
    view_df = indicator_view(facts_df)
    view_df.createOrReplaceTempView(name)
    return view_df
