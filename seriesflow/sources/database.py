"""JDBC access to the fact table in a SQL database. Supports PostgreSQL 15 or later and Apache Derby.

Rows are transferred only through Spark's JDBC reader and writer. SQL statements issued here contain no row data.
"""

import math
import os
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators.merge import build_fact_inserts
from seriesflow.runtime import cached, is_local, utc_now, new_scratch_path
from seriesflow.schemas import FACT_KEY, OBSERVATIONS, ENTITY_SERIES_KEY

SETTING_PREFIX = "spark.seriesflow.jdbc."
URL_SETTING = f"{SETTING_PREFIX}url"
PASSWORD_VARIABLE = "SERIESFLOW_JDBC_PASSWORD"

ROWS_PER_MESSAGE = 5_000

# Approximate rows per upsert transaction. Each transaction covers a range of (entity, series) hash buckets.
ROWS_PER_TRANSACTION = 1_000_000
PAIR_BUCKETS = 65_536

COLUMN_TYPES = {
    "observation_id": "BIGINT NOT NULL",
    "entity_id": "BIGINT NOT NULL",
    "series_id": "VARCHAR(4000) NOT NULL",
    "obs_date": "DATE NOT NULL",
    "value": "DECIMAL(12,4)",
    "loaded_at": "TIMESTAMP NOT NULL",
    "updated_at": "TIMESTAMP NOT NULL",
    # Derby ignores trailing spaces in string comparisons. Including the ID length in the key forces an exact match.
    "id_length": "INTEGER NOT NULL",
    "bucket": "INTEGER NOT NULL",
}
TABLE_COLUMNS = [*OBSERVATIONS.names, "id_length"]
UNIQUE_KEY = [*FACT_KEY, "id_length"]


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including limits on concurrent read and write connections."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    readers: int = 8
    writers: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Load connection settings from ``spark.seriesflow.jdbc.url``, ``.user`` and ``.connections``.

        The password is read from an environment variable to keep it out of Spark's logs.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url is None:
            raise ValueError(f"Set {URL_SETTING} to the JDBC address of the database")
        max_connections = int(spark.conf.get(f"{SETTING_PREFIX}connections", "8"))
        user = spark.conf.get(f"{SETTING_PREFIX}user", None)
        return cls(
            url,
            user,
            os.environ.get(PASSWORD_VARIABLE),
            max_connections,
            max_connections,
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Configure a new in-process Derby database. It opens no port, so remote executors cannot connect."""
        if not is_local(spark):
            raise ValueError(
                f"Set {URL_SETTING}: an embedded database serves only a local session"
            )
        # Prevent Derby from writing an error log to the working directory.
        error_log_property = (
            "derby.stream.error.method",
            "java.io.OutputStream.nullOutputStream",
        )
        spark._jvm.java.lang.System.getProperties().putIfAbsent(*error_log_property)
        database_uri = urlparse(new_scratch_path(spark, "database"))
        if database_uri.scheme not in ("", "file"):
            raise ValueError(
                f"Set {URL_SETTING}: an embedded database needs a work folder on a local disk"
            )
        # Concurrent Derby writers contend for the table's last page, so a single writer is faster.
        return cls(f"jdbc:derby:directory:{database_uri.path};create=true", writers=1)

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def properties(self) -> dict[str, str]:
        """Return JDBC connection properties. PostgreSQL connections require TLS unless the URL sets ``sslmode``."""
        properties = {"user": self.user, "password": self.password}
        if self.url.startswith("jdbc:postgresql:") and "sslmode=" not in self.url:
            properties["sslmode"] = "require"
        return {name: value for name, value in properties.items() if value is not None}


def _format_columns(
    columns: list[str], template: str = '"{0}"', separator: str = ", "
) -> str:
    return separator.join(template.format(column) for column in columns)


class DatabaseFacts:
    """A fact table stored in a SQL database. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, database: Database, name: str = "observations"
    ):
        if not (name.isascii() and name.isidentifier()):
            raise ValueError(f"Not a plain table name: {name!r}")
        self.spark = spark
        self.database = database
        self.name = name

    def exists(self) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name.lower()
            )
            return metadata.getTables(None, connection.getSchema(), name, None).next()

    def create_if_absent(
        self, facts_df: DataFrame | None = None, unique_key: bool = True
    ) -> None:
        """Create the table if it does not exist, optionally populating it from ``facts_df``.

        The table is built under a staging name and renamed once complete. ``unique_key`` adds the unique index
        that upserts require; read-only copies can omit it.
        """
        if self.exists():
            return
        facts_df = (
            self.spark.range(0).to(OBSERVATIONS) if facts_df is None else facts_df
        )
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if self.database.is_derby
            else "ALTER TABLE {} RENAME TO {}"
        )
        with self._staged(
            facts_df.select(*OBSERVATIONS.names), facts_df.count()
        ) as staging:
            if unique_key:
                self._execute(
                    f"CREATE UNIQUE INDEX {staging}_key ON {staging} ({_format_columns(UNIQUE_KEY)})"
                )
            self._execute(rename_sql.format(staging, self.name))

    def read(self) -> DataFrame:
        """Read the full table in parallel, partitioned by ``observation_id`` to avoid skew from large entities."""
        low, high = self._numbers(
            f'SELECT MIN("observation_id"), MAX("observation_id") FROM {self.name}'
        )
        properties = {
            **self.database.properties(),
            "fetchsize": str(ROWS_PER_MESSAGE),
            "preferTimestampNTZ": "true",
        }
        return self.spark.read.jdbc(
            self.database.url,
            self.name,
            "observation_id",
            low,
            high,
            self.database.readers,
            properties=properties,
        ).select(*OBSERVATIONS.names)

    def upsert(self, updates_df: DataFrame, run_at: datetime | None = None) -> int:
        """Upsert ``updates_df`` into the table and return the number of rows submitted.

        Executors load a staging table, which the database then merges. All rows for an (entity, series) pair
        share a transaction, so each series is committed atomically.
        """
        (max_id,) = self._numbers(f'SELECT MAX("observation_id") FROM {self.name}')
        source_df = build_fact_inserts(updates_df, max_id, run_at or utc_now()).select(
            *OBSERVATIONS.names,
            F.pmod(F.hash(*ENTITY_SERIES_KEY), PAIR_BUCKETS).alias("bucket"),
        )
        with cached(source_df), self._staged(
            source_df, row_count := source_df.count()
        ) as staging:
            buckets_per_txn = math.ceil(
                PAIR_BUCKETS / max(1, row_count / ROWS_PER_TRANSACTION)
            )
            if buckets_per_txn < PAIR_BUCKETS:
                self._execute(f'CREATE INDEX {staging}_bucket ON {staging} ("bucket")')
            for first_bucket in range(0, PAIR_BUCKETS, buckets_per_txn):
                self._execute(
                    self._merge_statement(
                        staging, first_bucket, first_bucket + buckets_per_txn - 1
                    )
                )
        return row_count

    def _merge_statement(
        self, staging: str, first_bucket: int, last_bucket: int
    ) -> str:
        bucket_filter = f'delivered."bucket" BETWEEN {first_bucket} AND {last_bucket}'
        # Derby requires a base table as the MERGE source, so the WHEN clauses also apply the bucket filter.
        source = (
            staging
            if self.database.is_derby
            else f"(SELECT * FROM {staging} delivered WHERE {bucket_filter})"
        )
        return f"""
            MERGE INTO {self.name} stored USING {source} delivered
            ON {_format_columns(UNIQUE_KEY, 'stored."{0}" = delivered."{0}"', " AND ")}
            WHEN MATCHED AND {bucket_filter}
                THEN UPDATE SET {_format_columns(["value", "updated_at"], '"{0}" = delivered."{0}"')}
            WHEN NOT MATCHED AND {bucket_filter}
                THEN INSERT ({_format_columns(TABLE_COLUMNS)}) VALUES ({_format_columns(TABLE_COLUMNS, 'delivered."{0}"')})"""

    @contextmanager
    def _staged(self, df: DataFrame, row_count: int) -> Iterator[str]:
        """Yield the name of a new staging table containing each row of ``df`` exactly once."""
        df = df.withColumn("id_length", F.length("series_id"))
        options = {
            "batchsize": ROWS_PER_MESSAGE,
            "numPartitions": self.database.writers,
        }
        with ExitStack() as stack:
            staging = stack.enter_context(self._scratch_table(df.columns))
            df.write.options(**options).jdbc(
                self.database.url, staging, "append", self.database.properties()
            )
            # Deduplicate if needed: a task that fails just after committing is retried and inserts its rows again.
            if self._numbers(f"SELECT COUNT(*) FROM {staging}") != [row_count]:
                raw_staging, staging = staging, stack.enter_context(
                    self._scratch_table(df.columns)
                )
                self._execute(
                    f"INSERT INTO {staging} SELECT DISTINCT * FROM {raw_staging}"
                )
            yield staging

    @contextmanager
    def _scratch_table(self, columns: list[str]) -> Iterator[str]:
        """Create an empty table, yield its name, and drop it on exit unless it has been renamed."""
        name = f"staging_{uuid.uuid4().hex}"
        column_definitions = ", ".join(
            f'"{column}" {COLUMN_TYPES[column]}' for column in columns
        )
        self._execute(f"CREATE TABLE {name} ({column_definitions})")
        try:
            yield name
        finally:
            if DatabaseFacts(self.spark, self.database, name).exists():
                self._execute(f"DROP TABLE {name}")

    @contextmanager
    def _connection(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.database.properties().items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.database.url, properties)
        try:
            yield connection
        finally:
            connection.close()

    def _execute(self, statement: str) -> None:
        """Execute a SQL statement in its own transaction."""
        with self._connection() as connection:
            connection.createStatement().execute(statement)

    def _numbers(self, query: str) -> list[int]:
        """Run an aggregate query and return its single row as integers, with nulls mapped to 0."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return [
                result_set.getLong(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]
