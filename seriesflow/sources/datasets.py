"""Output datasets stored at fixed paths, as plain directories that any tool can read.

Each write is staged in a numbered directory under ``_writes``, next to the dataset, and takes effect when its commit
marker is written. The staged directories or files are then renamed into place. If a job fails before the commit, the
dataset is unchanged; if it fails afterwards, the next writer completes the renames. Replaced data is archived in the
write's directory and never deleted. Concurrent writes to the same dataset are not supported.
"""

import posixpath
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from seriesflow.runtime import cached, compute_partition_count
from seriesflow.sources import files

BUCKETS_SETTING = "spark.seriesflow.buckets"

# Write kinds: full overwrite, partition overwrite and file append.
WHOLE = "whole"
PARTITIONS = "partitions"
FILES = "files"
WRITE_NAME_PATTERN = re.compile(rf"(\d+)-({WHOLE}|{PARTITIONS}|{FILES})")


@dataclass(frozen=True, order=True)
class StagedWrite:
    number: int
    kind: str
    path: str

    @property
    def staged(self) -> str:
        return f"{self.path}/staged"


@dataclass(frozen=True)
class WriteResult:
    """The ``rows`` written to ``path`` by write ``number``. The DataFrame is valid only until the next write."""

    number: int
    path: str
    rows: DataFrame

    @cached_property
    def row_count(self) -> int:
        return self.rows.count()

    def __str__(self) -> str:
        return f"{self.row_count:,} rows in {self.path}"


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance partitions left sparse by a filter to avoid writing many small files."""
    return df.hint("rebalance")


class Dataset:
    """A dataset that is fully overwritten by each write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        **options: str,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.file_format = file_format
        self.options = options
        self._journal = posixpath.join(
            posixpath.dirname(self.path), "_writes", posixpath.basename(self.path)
        )

    def exists(self) -> bool:
        return self.last_write() is not None

    def replace(self, df: DataFrame) -> WriteResult:
        write = self._begin(WHOLE)
        df.write.format(self.file_format).options(**self.options).save(write.staged)
        self._commit(write)
        return WriteResult(
            write.number, self.path, self._reader().schema(df.schema).load(self.path)
        )

    def read(self) -> DataFrame:
        """Read the current data. Call again after a write, which may have replaced the underlying files."""
        return self._reader().load(self._locations())

    def last_write(self) -> StagedWrite | None:
        return next(
            (
                write
                for write in reversed(self._writes())
                if self._is_marked(write, "_COMMITTED")
            ),
            None,
        )

    def superseded(self) -> list[str]:
        """Return the directories of superseded writes, which a retention policy may delete."""
        latest = self.last_write()
        return [write.path for write in self._writes() if latest and write < latest]

    def _writes(self) -> list[StagedWrite]:
        matches = filter(
            None,
            map(
                WRITE_NAME_PATTERN.fullmatch,
                files.list_names(self.spark, self._journal),
            ),
        )
        return sorted(
            StagedWrite(int(match[1]), match[2], f"{self._journal}/{match[0]}")
            for match in matches
        )

    def _is_marked(self, write: StagedWrite, marker: str) -> bool:
        return files.exists(self.spark, f"{write.path}/{marker}")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.file_format).options(
            recursiveFileLookup="true", **self.options
        )

    def _units(self, root: str, kind: str) -> list[str]:
        """List the paths that this kind of write renames, as suffixes to append to ``root``."""
        return files.list_paths_at_depth(self.spark, root, 0)

    def _locations(self) -> list[str]:
        """Return the paths to read. While renames are pending, staged paths override the ones they replace."""
        latest = self.last_write()
        if latest is None:
            raise FileNotFoundError(
                f"No complete result has been written to {self.path}"
            )
        if self._is_marked(latest, "_IN_PLACE"):
            return [self.path]
        roots = {
            suffix: root
            for root in (self.path, latest.staged)
            for suffix in self._units(root, latest.kind)
        }
        return [root + suffix for suffix, root in roots.items()]

    def finish_renames(self) -> None:
        """Complete a committed write's pending renames. Jobs call this before reading data they will modify."""
        write = self.last_write()
        if write is None or self._is_marked(write, "_IN_PLACE"):
            return
        for suffix in self._units(write.staged, write.kind):
            if files.exists(self.spark, self.path + suffix):
                files.rename(
                    self.spark, self.path + suffix, f"{write.path}/replaced{suffix}"
                )
            files.rename(self.spark, write.staged + suffix, self.path + suffix)
        files.write_text(self.spark, f"{write.path}/_IN_PLACE", "")

    def _begin(self, kind: str) -> StagedWrite:
        if files.exists(self.spark, self.path) and not self.exists():
            raise FileExistsError(
                f"{self.path} holds something that this library did not write"
            )
        self.finish_renames()
        write_no = max((write.number for write in self._writes()), default=0) + 1
        return StagedWrite(write_no, kind, f"{self._journal}/{write_no:06d}-{kind}")

    def _commit(self, write: StagedWrite) -> None:
        files.write_text(self.spark, f"{write.path}/_COMMITTED", "")
        self.finish_renames()


class KeyedTable(Dataset):
    """A partitioned Parquet table with one row per ``key``. Upserts rewrite only the affected partitions.

    Data is partitioned by ``bucket``, a hash of the ``spread_by`` columns, and then by the integer ``periods``, such
    as the year. A key's ``spread_by`` and period values must never change. The bucket count is read from
    ``spark.seriesflow.buckets`` on each full overwrite. ``write_no`` records which write last set each row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: list[str],
        spread_by: Sequence[str] = (),
        periods: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path)
        self.schema, self.key = schema, key
        self.spread_by = spread_by or key
        self.periods = periods or {}
        self._stored_schema = StructType(
            [*schema, StructField("write_no", IntegerType())]
        )
        self._initial: DataFrame | None = None

    def start_from(self, df: DataFrame) -> None:
        """Use ``df`` as seed data until the table is written. The seed and first change are written in one pass."""
        self._initial = self._numbered(df, 0)

    def create_if_absent(self) -> None:
        """Complete pending renames if the table exists; otherwise create it empty unless it has seed data."""
        if self.exists():
            self.finish_renames()
        elif self._initial is None:
            self.replace(self.spark.range(0))

    def read(self) -> DataFrame:
        return self.read_numbered().drop("write_no")

    def read_numbered(self) -> DataFrame:
        """Read the table, including the ``write_no`` column."""
        return (
            self._initial
            if self._initial is not None and not self.exists()
            else super().read()
        )

    def changed_since(self, write_no: int) -> DataFrame | None:
        """Return rows written after ``write_no``, or None if the table may have been fully overwritten since."""
        newer = [write for write in self._writes() if write.number > write_no]
        if newer and (
            len(newer) < newer[-1].number - write_no
            or any(write.kind == WHOLE for write in newer)
        ):
            return None
        return (
            self.read_numbered().filter(F.col("write_no") > write_no).drop("write_no")
        )

    def replace(self, df: DataFrame) -> WriteResult:
        write = self._begin(WHOLE)
        return self._stage_and_commit(
            write, self._placed(write, self._numbered(df, write.number))
        )

    def compact(self) -> WriteResult:
        """Rewrite the table to compact appended files and apply the configured bucket count."""
        self.finish_renames()
        return self.replace(self.read())

    def append(self, df: DataFrame) -> WriteResult:
        """Append rows as new files. Their keys must not already exist in the table."""
        write = self._begin(FILES if self.exists() else WHOLE)
        new_df = self._numbered(df, write.number)
        staged_df = (
            new_df.union(self.read_numbered()) if write.kind == WHOLE else new_df
        )
        return self._stage_and_commit(write, self._placed(write, staged_df))

    def add_absent(self, df: DataFrame, within: Column | None = None) -> WriteResult:
        """Insert one row for each key not already in the table. ``within`` limits which stored rows are checked."""
        self.finish_renames()
        table_df = self.read() if within is None else self.read().filter(within)
        return self.append(
            df.select(*self.schema.names)
            .dropDuplicates(self.key)
            .join(table_df, self.key, "left_anti")
        )

    def upsert(self, df: DataFrame) -> WriteResult:
        """Insert or replace rows by key. Keys must be unique within ``df``."""
        write = self._begin(PARTITIONS if self.exists() else WHOLE)
        with cached(self._numbered(df, write.number)) as updates_df:
            table_df = (
                self.read_numbered()
                if write.kind == WHOLE
                else self._touched_partitions(write, updates_df)
            )
            return self._stage_and_commit(
                write, self._merged(write, updates_df.unionByName(table_df))
            )

    def _touched_partitions(
        self, write: StagedWrite, updates_df: DataFrame
    ) -> DataFrame:
        """Read the affected partitions. Their count is bounded by buckets and periods, so the collect is safe."""
        partitions = updates_df.select(*self._partitioning(write)).distinct().collect()
        paths = {
            "".join(f"/{name}={value}" for name, value in row.asDict().items())
            for row in partitions
        }
        return self._reader().load(
            [
                self.path + path
                for path in paths
                if files.exists(self.spark, self.path + path)
            ]
        )

    def _placed(self, write: StagedWrite, df: DataFrame) -> DataFrame:
        """Add the partition columns, then rebalance and sort the rows for writing."""
        columns = ["bucket", *self.periods]
        partitioned_df = df.select(
            *self._stored_schema.names, *self._partitioning(write)
        ).hint("rebalance", *columns)
        return partitioned_df.sortWithinPartitions(*columns, *self.spread_by)

    def _merged(self, write: StagedWrite, df: DataFrame) -> DataFrame:
        """Partition rows like ``_placed`` and drop those this write replaces. As in a join, null keys never match.

        A single shuffle and sort handles both key matching and file layout, regardless of the size of the update.
        """
        range_columns = ["bucket", *self.periods, *self.spread_by]
        key_window = Window.partitionBy(
            *dict.fromkeys([*range_columns, *self.key])
        ).orderBy(F.desc("write_no"))
        latest_write_no = F.first("write_no").over(
            key_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        is_replaced = (latest_write_no == write.number) & (
            F.col("write_no") != write.number
        )
        for column in self.key:
            is_replaced &= F.isnotnull(column)
        return (
            df.select(*self._stored_schema.names, *self._partitioning(write))
            .repartitionByRange(compute_partition_count(df), *range_columns)
            .withColumn("is_replaced", is_replaced)
            .filter("NOT is_replaced")
            .drop("is_replaced")
        )

    def _stage_and_commit(
        self, write: StagedWrite, partitioned_df: DataFrame
    ) -> WriteResult:
        partition_columns = ["bucket", *self.periods]
        partitioned_df.write.partitionBy(*partition_columns).parquet(
            write.staged, compression="zstd"
        )
        if write.kind == WHOLE:
            files.write_text(
                self.spark, f"{write.staged}/_BUCKETS", str(self._buckets(write))
            )
            if not files.list_paths_at_depth(self.spark, write.staged, 1):
                # Other tools need at least one file to infer the schema.
                empty_df = self.spark.range(0).to(self._stored_schema)
                empty_df.write.parquet(
                    write.staged
                    + "".join(f"/{column}=0" for column in partition_columns)
                )
        self._commit(write)
        written_df = self.read_numbered().filter(F.col("write_no") == write.number)
        return WriteResult(write.number, self.path, written_df.drop("write_no"))

    def _buckets(self, write: StagedWrite) -> int:
        if write.kind == WHOLE:
            return int(self.spark.conf.get(BUCKETS_SETTING, "1"))
        return int(files.read_text(self.spark, f"{self.path}/_BUCKETS"))

    def _partitioning(self, write: StagedWrite) -> list[Column]:
        bucket = F.pmod(F.xxhash64(*self.spread_by), self._buckets(write)).alias(
            "bucket"
        )
        return [
            bucket,
            *[
                F.expr(period_expr).alias(name)
                for name, period_expr in self.periods.items()
            ],
        ]

    def _numbered(self, df: DataFrame, write_no: int) -> DataFrame:
        return df.withColumn("write_no", F.lit(write_no)).to(self._stored_schema)

    def _reader(self) -> DataFrameReader:
        return super()._reader().schema(self._stored_schema)

    def _units(self, root: str, kind: str) -> list[str]:
        depth = 1 + len(self.periods)
        return files.list_paths_at_depth(
            self.spark, root, {WHOLE: 0, PARTITIONS: depth, FILES: depth + 1}[kind]
        )
