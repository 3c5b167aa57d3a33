import random
import shutil
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from seriesflow.runtime import ROWS_PER_TASK_SETTING
from seriesflow.schemas import build_schema
from seriesflow.sources import files
from seriesflow.sources.datasets import BUCKETS_SETTING, Dataset, KeyedTable
from tests.builders import DataFrameFactory, collect_sorted
from tests.plans import capture_plans

SCHEMA = build_schema(key=LongType(), value=LongType())


def make_keyed_table(spark, path: Path) -> KeyedTable:
    return KeyedTable(
        spark, path / "table", SCHEMA, ["key"], periods={"tens": "key div 10"}
    )


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return make_keyed_table(spark, tmp_path)


def read_with_duckdb(table: KeyedTable) -> list[tuple]:
    return duckdb.sql(
        f"SELECT key, value FROM '{table.path}/**/*.parquet' ORDER BY key"
    ).fetchall()


def list_data_files(table: KeyedTable) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


def test_replace_supersedes_previous_version_at_same_path(spark, tmp_path):
    dataset = Dataset(spark, tmp_path / "result")
    with pytest.raises(FileNotFoundError):
        dataset.read()
    dataset.replace(spark.range(3))
    assert dataset.replace(spark.range(1)).row_count == 1
    assert (
        collect_sorted(dataset.read())
        == collect_sorted(spark.read.parquet(str(tmp_path / "result")))
        == [(0,)]
    )
    assert [Path(version_dir).name for version_dir in dataset.superseded()] == [
        "000001-whole"
    ]
    assert spark.read.parquet(f"{dataset.last_write().path}/replaced").count() == 3


def test_replace_rejects_unmanaged_directory(spark, tmp_path):
    (tmp_path / "result").mkdir()
    with pytest.raises(FileExistsError):
        Dataset(spark, tmp_path / "result").replace(spark.range(1))


def test_spark_and_duckdb_reads_match_dict_model_across_rebucketing(spark, tmp_path):
    session = spark.newSession()
    table = make_keyed_table(session, tmp_path)
    frames = DataFrameFactory(session)
    rng, expected = random.Random(3), {}
    table.create_if_absent()
    assert read_with_duckdb(table) == []
    session.conf.set(BUCKETS_SETTING, "3")
    for step in range(8):
        rows = {rng.randrange(30): rng.choice([None, step]) for _ in range(6)}
        if step % 3 == 0:
            table.add_absent(frames.of(SCHEMA, [*rows.items()] * 2))
            expected = rows | expected
        else:
            table.upsert(frames.of(SCHEMA, rows.items()))
            expected |= rows
        if step == 4:
            table.compact()
        assert (
            collect_sorted(table.read())
            == read_with_duckdb(table)
            == sorted(expected.items())
        )
        assert len(list(Path(table.path).glob("bucket=*"))) == (3 if step >= 4 else 1)


def test_upsert_rewrites_only_affected_partitions_and_append_rewrites_none(
    frames, table
):
    table.replace(frames.of(SCHEMA, [(1, 1), (2, 2), (11, 11), (21, 21)]))
    original_files = list_data_files(table)
    table.append(frames.of(SCHEMA, [(3, 3)]))
    assert original_files < list_data_files(table)
    table.upsert(frames.of(SCHEMA, [(11, None)]))
    assert {path.parent.name for path in original_files - list_data_files(table)} == {
        "tens=1"
    }


def test_failed_write_leaves_table_unchanged_and_writable(frames, table):
    table.replace(frames.of(SCHEMA, [(1, 1), (2, 2)]))
    failing_df = (
        frames.of(SCHEMA, [(1, 10), (2, 20)])
        .repartition(2)
        .filter(F.assert_true(F.col("key") == 1).isNull())
    )
    with pytest.raises(Exception, match="is not true"):
        table.upsert(failing_df)
    assert collect_sorted(table.read()) == [(1, 1), (2, 2)]
    table.upsert(frames.of(SCHEMA, [(2, 200)]))
    assert collect_sorted(table.read()) == [(1, 1), (2, 200)]


@pytest.mark.parametrize(
    ("method", "renames_done"),
    [("upsert", 0), ("upsert", 1), ("upsert", 2), ("replace", 1), ("add_absent", 1)],
)
def test_write_interrupted_between_renames_loses_no_rows(
    frames, table, monkeypatch, method, renames_done
):
    existing = {1: 1, 2: 2, 11: 11}
    updates = {1: 0, 3: 3, 21: 21}
    expected = {
        "upsert": existing | updates,
        "replace": updates,
        "add_absent": updates | existing,
    }[method]
    table.replace(frames.of(SCHEMA, existing.items()))
    allowed_renames = [files.rename] * renames_done
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, "rename", lambda *args: allowed_renames.pop()(*args))
        getattr(table, method)(frames.of(SCHEMA, updates.items()))
    assert collect_sorted(table.read()) == sorted(expected.items())

    table.upsert(frames.of(SCHEMA, [(4, 4)]))
    assert read_with_duckdb(table) == sorted((expected | {4: 4}).items())


def test_initial_rows_are_materialized_on_first_write(frames, table):
    table.start_from(frames.of(SCHEMA, [(1, 1), (12, 2)]))
    table.create_if_absent()
    assert collect_sorted(table.read()) == [(1, 1), (12, 2)]
    table.upsert(frames.of(SCHEMA, [(12, None)]))
    assert (
        collect_sorted(table.read()) == read_with_duckdb(table) == [(1, 1), (12, None)]
    )


def test_changed_since_returns_changes_unless_rows_may_have_been_deleted(frames, table):
    table.replace(frames.of(SCHEMA, [(1, 1), (2, 2)]))
    table.upsert(frames.of(SCHEMA, [(1, 5)]))
    table.append(frames.of(SCHEMA, [(3, 3)]))
    assert table.changed_since(0) is None
    assert collect_sorted(table.changed_since(1)) == [(1, 5), (3, 3)]

    for version_dir in table.superseded():
        shutil.rmtree(version_dir)
    assert table.changed_since(1) is None
    assert collect_sorted(table.changed_since(2)) == [(3, 3)]
    assert collect_sorted(table.read()) == [(1, 5), (2, 2), (3, 3)]


def test_non_broadcast_upsert_shuffles_once_with_bounded_task_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_TASK_SETTING, "100")
    table = KeyedTable(session, tmp_path / "table", SCHEMA, ["key"])
    frames = DataFrameFactory(session)
    existing = dict.fromkeys(range(600), 1)
    updates = dict.fromkeys(range(500, 700), 2)
    table.replace(frames.of(SCHEMA, existing.items()))
    _, plans = capture_plans(
        session, lambda: table.upsert(frames.of(SCHEMA, updates.items()))
    )
    (write_plan,) = [
        plan.partition("== Initial Plan ==")[0]
        for plan in plans
        if "WriteFiles" in plan
    ]
    assert write_plan.count("Exchange") == 1 and "Join" not in write_plan
    assert all(
        len(duckdb.read_parquet(str(path))) <= 200 for path in list_data_files(table)
    )
    assert read_with_duckdb(table) == sorted((existing | updates).items())


def test_upsert_replaces_only_rows_with_matching_keys(spark, frames, tmp_path):
    table = KeyedTable(spark, tmp_path / "table", SCHEMA, ["key"])
    table.start_from(frames.of(SCHEMA, [(None, 0), (1, 1), (1, 2), (2, 3), (2, 4)]))
    table.upsert(frames.of(SCHEMA, [(None, 5), (2, 6)]))
    assert collect_sorted(table.read()) == [
        (None, 0),
        (None, 5),
        (1, 1),
        (1, 2),
        (2, 6),
    ]
