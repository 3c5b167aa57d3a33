"""Database tests that run against an embedded, in-process database. No server is required."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from seriesflow.jobs.derived import sync_database
from seriesflow.schemas import FACT_KEY
from seriesflow.sources import database
from seriesflow.sources.database import Database, DatabaseFacts
from tests.builders import LOADED_AT, decimal, month, monthly, collect_sorted

RUN_AT = datetime(2026, 2, 1)


@pytest.fixture
def table(spark) -> DatabaseFacts:
    return DatabaseFacts(spark, Database.embedded(spark))


def test_round_trip_preserves_ids_dates_and_decimals(frames, table):
    series_ids = ["A", "A ", " A", "a", "", "Ünï\U0001f4c8", "o'c\"k,\n"]
    edge_case_rows = [
        (2**40, series_id, date(1950, 1, 1), "-99999999.9999")
        for series_id in series_ids
    ]
    facts = frames.facts(edge_case_rows + monthly("B", [None]))
    table.create_if_absent(facts)
    table.create_if_absent(facts)
    assert table.read().dtypes == facts.dtypes
    assert collect_sorted(table.read()) == collect_sorted(facts)


def test_upsert_matches_ids_exactly_and_sets_updated_at(frames, table):
    table.create_if_absent(frames.facts(monthly("A", [1, 2, 3])))
    updates_df = frames.delivery(
        [(1, "A", month(1), 2), (1, "A", month(2), None), (1, "A ", month(0), 0.0001)]
    )
    for _ in range(2):
        assert table.upsert(updates_df, RUN_AT) == 3
        assert collect_sorted(
            table.read(), "series_id", "obs_date", "value", "loaded_at", "updated_at"
        ) == [
            ("A", month(0), 1, LOADED_AT, LOADED_AT),
            ("A", month(1), 2, LOADED_AT, RUN_AT),
            ("A", month(2), None, LOADED_AT, RUN_AT),
            ("A ", month(0), decimal(0.0001), RUN_AT, RUN_AT),
        ]
    assert table.read().select("observation_id").distinct().count() == 4


def test_upsert_interrupted_between_transactions_is_atomic_per_series(
    frames, table, monkeypatch
):
    monkeypatch.setattr(database, "ROWS_PER_TRANSACTION", 50)
    rows = [row for entity_id in range(30) for row in monthly("A", range(5), entity_id)]
    table.create_if_absent()
    original_merge_statement = DatabaseFacts._merge_statement

    def fail_after_first_transaction(self, staging, first_bucket, last_bucket):
        if first_bucket > 0:
            raise InterruptedError
        return original_merge_statement(self, staging, first_bucket, last_bucket)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatabaseFacts, "_merge_statement", fail_after_first_transaction)
        table.upsert(frames.delivery(rows))
    row_counts = collect_sorted(table.read().groupBy("entity_id").count(), "count")
    assert 0 < len(row_counts) < 30 and set(row_counts) == {(5,)}

    table.upsert(frames.delivery(rows))
    assert collect_sorted(table.read(), *FACT_KEY, "value") == rows


def test_upsert_deduplicates_rows_from_retried_tasks(frames, table, monkeypatch):
    write_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda *args: [write_jdbc(*args), write_jdbc(*args)]
    )
    table.create_if_absent(frames.facts(monthly("A", [1])))
    table.upsert(frames.delivery(monthly("A", [None, 2])))
    assert collect_sorted(table.read(), *FACT_KEY, "value") == monthly("A", [None, 2])


@pytest.mark.usefixtures("ready_store")
def test_sync_database_writes_only_changed_rows(frames, store, table):
    store.insert(frames.delivery(monthly("A", [1, 2])), RUN_AT)
    sync_database(store, table)
    store.upsert(frames.delivery(monthly("A", [0, None, 3])[1:]))
    sync_database(store, table)
    assert collect_sorted(table.read(), *FACT_KEY, "value") == monthly(
        "A", [1, None, 3]
    )
    assert [
        updated_at == RUN_AT
        for _, updated_at in collect_sorted(table.read(), "obs_date", "updated_at")
    ] == [True, False, False]


def test_reads_settings_from_session_conf_and_password_from_env(spark, monkeypatch):
    session = spark.newSession()
    with pytest.raises(ValueError, match=database.URL_SETTING):
        Database.from_settings(session)

    # The URL and credentials are dummy values; no connection is opened.
    session.conf.set(database.URL_SETTING, "jdbc:postgresql://db.example/facts")
    session.conf.set("spark.seriesflow.jdbc.user", "loader")
    monkeypatch.setenv(database.PASSWORD_VARIABLE, "made-up")
    db = Database.from_settings(session)
    assert db.properties() == {
        "user": "loader",
        "password": "made-up",
        "sslmode": "require",
    }
    assert "made-up" not in repr(db)


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError):
        DatabaseFacts(spark, Database("jdbc:derby:unused"), "facts; DROP TABLE facts")
