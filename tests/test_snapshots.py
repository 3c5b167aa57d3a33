from pathlib import Path

import pytest

from seriesflow.jobs import snapshots
from seriesflow.schemas import FACT_KEY, SNAPSHOT_FILES
from seriesflow.sources.snapshots import read_snapshot_files
from tests.builders import LOADED_AT, decimal, month, monthly, collect_sorted


def make_snapshot_files_df(frames, *contents: str):
    return frames.of(
        SNAPSHOT_FILES,
        [(entity_id, LOADED_AT, text) for entity_id, text in enumerate(contents, 1)],
    )


@pytest.mark.usefixtures("ready_store")
def test_export_overwrites_previous_snapshot_with_date_sorted_csv(frames, store):
    store.insert(frames.delivery(monthly("UNRATE", [9, 9, 9])))
    snapshots.export_snapshot(store)
    store.upsert(
        frames.delivery(
            monthly("UNRATE", [4.2, None, 4.4])[::-1] + monthly("USREC", [1])
        )
    )
    export = snapshots.export_snapshot(store)

    text = max(
        (path.read_text() for path in Path(store.root, "snapshot").glob("*.csv")),
        key=len,
    )
    assert text.splitlines() == [
        "entity_id,obs_date,cpi_index,fed_funds_rate,unemployment,is_recession,cpi_yoy",
        "1,2020-01-01,,,4.2,1.0,",
        "1,2020-02-01,,,,,",
        "1,2020-03-01,,,4.4,,",
    ]
    assert collect_sorted(store.snapshot.read()) == collect_sorted(export.rows)


def test_snapshot_read_fails_on_header_mismatch(frames, store):
    store.create_if_absent()
    export = snapshots.export_snapshot(store)
    reordered_csv = "entity_id,obs_date,unemployment,fed_funds_rate,cpi_index,is_recession,cpi_yoy\n1,2020-01-01,1,2,3,0,4\n"
    Path(export.path, "edited.csv").write_text(reordered_csv)
    with pytest.raises(Exception, match="header does not conform"):
        store.snapshot.read().collect()


def test_scan_resolves_columns_by_name_and_reports_dropped_lines_and_columns(
    frames, store
):
    files = make_snapshot_files_df(
        frames,
        'note,"unemployment",obs_date\r\n"a,b",4.,2020-01-01\r\n\r\nx,5,total\r\n',
        "",
    )
    assert collect_sorted(snapshots.scan_snapshots(store, files)) == [
        (1, month(0), None, None, 4.0, None, None)
    ]
    assert collect_sorted(store.report("dropped_snapshot_lines").read()) == [
        (1, 4, "x,5,total")
    ]
    assert collect_sorted(
        store.report("snapshot_headers").read(), "entity_id", "unknown_columns"
    ) == [(1, ["note"]), (2, [])]


@pytest.mark.usefixtures("ready_store")
def test_restore_is_insert_only_and_idempotent(frames, store):
    store.insert(frames.delivery(monthly("UNRATE", [None])))
    files = make_snapshot_files_df(
        frames,
        "obs_date,unemployment\n2020-01-01,1\n2020-02-01,2.00005\n2020-02-01,1e9\n2020-02-01,1",
    )
    assert snapshots.restore_snapshots(store, files).written.row_count == 1
    assert snapshots.restore_snapshots(store, files).written.row_count == 0
    assert collect_sorted(store.facts.read(), *FACT_KEY, "value") == monthly(
        "UNRATE", [None, decimal(2.0001)]
    )


def test_snapshot_filename_must_be_entity_id(spark, tmp_path):
    (tmp_path / "7.csv").write_text("obs_date\n2020-01-01\n")
    assert collect_sorted(
        read_snapshot_files(spark, str(tmp_path)), "entity_id", "content"
    ) == [(7, "obs_date\n2020-01-01\n")]
    (tmp_path / "latest.csv").write_text("obs_date\n")
    with pytest.raises(Exception, match="must be named"):
        read_snapshot_files(spark, str(tmp_path)).collect()
