import pytest

from seriesflow import cli
from seriesflow.sources.service import LiveService
from tests.builders import collect_sorted


@pytest.fixture
def run(store):
    return lambda command, *args: cli.main([command, "--store", store.root, *args])


def test_daily_workflow_end_to_end(run, store, sample_dir, capsys):
    run("setup", "--inputs", sample_dir, "--adopt")
    initial_count = store.facts.read().count()
    for command in ("extract", "load", "load-history", "upsert", "revise", "restore"):
        run(command, "--inputs", sample_dir)
    run("stream", "releases", "--inputs", sample_dir)
    run("stream", "health", "--landing", f"{store.root}/landing")
    pre_compaction_rows = collect_sorted(store.facts.read())
    run("compact")
    run("dashboard", "--from", "2000")

    assert len(pre_compaction_rows) > initial_count
    assert (
        len({row[0] for row in pre_compaction_rows})
        == len({row[1:4] for row in pre_compaction_rows})
        == len(pre_compaction_rows)
    )
    assert collect_sorted(store.facts.read()) == pre_compaction_rows
    assert collect_sorted(store.wide.read().drop("cpi_index")) == collect_sorted(
        store.view()
    )
    assert "000001-whole" in capsys.readouterr().out


def test_load_without_inputs_fetches_headline_series_for_one_entity(
    run, store, monkeypatch
):
    def fake_get(url, timeout):
        return 200, '{"observations": [{"date": "2020-01-01", "value": "1"}]}'

    # The API key and URL are dummy values, and no network request is made.
    monkeypatch.setenv(cli.API_KEY_VARIABLE, "made-up")
    monkeypatch.setattr(
        cli, "LiveService", lambda *args: LiveService(*args, get=fake_get)
    )
    run("load", "--url", "https://figures.example/series", "--connections", "1")
    assert collect_sorted(
        store.view(), "entity_id", "fed_funds_rate", "unemployment", "is_recession"
    ) == [(1, 1, 1, 1)]
    assert store.dimension.read().count() == 4


def test_named_query_writes_parquet_output(spark, sample_dir, tmp_path):
    cli.main(
        [
            "query",
            "slider_extent",
            "--inputs",
            sample_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0


def test_missing_settings_exit_with_error_message(run, monkeypatch):
    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match="needs --inputs"):
        run("revise")
    with pytest.raises(SystemExit, match=cli.API_KEY_VARIABLE):
        run("extract", "--url", "https://figures.example/series")
