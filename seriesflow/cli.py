"""The command line: ``python -m seriesflow <command>``."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from seriesflow.domain import DEFAULT_YEAR_FROM
from seriesflow.jobs import backtests, loads, snapshots, staged
from seriesflow.jobs.dashboard import refresh_dashboard
from seriesflow.jobs.derived import sync_database
from seriesflow.jobs.extract import extract, read_landed_responses
from seriesflow.jobs.setup import set_up_store
from seriesflow.operators.indicators import indicator_view, build_snapshot_preview
from seriesflow.plans.lookup import discover_queries
from seriesflow.session import build_session
from seriesflow.sources.database import Database, DatabaseFacts
from seriesflow.sources.defaults import build_default_catalog, build_default_rules
from seriesflow.sources.inputs import Inputs
from seriesflow.sources.service import LiveService, RecordedService
from seriesflow.sources.snapshots import read_snapshot_files
from seriesflow.sources.store import Store
from seriesflow.streaming import releases as release_streams
from seriesflow.streaming import responses as response_streams

API_KEY_VARIABLE = "SERIESFLOW_API_KEY"


class Commands:
    """One public method per command. Its docstring is the command's help."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options

    def setup(self) -> None:
        """Create the store and add the catalog's new series."""
        if self.options.adopt:
            for table, name in [
                (self._store.facts, "observations"),
                (self._store.dimension, "dim_series"),
            ]:
                if not table.exists():
                    table.replace(self._inputs[name])
        set_up_store(self._store, self._catalog())

    def extract(self) -> None:
        """Request every listed series and land the answers."""
        self._extract(self.options.full_history).groupBy("outcome").count().show()

    def load(self) -> None:
        """Add each series' new dates and export the snapshot."""
        result = loads.load_increment(
            self._store, self._catalog(), self._rules(), self._fresh_responses(False)
        )
        result.report.groupBy("outcome").count().show()
        build_snapshot_preview(self._store.snapshot.read()).show()

    def load_history(self) -> None:
        """Reload every series from 1950, overwriting revised values."""
        result = loads.load_history(
            self._store, self._catalog(), self._fresh_responses(True)
        )
        result.report.groupBy("outcome").count().show()

    def replay(self) -> None:
        """Catch up on a backlog of incremental runs."""
        loads.replay_backlog(self._store, self._responses())

    def rebuild(self) -> None:
        """Replace the facts by what the archived responses say."""
        loads.rebuild_from_archive(self._store, self._responses())

    def upsert(self) -> None:
        """Merge the staged batches into the store, or into a table of the configured database."""
        rows = staged.gate_batches(
            self._store, self._inputs["staged_observations"], self.options.policy
        )
        if self.options.database_table:
            report = self._store.report("rejected_batches")
            staged.upsert_staged_to_database(
                self._database_table(), rows, self._store.dimension.read(), report
            )
        else:
            staged.upsert_staged(self._store, rows)

    def revise(self) -> None:
        """Upsert the staged rows of a look-back window."""
        staged.apply_revisions(
            self._store,
            self._inputs["staged_observations"],
            self.options.lookback_months,
        )

    def restore(self) -> None:
        """Add the values of CSV snapshots that the store lacks."""
        folder = self.options.files
        files = (
            read_snapshot_files(self.spark, folder)
            if folder
            else self._inputs["snapshot_files"]
        )
        snapshots.scan_snapshots(self._store, files)
        snapshots.restore_snapshots(self._store, files)

    def export(self) -> None:
        """Export the CSV snapshot."""
        snapshots.export_snapshot(self._store)

    def publish(self) -> None:
        """Send changed facts to a database table, or publish the indicators as a permanent SQL view."""
        if self.options.database_table:
            sync_database(self._store, self._database_table())
        else:
            self._store.publish_view(self.options.view)

    def dashboard(self) -> None:
        """Write the dashboard's datasets, from the snapshot if the facts cannot be read."""
        store = self._store
        years = (self.options.year_from, self.options.year_to)
        refresh_dashboard(
            self.spark,
            self._view,
            store.snapshot.read,
            f"{store.root}/dashboard",
            *years,
        ).show()

    def backtest(self) -> None:
        """Train the recession and inflation models on the past and test them on what followed."""
        backtests.backtest_recessions(self._store, self.options.cutoff).quality.show()
        backtests.backtest_inflation(self._store, self.options.cutoff).quality.show()

    def stream(self) -> None:
        """Run a streaming job."""
        store = self._store
        interval = self.options.interval
        match self.options.job:
            case "ingest":
                query = response_streams.ingest(
                    store, self._responses(stream=True), self._rules(), interval
                )
            case "health":
                query = response_streams.start_health_stream(
                    store, self._responses(stream=True), interval
                )
            case "releases":
                query = release_streams.start_release_upsert_stream(
                    store, self._releases(), interval=interval
                )
            case _:
                query = release_streams.start_range_alert_stream(
                    store, self._releases(), self._rules(), interval
                )
        query.awaitTermination()

    def compact(self) -> None:
        """Rewrite the store's tables in few files, and print the folders that are no longer needed."""
        tables = self._store.tables()
        for table in tables:
            table.compact()
        for dataset in [*tables, self._store.snapshot]:
            for folder in dataset.superseded():
                print(folder)

    def query(self) -> None:
        """Run a named query on the input folder."""
        result = discover_queries()[self.options.name](self.spark, self._inputs.folder)
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show()

    @cached_property
    def _store(self) -> Store:
        return Store(self.spark, self.options.store)

    @cached_property
    def _inputs(self) -> Inputs:
        if not self.options.inputs:
            raise SystemExit(f"{self.options.command} needs --inputs")
        return Inputs(self.spark, self.options.inputs)

    def _database_table(self) -> DatabaseFacts:
        return DatabaseFacts(
            self.spark, Database.from_settings(self.spark), self.options.database_table
        )

    def _view(self) -> DataFrame:
        return (
            indicator_view(self._database_table().read())
            if self.options.database_table
            else self._store.view()
        )

    def _catalog(self) -> DataFrame:
        if self.options.inputs:
            return self._inputs["series_catalog"]
        return build_default_catalog(self.spark.sql("SELECT 1L AS entity_id"))

    def _rules(self) -> DataFrame:
        return (
            self._inputs["quality_rules"]
            if self.options.inputs
            else build_default_rules(self.spark)
        )

    def _releases(self) -> DataFrame:
        return self._inputs.stream("observation_releases")

    def _responses(self, stream: bool = False) -> DataFrame:
        if self.options.landing:
            return read_landed_responses(self.spark, self.options.landing, stream)
        return (
            self._inputs.stream("api_responses")
            if stream
            else self._inputs["api_responses"]
        )

    def _fresh_responses(self, full_history: bool) -> DataFrame:
        return self._extract(full_history) if self.options.url else self._responses()

    def _extract(self, full_history: bool) -> DataFrame:
        if not self.options.url:
            service = RecordedService(self._inputs["api_responses"])
        elif API_KEY_VARIABLE in os.environ:
            service = LiveService(
                self.options.url, os.environ[API_KEY_VARIABLE], self.options.connections
            )
        else:
            raise SystemExit(f"--url needs the service's key in {API_KEY_VARIABLE}")
        self._store.create_if_absent()
        landing = self.options.landing or f"{self._store.root}/landing"
        return extract(
            self._catalog(), self._store.facts.read(), service, landing, full_history
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="seriesflow", description="Load, check and analyse economic series."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    store = argparse.ArgumentParser(add_help=False)
    store.add_argument("--store", required=True, help="folder of the store")
    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument(
        "--inputs",
        help="folder of input tables; without it, entity 1 loads the headline series",
    )
    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument(
        "--landing",
        help="folder of landed answers, used instead of the table api_responses",
    )
    service = argparse.ArgumentParser(add_help=False)
    service.add_argument(
        "--url",
        help=f"address of the live service; its key is read from {API_KEY_VARIABLE}",
    )
    service.add_argument(
        "--connections", type=int, default=8, help="most requests in flight"
    )

    def command(
        method: Callable[[Commands], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, parents=parents, help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(run=method)
        return subparser

    setup = command(Commands.setup, store, inputs)
    setup.add_argument(
        "--adopt",
        action="store_true",
        help="copy in the input's observations and dim_series",
    )
    extraction = command(Commands.extract, store, inputs, landing, service)
    extraction.add_argument(
        "--full-history", action="store_true", help="request from 1950"
    )
    command(Commands.load, store, inputs, landing, service)
    command(Commands.load_history, store, inputs, landing, service)
    command(Commands.replay, store, inputs, landing)
    command(Commands.rebuild, store, inputs, landing)
    upsert = command(Commands.upsert, store, inputs)
    upsert.add_argument(
        "--policy",
        choices=["warn", "skip"],
        default="warn",
        help="for batches that fail checks",
    )
    upsert.add_argument(
        "--database-table", help="merge into this table of the configured database"
    )
    revise = command(Commands.revise, store, inputs)
    revise.add_argument("--lookback-months", type=int, default=12)
    restore = command(Commands.restore, store, inputs)
    restore.add_argument(
        "--files",
        help="folder of <entity id>.csv files, used instead of snapshot_files",
    )
    command(Commands.export, store)
    publish = command(Commands.publish, store).add_mutually_exclusive_group(
        required=True
    )
    publish.add_argument("--database-table", help="table of the configured database")
    publish.add_argument("--view", help="name in the Spark catalog")
    dashboard = command(Commands.dashboard, store)
    dashboard.add_argument(
        "--database-table",
        help="read the facts from this table of the configured database",
    )
    dashboard.add_argument(
        "--from", dest="year_from", type=int, default=DEFAULT_YEAR_FROM
    )
    dashboard.add_argument(
        "--to", dest="year_to", type=int, help="by default the last year"
    )
    backtest = command(Commands.backtest, store)
    backtest.add_argument(
        "--cutoff", type=date.fromisoformat, default=backtests.DEFAULT_CUTOFF
    )
    stream = command(Commands.stream, store, inputs, landing)
    stream.add_argument("job", choices=["ingest", "health", "releases", "alerts"])
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it the job catches up and stops"
    )
    command(Commands.compact, store)
    query = command(Commands.query, inputs)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--output",
        help="new Parquet folder for the result; without it the first rows are shown",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("seriesflow").setLevel(logging.INFO)
    options.run(Commands(build_session(), options))
