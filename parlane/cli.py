"""The command line: one subcommand per job."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parlane.jobs import combined, export, ingest, publishing
from parlane.layouts import FEEDS
from parlane.plans import analytics, exports, feed_health, landing, loads, views
from parlane.session import build_session
from parlane.sinks.deliveries import Deliveries
from parlane.sinks.feed_table import FeedTable
from parlane.sinks.warehouse import Warehouse
from parlane.sources import folders
from parlane.sources.tables import StoredFeeds, Tables, read_catalog_feeds, stream_table
from parlane.streaming import watchers
from parlane.streaming.batches import await_all
from parlane.streaming.ingest import ingest_notified_files, watch_folder

_RUN_SUMMARY_COLUMNS = ("run_dt", "expected_dt", "holiday_dt", "verdict", "row_count")
_MAX_DISPLAY_ROWS = 50
_NOTIFICATION_FILES_PER_BATCH = 100


class Commands:
    """What each subcommand does. A returned DataFrame is shown, or saved with ``--save``."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark, self.args = spark, args
        self.tables = Tables(spark, args.tables)

    def import_history(self) -> None:
        """Start the output folder's feed tables from the history among the input tables."""
        ingest.bootstrap_feed_tables(self.tables, self._warehouse())

    def ingest(self) -> DataFrame:
        """Check and store every file of a landing folder."""
        args = self.args
        manifest = (
            self.spark.read.schema(folders.MANIFEST_SCHEMA).parquet(args.manifest)
            if args.manifest
            else None
        )
        return ingest.ingest_folder(
            args.input, self.tables.calendar, self._warehouse(), args.prefix, manifest
        )

    def ingest_lenient(self) -> None:
        """Store the files of a landing folder after testing only their dates."""
        files = folders.read_folder(self.spark, self.args.input, self.args.prefix)
        warehouse = self._warehouse()
        for feed in FEEDS:
            ingest.ingest_leniently(files, feed, self.tables.calendar, warehouse)

    def compact(self) -> None:
        """Rewrite both feed tables in few, large files, without the rows of replaced vendor files."""
        for feed in FEEDS:
            FeedTable(self._warehouse(), feed).compact()

    def export(self) -> DataFrame:
        """Deliver the trading day before a run date."""
        return export.export_day(
            self.args.run_date, self._feeds(), self._deliveries()
        ).select(*_RUN_SUMMARY_COLUMNS)

    def backfill(self) -> DataFrame:
        """Run the export for every Monday to Friday of a range."""
        runs = export.backfill(
            self.args.start,
            self.args.end,
            self._feeds(),
            self._deliveries(),
            self.args.resume,
        )
        return runs.select(*_RUN_SUMMARY_COLUMNS)

    def serve(self) -> DataFrame:
        """Serve the export requests that haven't been served yet."""
        feeds = ingest.read_feeds_with_history(self._warehouse(), self.tables.calendar)
        runs = export.process_export_requests(
            self.tables.requests, feeds, self._deliveries()
        )
        return runs.select("request_id", *_RUN_SUMMARY_COLUMNS)

    def combined(self) -> DataFrame:
        """Load a folder of headed extracts, then write one day's delivery base as Parquet."""
        args = self.args
        return combined.load_folder_and_export(
            args.input, args.run_date, self._feeds(), self._warehouse(), args.prefix
        )

    def watch(self) -> None:
        """Store files as they appear or change in a landing folder, and export the days that they complete."""
        if stream := watch_folder(
            self.args.input, *self._stream_settings(), self.args.prefix
        ):
            stream.awaitTermination()

    def follow(self) -> None:
        """Store the files that arrival notices announce, each from its own bucket, and export as watch does."""
        store = folders.open_buckets(self.spark, dict(self.args.bucket))
        ingest_notified_files(
            self._notices(), store, *self._stream_settings()
        ).awaitTermination()

    def track(self) -> None:
        """Keep last known prices, feed readiness, price alerts and arrival counts up to date as loads are stored."""
        args, warehouse = self.args, self._warehouse()
        bonds, prices = (FeedTable(warehouse, feed).stream() for feed in FEEDS)
        streams = [
            watchers.track_last_known_prices(prices, warehouse, args.interval),
            watchers.track_feed_readiness(bonds, prices, warehouse, args.interval),
            watchers.track_price_alerts(prices, warehouse, args.interval),
        ]
        if args.notices:
            streams.append(
                watchers.count_arrivals(self._notices(), warehouse, args.interval)
            )
        await_all(streams)

    def sql(self) -> DataFrame:
        """Run a statement over the stored feeds and their views; logs and archive are in the database."""
        publishing.register_output_tables(self._warehouse())
        watchers.republish_views(self._warehouse())
        publishing.register_views(self._feeds())
        return publishing.run_sql(self.spark, self.args.statement, self.args.text)

    def query(self) -> DataFrame:
        """Run a named query on the input tables."""
        return discover_queries()[self.args.name](self.spark, self.args.tables)

    def _notices(self) -> DataFrame:
        return stream_table(
            self.spark,
            "arrival_events",
            self.args.notices,
            _NOTIFICATION_FILES_PER_BATCH,
        )

    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.output, self.args.database)

    def _feeds(self) -> StoredFeeds:
        if self.args.named:
            return read_catalog_feeds(self.spark, *self.args.named)
        return ingest.read_current_feeds(self._warehouse(), self.tables.calendar)

    def _stream_settings(
        self,
    ) -> tuple[DataFrame, Warehouse, Deliveries | None, str | None]:
        args, deliveries = self.args, self._deliveries()
        return (
            self.tables.calendar,
            deliveries.warehouse,
            None if args.no_export else deliveries,
            args.interval,
        )

    def _deliveries(self) -> Deliveries:
        return Deliveries(self._warehouse(), self.args.all_holidays)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of ``parlane.plans`` that take a session and a folder of tables."""
    return {
        name: function
        for module in (landing, loads, views, exports, feed_health, analytics)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="parlane", description="Daily fixed-income data on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable,
        scans: bool = False,
        stores: bool = True,
        delivers: bool = False,
    ) -> ArgumentParser:
        sub = subcommands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        sub.set_defaults(action=action, named=None)
        inputs = sub.add_mutually_exclusive_group(required=True)
        inputs.add_argument(
            "--tables", help="folder of input tables; most jobs need only the calendar"
        )
        if action in (Commands.export, Commands.backfill):
            names = ("BONDS", "PRICES", "CALENDAR")
            inputs.add_argument(
                "--named",
                nargs=3,
                metavar=names,
                help="read these catalog tables or views instead",
            )
        sub.add_argument(
            "--save",
            help="new folder to write the result to as Parquet, instead of showing it",
        )
        if scans:
            sub.add_argument(
                "--input", required=True, help="folder of files to read, at any depth"
            )
            sub.add_argument(
                "--prefix",
                default="",
                help="read only this subfolder; paths still start at --input",
            )
        if stores:
            sub.add_argument(
                "--output",
                required=True,
                help="folder of the stored tables, deliveries and logs",
            )
            sub.add_argument(
                "--database", help="catalog database in which to publish the tables"
            )
        if delivers:
            sub.add_argument(
                "--all-holidays",
                action="store_true",
                help="deliver a copy for each day of a closure",
            )
        return sub

    day = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
    command(Commands.import_history)
    command(Commands.ingest, scans=True).add_argument(
        "--manifest", help="Parquet list of the drops"
    )
    command(Commands.ingest_lenient, scans=True)
    command(Commands.compact)
    command(Commands.export, delivers=True).add_argument("--run-date", **day)
    backfill = command(Commands.backfill, delivers=True)
    backfill.add_argument("--start", **day)
    backfill.add_argument("--end", **day)
    backfill.add_argument(
        "--resume", action="store_true", help="finish the last backfill of this range"
    )
    command(Commands.serve, delivers=True)
    command(Commands.combined, scans=True).add_argument("--run-date", **day)
    watch = command(Commands.watch, scans=True, delivers=True)
    follow = command(Commands.follow, delivers=True)
    follow.add_argument(
        "--bucket",
        nargs=2,
        action="append",
        required=True,
        metavar=("NAME", "LOCATION"),
    )
    track = command(Commands.track)
    for stream in (watch, follow, track):
        stream.add_argument(
            "--interval",
            help="such as '1 minute'; without it, stop when all that has come is done",
        )
    for stream in (watch, follow):
        stream.add_argument(
            "--no-export", action="store_true", help="only store the files"
        )
    for stream in (follow, track):
        stream.add_argument(
            "--notices",
            required=stream is follow,
            help="Parquet folder of arrival notices",
        )
    sql = command(Commands.sql)
    sql.add_argument("statement")
    sql.add_argument("--text", action="store_true", help="give every column as text")
    command(Commands.query, stores=False).add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.action(
        Commands(SparkSession.getActiveSession() or build_session(), args)
    )
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
