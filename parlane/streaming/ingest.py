"""Ingest vendor files as they arrive and export the dates that they complete.

Each micro-batch goes through the batch ingest job. A file can only be replaced by a later version,
so ingestion is idempotent and independent of batch order.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parlane.execution import (
    ensure_min_parallelism,
    checkpoint,
    materialize_control_table,
    run_concurrently,
)
from parlane.jobs.export import RUN_LOG, export_dates, with_outgoing_file_totals
from parlane.jobs.ingest import (
    FILE_KEY,
    get_file_outcomes,
    ingest,
    ingest_folder,
    ingest_new_files,
    read_current_feeds,
)
from parlane.layouts import BOND, FEEDS, FILE_NAME_COLUMN, PRICE, Feed
from parlane.operators.calendar import run_schedule
from parlane.operators.file_checks import ACCEPTED
from parlane.operators.skew import semi_join
from parlane.session import new_work_folder
from parlane.sinks.deliveries import Deliveries
from parlane.sinks.feed_table import FeedTable
from parlane.sinks.warehouse import Warehouse
from parlane.sources.drops import LANDED_FILE_COLUMNS, LandedFileStore
from parlane.sources.folders import open_buckets
from parlane.sources.messages import decode_notifications
from parlane.streaming.batches import start_stream

FILE_STREAM = "ingest_files"
NOTICE_STREAM = "ingest_notices"
UNUSED_NOTICES = "unused_notices"
RUN_TRIGGERS = "run_triggers"


def ingest_arriving_files(
    files: DataFrame,
    calendar: DataFrame,
    warehouse: Warehouse,
    deliveries: Deliveries | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Process a stream of landed files with ``ingest_batch``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest_batch(batch_df, calendar, warehouse, deliveries)

    return start_stream(files, process_batch, warehouse, FILE_STREAM, interval)


def watch_folder(
    folder: str,
    calendar: DataFrame,
    warehouse: Warehouse,
    deliveries: Deliveries | None = None,
    interval: str | None = None,
    prefix: str = "",
) -> StreamingQuery | None:
    """Ingest new or overwritten files from a landing folder, either once or every ``interval`` until stopped.

    Progress is tracked in the ``landed_files`` table, so a restarted watcher resumes where it left off, and a poll
    that finds no new files is a no-op.
    """

    def poll_folder(*_: object) -> None:
        ingest_folder(
            folder,
            calendar,
            warehouse,
            prefix,
            then=partial(_update_deliveries, calendar, deliveries),
        )

    if not interval:
        return poll_folder()
    ticks = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    writer = ticks.writeStream.foreachBatch(poll_folder).option(
        "checkpointLocation", new_work_folder(warehouse.spark)
    )
    return writer.trigger(processingTime=interval).start()


def ingest_notified_files(
    notices: DataFrame,
    store: LandedFileStore,
    calendar: DataFrame,
    warehouse: Warehouse,
    deliveries: Deliveries | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Process a stream of file arrival notifications with ``process_notifications``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        process_notifications(batch_df, store, calendar, warehouse, deliveries)

    return start_stream(notices, process_batch, warehouse, NOTICE_STREAM, interval)


def process_notifications(
    notices: DataFrame,
    store: LandedFileStore,
    calendar: DataFrame,
    warehouse: Warehouse,
    deliveries: Deliveries | None = None,
) -> DataFrame:
    """Ingest the files that notifications reference, and return the valid notifications left-joined to those files.

    Notifications are resolved by name only, and files that have already been validated aren't read again.
    Notifications that are malformed or match no file are quarantined in ``unused_notices``.
    """
    decoded = checkpoint(decode_notifications(notices.distinct()))
    object_keys = (
        decoded.filter("status = 'ok'")
        .selectExpr("bucket", "file_path as key")
        .distinct()
    )
    matched_files = checkpoint(store.find(object_keys))
    joined = decoded.withColumnsRenamed(
        {"file_path": "key", "size_bytes": "announced_bytes"}
    ).join(matched_files, ["bucket", "key"], "left")
    unmatched = joined.filter("location is null").selectExpr(
        *notices.columns,
        "if(status = 'ok', 'no_file', status) as status",
        "bucket",
        "key as file_path",
        "announced_bytes as size_bytes",
    )
    files = matched_files.groupBy(LANDED_FILE_COLUMNS).agg(
        F.min("bucket").alias("bucket")
    )
    run_concurrently(
        warehouse.spark,
        lambda: ingest_new_files(
            files,
            store.read,
            calendar,
            warehouse,
            partial(_update_deliveries, calendar, deliveries),
        ),
        lambda: warehouse.append_new(UNUSED_NOTICES, unmatched, ["event_id"]),
    )
    return joined.filter("status = 'ok'").select(
        "event_id", "bucket", *LANDED_FILE_COLUMNS
    )


def ingest_from_buckets(
    notices: DataFrame,
    locations: Mapping[str, str],
    calendar: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Ingest the notified files from their buckets, and return one outcome per notification and file.

    A valid notification that matches no file gets one row, with the outcome 'no_file'.
    """
    warehouse = Warehouse(notices.sparkSession, output_dir)
    notified_files = process_notifications(
        notices, open_buckets(warehouse.spark, locations), calendar, warehouse
    )
    outcomes = get_file_outcomes(warehouse).select(*FILE_KEY, "outcome", "stored_rows")
    joined = notified_files.join(outcomes, FILE_KEY, "left").fillna(
        {"outcome": "no_file", "stored_rows": 0}
    )
    return joined.select("event_id", "bucket", *FILE_KEY, "outcome", "stored_rows")


def ingest_batch(
    files: DataFrame,
    calendar: DataFrame,
    warehouse: Warehouse,
    deliveries: Deliveries | None = None,
) -> None:
    """Validate and store files, then update the affected ``deliveries``."""
    _update_deliveries(
        calendar,
        deliveries,
        ingest(ensure_min_parallelism(files, "file_id"), calendar, warehouse),
    )


def stored_files(warehouse: Warehouse) -> DataFrame:
    """Return the current version of every file in both feed tables, with its stored row count."""

    def count_rows_per_file(feed: Feed) -> DataFrame:
        table = FeedTable(warehouse, feed)
        row_counts = (
            table.read()
            .groupBy(FILE_NAME_COLUMN)
            .agg(F.count("*").alias("stored_rows"))
        )
        current_files = table.current_files().withColumnRenamed(
            "file_name", FILE_NAME_COLUMN
        )
        return current_files.join(row_counts, FILE_NAME_COLUMN).select(
            F.lit(feed.name).alias("feed"),
            FILE_NAME_COLUMN,
            "file_id",
            "file_path",
            "stored_rows",
        )

    return count_rows_per_file(BOND).union(count_rows_per_file(PRICE))


def triggered_runs(deliveries: Deliveries) -> DataFrame:
    """Return each run triggered by bond files, with its latest verdict and its outgoing delivery totals."""
    warehouse = deliveries.warehouse
    triggers = (
        warehouse.stored(RUN_TRIGGERS, "run_dt date")
        .groupBy("run_dt")
        .agg(F.count("*").alias("bond_files"))
    )
    run_log = warehouse.stored(RUN_LOG, "run_dt date, version string, verdict string")
    verdicts = run_log.groupBy("run_dt").agg(
        F.max_by("verdict", "version").alias("verdict")
    )
    return with_outgoing_file_totals(triggers.join(verdicts, "run_dt"), deliveries)


def _update_deliveries(
    calendar: DataFrame, deliveries: Deliveries | None, verdicts: DataFrame
) -> None:
    """Trigger the export run for the file date of each accepted bond file.

    A run is re-exported whenever later files add or replace rows for its pricing date or its holiday.
    """
    if deliveries:
        warehouse = deliveries.warehouse
        schedule = run_schedule(calendar, deliveries.all_holidays)
        affected_runs = _record_and_get_affected_runs(
            verdicts.filter(F.col("verdict") == ACCEPTED), schedule, warehouse
        )
        if not affected_runs.isEmpty():
            export_dates(
                affected_runs, read_current_feeds(warehouse, calendar), deliveries
            )


def _record_and_get_affected_runs(
    accepted: DataFrame, schedule: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Record the runs that accepted files trigger, and return any ingested bond file's run whose inputs they affect.

    A file affects its own pricing dates and those of all its stored versions, so a replay returns the
    same runs.
    """
    bond_files = accepted.filter(F.col("feed") == BOND.name).selectExpr(
        "file_id", "file_path", "file_dt as run_dt"
    )
    warehouse.append_new(RUN_TRIGGERS, bond_files, FILE_KEY)
    ingested = FeedTable(warehouse, BOND).versions().filter("file_id is not null")
    run_dates = ingested.selectExpr("file_dt as run_dt").distinct()
    versions = (
        FeedTable(warehouse, feed).namesakes_of(
            accepted.filter(F.col("feed") == feed.name)
        )
        for feed in FEEDS
    )
    dates = (
        files.selectExpr("explode(pricing_dates) as pricing_dt")
        for files in (*versions, accepted)
    )
    inputs = schedule.join(run_dates, "run_dt").selectExpr(
        "run_dt", "explode(days) as pricing_dt"
    )
    return materialize_control_table(
        semi_join(inputs, reduce(DataFrame.union, dates), "pricing_dt")
        .select("run_dt")
        .distinct()
    )
