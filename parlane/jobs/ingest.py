"""Ingestion job: validate landed vendor files, load accepted files and quarantine rejected ones."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlane.execution import checkpoint, run_concurrently
from parlane.layouts import BOND, FEEDS, FILE_PATH_COLUMN, PRICE, Feed
from parlane.operators.alerts import ALERT_KEY, build_file_alerts
from parlane.operators.feed_rows import cleaned_rows, lenient_rows
from parlane.operators.file_checks import (
    ACCEPTED,
    validate_files,
    pricing_date_error,
    with_expected_date,
)
from parlane.sinks.feed_table import CANDIDATE_COLUMNS, FeedTable
from parlane.sinks.warehouse import Warehouse, to_schema_ddl, several_open_files
from parlane.sources.drops import (
    BROADCAST_FILES,
    LANDED_FILE_COLUMNS,
    LANDED_FILE_SCHEMA,
)
from parlane.sources.folders import list_folder, read_drops
from parlane.sources.tables import StoredFeeds, Tables
from parlane.sources.vendor_files import parse_files, route_files

LANDED_FILES_TABLE = "landed_files"
QUARANTINE_TABLE = "rejected_files"
SKIPPED_FILES_TABLE = "skipped_files"
CHECK_RESULTS_TABLE = "check_results"

# Above this line count, shuffle a file's lines so that a single task doesn't have to convert them all.
LONG_FILE_LINES = 20_000

# Uniquely identifies a landed file.
FILE_KEY = ["file_id", "file_path"]
# Identifies already processed files without reading their content.
FILE_ARRIVAL_KEY = ["location", "arrived_ts", "size_bytes"]

Transform = Callable[[DataFrame], DataFrame]
PostIngestHook = Callable[[DataFrame], None]


def ingest(
    files: DataFrame,
    calendar: DataFrame | None,
    warehouse: Warehouse,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Validate and load the files of ``feeds``, and return each file's verdict.

    An accepted file replaces any earlier file of the same name in its feed table. A rejected file replaces
    nothing: it is quarantined in ``rejected_files`` with its reason and raises an alert in ``check_results``.
    The load is idempotent, regardless of how the files are ordered or batched.
    """
    verdicts = checkpoint(compute_file_verdicts(files, calendar, feeds))
    is_accepted = F.col("verdict") == ACCEPTED
    summary = F.expr(
        "struct(count(*) as files, max(data_lines) as longest, collect_set(file_dt) as dates)"
    )
    stats_by_feed = dict(
        verdicts.groupBy(F.when(is_accepted, F.col("feed"))).agg(summary).collect()
    )
    has_rejections = None in stats_by_feed

    def load_feed(feed: Feed) -> None:
        table = FeedTable(warehouse, feed)
        if feed.name not in stats_by_feed:
            table.publish()
            return
        file_count, max_lines, dates = stats_by_feed[feed.name]
        chunk_size = LONG_FILE_LINES if max_lines > LONG_FILE_LINES else None
        convert = partial(cleaned_rows, feed=feed, lines_per_chunk=chunk_size)

        def filter_valid_files(landed_files: DataFrame) -> DataFrame:
            return (
                validate_files(landed_files, feed, calendar)
                .filter(is_accepted)
                .select(landed_files.columns)
            )

        accepted = verdicts.filter((F.col("feed") == feed.name) & is_accepted)
        table.store(
            accepted,
            lambda selected: convert_selected_files(
                files, selected, convert, filter_valid_files, file_count
            ),
            dates,
        )

    def quarantine_rejected() -> None:
        reason = F.col("verdict").alias("reason")
        rejected = verdicts.filter(~is_accepted).select(
            *FILE_KEY, "feed", "arrived_ts", reason, "content"
        )
        if has_rejections or not warehouse.files.exists(QUARANTINE_TABLE):
            write_alerts = partial(log_alerts, build_file_alerts(verdicts), warehouse)
            run_concurrently(
                warehouse.spark,
                write_alerts,
                partial(warehouse.append_new, QUARANTINE_TABLE, rejected, FILE_KEY),
            )

    run_concurrently(
        warehouse.spark,
        quarantine_rejected,
        *(partial(load_feed, feed) for feed in feeds),
    )
    return verdicts.drop("content")


def convert_selected_files(
    files: DataFrame,
    selected: DataFrame,
    convert: Transform,
    prefilter: Transform | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Convert the ``selected`` files to rows without shuffling raw file content.

    ``max_files`` is a known upper bound on the number of selected files. If their keys are too many to
    broadcast, convert all files that pass ``prefilter`` and semi-join the resulting rows instead.
    """
    keys = selected.select(FILE_KEY)
    if (max_files or keys.count()) <= BROADCAST_FILES:
        return convert(files.join(F.broadcast(keys), FILE_KEY, "left_semi")).drop(
            "file_id"
        )
    rows = convert(prefilter(files) if prefilter else files)
    selected_rows = rows.join(
        keys.toDF("file_id", FILE_PATH_COLUMN),
        ["file_id", FILE_PATH_COLUMN],
        "left_semi",
    )
    return selected_rows.select(rows.columns).drop("file_id")


def ingest_new_files(
    listing: DataFrame,
    read_content: Transform,
    calendar: DataFrame,
    warehouse: Warehouse,
    then: PostIngestHook | None = None,
) -> None:
    """Ingest the files not yet recorded in ``landed_files``, and record them there.

    Only new files that belong to a feed are read. The ``then`` hook receives their verdicts. Files are recorded last,
    so the next call completes an interrupted run.
    """
    processed_keys = read_landed_files(warehouse).select(
        F.struct(*FILE_ARRIVAL_KEY).alias("listed")
    )
    new_files = checkpoint(
        route_files(
            listing.join(
                processed_keys,
                F.struct(*FILE_ARRIVAL_KEY) == F.col("listed"),
                "left_anti",
            )
        )
    )
    if new_files.isEmpty():
        read_current_feeds(warehouse, calendar)
        return
    # Read each file only once, so the stored content matches what was validated even if the source changes.
    verdicts = ingest(
        checkpoint(read_content(new_files.filter("feed is not null"))),
        calendar,
        warehouse,
    )
    if then:
        then(verdicts)
    agg_exprs = (
        F.max(name).alias(name)
        for name in (*FILE_ARRIVAL_KEY, "feed", "verdict", "data_lines")
    )
    merged = (
        new_files.unionByName(verdicts, allowMissingColumns=True)
        .groupBy(FILE_KEY)
        .agg(*agg_exprs)
    )
    processed = merged.filter("feed is null or verdict is not null").select(
        *LANDED_FILE_COLUMNS, "feed", "verdict", "data_lines"
    )
    warehouse.append(LANDED_FILES_TABLE, processed)


def read_landed_files(warehouse: Warehouse) -> DataFrame:
    """Return every file processed by ``ingest_new_files``, with its ``feed``, ``verdict`` and ``data_lines``."""
    return warehouse.stored(
        LANDED_FILES_TABLE,
        f"{LANDED_FILE_SCHEMA}, feed string, verdict string, data_lines bigint",
    )


def get_file_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the ingestion outcome of each file in ``landed_files``.

    ``outcome`` is 'ignored' (no matching feed), 'rejected' (see ``reason``), 'stored' (see ``stored_rows``) or
    'replaced' (superseded by a later file of the same name).
    """
    current_files = reduce(
        DataFrame.union, (FeedTable(warehouse, feed).current_files() for feed in FEEDS)
    )
    is_rejected = F.col("verdict") != ACCEPTED
    is_stored = F.col("load_no").isNotNull()
    outcome = (
        F.when(F.col("feed").isNull(), "ignored")
        .when(is_rejected, "rejected")
        .when(is_stored, "stored")
    )
    return (
        read_landed_files(warehouse)
        .join(current_files.select(*FILE_KEY, "load_no"), FILE_KEY, "left")
        .select(
            *LANDED_FILE_COLUMNS,
            "feed",
            outcome.otherwise("replaced").alias("outcome"),
            F.when(is_rejected, F.col("verdict")).alias("reason"),
            F.when(is_stored, F.col("data_lines")).otherwise(0).alias("stored_rows"),
        )
    )


def compute_file_verdicts(
    files: DataFrame, calendar: DataFrame | None, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the metadata and ``verdict`` of each file of ``feeds``. Only rejected files retain their ``content``."""
    content = F.when(F.col("verdict") != ACCEPTED, F.make_valid_utf8("content")).alias(
        "content"
    )
    columns = [*CANDIDATE_COLUMNS, "feed", "data_lines", "verdict", content]
    return reduce(
        DataFrame.unionByName,
        (validate_files(files, feed, calendar).select(columns) for feed in feeds),
    )


def read_current_feeds(warehouse: Warehouse, calendar: DataFrame) -> StoredFeeds:
    """Read the current state of both feed tables, ready for export."""
    return StoredFeeds(
        FeedTable(warehouse, BOND).read(), FeedTable(warehouse, PRICE).read(), calendar
    )


def read_feeds_with_history(warehouse: Warehouse, calendar: DataFrame) -> StoredFeeds:
    """Read both feed tables, including rows from replaced files, for point-in-time runs."""
    return StoredFeeds(
        FeedTable(warehouse, BOND).history(),
        FeedTable(warehouse, PRICE).history(),
        calendar,
    )


def bootstrap_feed_tables(
    tables: Tables, warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Initialise the warehouse's feed tables from the historical data in the input tables.

    Data already clustered by date, as daily loads produce, is neither shuffled nor sorted.
    """
    bootstrap_tasks = (
        partial(FeedTable(warehouse, feed).start_from, tables.read(feed.table))
        for feed in feeds
    )
    with several_open_files(warehouse.spark):
        run_concurrently(warehouse.spark, *bootstrap_tasks)


def log_alerts(alerts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the alerts not already in ``check_results``, and return that table."""
    return warehouse.append_new(CHECK_RESULTS_TABLE, alerts, ALERT_KEY)


def ingest_folder(
    input_dir: str,
    calendar: DataFrame,
    warehouse: Warehouse,
    prefix: str = "",
    manifest: DataFrame | None = None,
    then: PostIngestHook | None = None,
) -> DataFrame:
    """Incrementally load a landing folder, or its subfolder ``prefix``, and return the outcome of every file in it.

    A file is new if its path, modification time or size is new. Unchanged files are not read again.
    """
    listing = list_folder(warehouse.spark, input_dir, prefix, manifest)
    # A file can be rewritten within the store's timestamp resolution. Increment its id so the rewrite sorts later.
    version_counts = (
        read_landed_files(warehouse).groupBy("location", "arrived_ts").count()
    )
    with_counts = listing.join(
        version_counts, ["location", "arrived_ts"], "left"
    ).fillna(0, "count")
    ingest_new_files(
        with_counts.withColumn("file_id", F.col("file_id") + F.col("count")),
        read_drops,
        calendar,
        warehouse,
        then,
    )
    outcomes = get_file_outcomes(warehouse).join(
        listing.select(FILE_ARRIVAL_KEY), FILE_ARRIVAL_KEY, "left_semi"
    )
    return outcomes.select(*FILE_KEY, "feed", "outcome", "reason", "stored_rows")


def ingest_leniently(
    files: DataFrame, feed: Feed, calendar: DataFrame | None, warehouse: Warehouse
) -> DataFrame:
    """Load a feed into ``<table>_lenient`` without validating its content, and return that table.

    Only dates are validated: a bond file's banner must contain the expected date, and a price file needs a
    date in its name. Other files are skipped and recorded in ``skipped_files``.
    """
    parsed = parse_files(files, feed)
    if feed is BOND:
        parsed = with_expected_date(parsed, calendar)
        date_column = "banner_dt"
        skip_reason = pricing_date_error()
    else:
        date_column = "file_dt"
        skip_reason = F.when(F.col("file_dt").isNull(), "no_file_date")
    validation_columns = {"pricing_dates": F.array(date_column), "reason": skip_reason}
    validated = checkpoint(
        parsed.withColumns(validation_columns).select(*CANDIDATE_COLUMNS, "reason")
    )

    def convert_files(selected: DataFrame) -> DataFrame:
        return convert_selected_files(files, selected, partial(lenient_rows, feed=feed))

    table = FeedTable(
        warehouse,
        feed,
        f"{feed.table}_lenient",
        to_schema_ddl(lenient_rows(files, feed).drop("file_id")),
    )
    run_concurrently(
        warehouse.spark,
        lambda: table.store(validated.filter("reason is null"), convert_files),
        lambda: warehouse.append_new(
            SKIPPED_FILES_TABLE,
            validated.filter("reason is not null").select(*FILE_KEY, "reason"),
            FILE_KEY,
        ),
    )
    return table.read()
