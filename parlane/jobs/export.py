"""Export job: validate runs, deliver those that pass, and log every run's outcome.

Each delivery is archived, sent and audited in that order, so the persisted state shows how far an interrupted job got.
"""

from __future__ import annotations

from datetime import UTC, date, datetime
from posixpath import basename
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlane.execution import materialize_control_table, run_concurrently
from parlane.functions.dates import (
    BUSINESS_TIMEZONE,
    business_now,
    timestamp_ntz_literal,
)
from parlane.functions.expressions import string_array_literal
from parlane.jobs.ingest import log_alerts
from parlane.operators.alerts import build_run_alerts
from parlane.operators.calendar import single_run, runs_between, with_run_schedule
from parlane.operators.runs import (
    EXPORTED,
    as_of_last_load,
    get_delivered_keys,
    build_delivery_rows,
    validate_runs,
    with_unbounded_as_of,
)
from parlane.sinks.deliveries import Deliveries
from parlane.sinks.delivery_files import (
    DELIVERY_KEY,
    list_archived_versions,
    deliveries_of,
)
from parlane.sinks.warehouse import Warehouse
from parlane.sources.messages import decode_requests, explode_requested_runs
from parlane.sources.tables import StoredFeeds, read_catalog_feeds

RUN_LOG = "export_runs"
UNSERVED_REQUESTS = "unserved_requests"
BACKFILLS = "_backfills"


def export_day(run_dt: date, feeds: StoredFeeds, deliveries: Deliveries) -> DataFrame:
    """Run the daily export for the trading day before ``run_dt`` and return the run's verdict."""
    return export_dates(
        single_run(deliveries.warehouse.spark, run_dt), feeds, deliveries
    )


def backfill(
    first: date,
    last: date,
    feeds: StoredFeeds,
    deliveries: Deliveries,
    resume: bool = False,
) -> DataFrame:
    """Export every weekday in a date range in a single query plan and return the verdicts.

    All runs in a backfill share one version, which is persisted first. ``resume`` completes the latest backfill of the
    same range under that version: its completed deliveries are left unchanged, and earlier versions are ignored.
    """
    fs = deliveries.warehouse.files
    run_dates = runs_between(deliveries.warehouse.spark, first, last)
    version_paths = fs.glob(f"{BACKFILLS}/{first}_{last}/*") if resume else []
    if not version_paths:
        return export_dates(
            run_dates, feeds, deliveries, start_backfill(first, last, deliveries)
        )
    version = basename(version_paths[-1])
    archived = list_archived_versions(fs, (run.run_dt for run in run_dates.collect()))
    deliveries.finish(
        [delivery for delivery in archived if delivery.version == version],
        business_now(),
    )
    return export_dates(run_dates, feeds, deliveries, version)


def backfill_named_tables(
    spark: SparkSession,
    bonds: str,
    prices: str,
    calendar: str,
    first: date,
    last: date,
    output_dir: str,
) -> DataFrame:
    """Run ``backfill`` against the current contents of the named catalog tables or views.

    Returns each ``run_dt`` with its ``verdict``, plus the ``row_count`` and ``price_sum`` of its outgoing file.
    """
    deliveries = Deliveries(Warehouse(spark, output_dir))
    verdicts = backfill(
        first, last, read_catalog_feeds(spark, bonds, prices, calendar), deliveries
    )
    return materialize_control_table(
        with_outgoing_file_totals(verdicts.select("run_dt", "verdict"), deliveries)
    )


def with_outgoing_file_totals(runs: DataFrame, deliveries: Deliveries) -> DataFrame:
    """Add the ``row_count`` and ``price_sum`` of each exported run's outgoing file; 0 and null for other runs."""
    totals_df = deliveries.outgoing_totals().withColumn("verdict", F.lit(EXPORTED))
    joined_df = runs.join(totals_df, ["run_dt", "verdict"], "left")
    return joined_df.selectExpr(
        *runs.columns, "coalesce(file_rows, 0) as row_count", "price_sum"
    )


def start_backfill(first: date, last: date, deliveries: Deliveries) -> str:
    """Persist and return a new backfill version based on the current time."""
    version = format_version(business_now())
    deliveries.warehouse.files.make_folder(f"{BACKFILLS}/{first}_{last}/{version}")
    return version


def export_dates(
    run_dates: DataFrame, feeds: StoredFeeds, deliveries: Deliveries, version: str = ""
) -> DataFrame:
    """Export each ``run_dt`` from all currently stored data and return the verdicts. Defaults to a new version."""
    runs = with_run_schedule(run_dates, feeds.calendar, deliveries.all_holidays)
    run_ts = business_now()
    return _export_runs(
        as_unrequested_runs(runs, version or format_version(run_ts), run_ts),
        feeds,
        deliveries,
        run_ts,
    )


def as_unrequested_runs(runs: DataFrame, version: str, run_ts: datetime) -> DataFrame:
    """Add metadata for runs not triggered by a request. They have no as-of cutoff, so they include all loads."""
    return with_unbounded_as_of(runs).withColumns(
        {
            "version": F.lit(version),
            "request_id": F.lit(None).cast("bigint"),
            "requested_ts": timestamp_ntz_literal(run_ts),
        }
    )


def format_version(run_ts: datetime) -> str:
    """Format a New York timestamp as a version string, in UTC so that versions stay ordered when DST ends."""
    return f"{run_ts.replace(tzinfo=ZoneInfo(BUSINESS_TIMEZONE)).astimezone(UTC):%Y%m%dT%H%M%S%f}"


def process_export_requests(
    requests: DataFrame, feeds: StoredFeeds, deliveries: Deliveries
) -> DataFrame:
    """Process each request once and return the verdicts of all requested runs, including previously processed ones.

    Each run reads data as of its request timestamp and is versioned by that timestamp. Requests with
    no run dates are quarantined in ``unserved_requests``.
    """
    warehouse = deliveries.warehouse
    decoded_df = decode_requests(requests)

    def export_pending_runs() -> None:
        processed_df = warehouse.stored(RUN_LOG, "request_id bigint, run_dt date")
        pending_df = (
            explode_requested_runs(decoded_df)
            .drop("mode")
            .join(processed_df, ["request_id", "run_dt"], "left_anti")
        )
        requested_ts = F.col("requested_ts")
        version = F.format_string(
            "%s_%019d", _format_version_column(requested_ts), "request_id"
        )
        runs = with_run_schedule(
            pending_df, feeds.calendar, deliveries.all_holidays
        ).withColumns({"as_of_ts": requested_ts, "version": version})
        _export_runs(
            as_of_last_load(runs, feeds.bonds, feeds.prices),
            feeds,
            deliveries,
            business_now(),
        )

    def quarantine_invalid_requests() -> None:
        invalid_df = decoded_df.filter(F.size("run_dates") == 0).select(
            requests.columns
        )
        warehouse.append_new(UNSERVED_REQUESTS, invalid_df, ["request_id"])

    run_concurrently(warehouse.spark, export_pending_runs, quarantine_invalid_requests)
    return warehouse.table(RUN_LOG).filter("request_id is not null")


def _export_runs(
    runs: DataFrame, feeds: StoredFeeds, deliveries: Deliveries, run_ts: datetime
) -> DataFrame:
    """Archive, deliver and audit runs that pass validation, alert on data quality failures, and log all verdicts."""
    warehouse = deliveries.warehouse
    validation = validate_runs(runs, feeds.bonds, feeds.prices)

    def deliver_valid_runs() -> None:
        expected_deliveries = deliveries_of(validation.passed)
        archived = list(filter(deliveries.is_archived, expected_deliveries))
        deliveries.finish(archived, run_ts)
        if new_deliveries := sorted(set(expected_deliveries) - set(archived)):
            archived_keys = string_array_literal(
                f"{delivery.run_dt} {delivery.version}" for delivery in archived
            )
            runs = validation.passed.filter(
                ~F.array_contains(archived_keys, F.concat_ws(" ", *DELIVERY_KEY))
            )
            deliveries.write(
                new_deliveries,
                build_delivery_rows(runs, validation.snapshots, feeds.bonds),
            )
            deliveries.record_audit(
                get_delivered_keys(runs, validation.snapshots), run_ts
            )

    run_concurrently(
        warehouse.spark,
        deliver_valid_runs,
        lambda: log_alerts(build_run_alerts(validation.verdicts), warehouse),
    )
    warehouse.append_new(RUN_LOG, validation.verdicts, DELIVERY_KEY)
    return validation.verdicts


def _format_version_column(ts: Column) -> Column:
    """Format a column like ``format_version``, as a sortable, path-safe string such as 20240102T110323000000."""
    utc_ts = F.convert_timezone(F.lit(BUSINESS_TIMEZONE), F.lit("UTC"), ts)
    digits = F.regexp_replace(utc_ts.cast("string"), "[-:.]", "")
    return F.rpad(F.translate(digits, " ", "T"), 21, "0")
