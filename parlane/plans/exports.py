"""Queries that validate export runs, write their deliveries, or report on them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parlane.execution import broadcast_if_small, materialize_control_table
from parlane.jobs import export
from parlane.jobs.combined import load_and_export
from parlane.jobs.ingest import (
    compute_file_verdicts,
    ingest,
    log_alerts,
    bootstrap_feed_tables,
    read_current_feeds,
)
from parlane.jobs.publishing import export_base_as_csv
from parlane.layouts import DELIVERY_COLUMNS
from parlane.monitoring import deliveries as reports
from parlane.operators import delivery, runs
from parlane.operators.alerts import build_file_alerts, build_run_alerts
from parlane.operators.calendar import business_day_runs, get_calendar_range
from parlane.sinks.deliveries import Deliveries
from parlane.sinks.delivery_files import DELIVERY_KEY, deliveries_of
from parlane.sinks.warehouse import Warehouse
from parlane.sources.messages import decode_requests, explode_requested_runs
from parlane.sources.tables import StoredFeeds, Tables


def export_daily_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dt: date = date(2024, 1, 2),
) -> DataFrame:
    """Run the daily export and return the delivered rows. The result is empty if a quality gate fails."""
    store = Deliveries(Warehouse(spark, output_dir))
    return _read_delivered_rows(
        export.export_day(run_dt, Tables(spark, data_dir).feeds, store), store
    )


def export_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Export every business day in a date range (default: the whole calendar) and return the delivered rows."""
    store = Deliveries(Warehouse(spark, output_dir))
    return _read_delivered_rows(
        _run_backfill(Tables(spark, data_dir).feeds, store, first, last), store
    )


def export_all_holidays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Backfill like ``export_backfill``, but with a repriced copy for every holiday in a multi-day market closure."""
    store = Deliveries(Warehouse(spark, output_dir), all_holidays=True)
    return _read_delivered_rows(
        _run_backfill(Tables(spark, data_dir).feeds, store, first, last), store
    )


def export_audit_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the whole calendar and return the audit log, with a row of control totals per delivery."""
    store = Deliveries(Warehouse(spark, output_dir))
    _run_backfill(Tables(spark, data_dir).feeds, store)
    return store.audit_log().drop("version")


def export_requested_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process each export request using data as of its request time, and return each run's verdict."""
    tables = Tables(spark, data_dir)
    results = export.process_export_requests(
        tables.requests, tables.feeds, Deliveries(Warehouse(spark, output_dir))
    )
    return results.select(
        "request_id", "run_dt", "requested_ts", "expected_dt", "verdict", "row_count"
    )


def export_archive_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all export requests and return every archived version of each delivery as it was sent."""
    tables = Tables(spark, data_dir)
    store = Deliveries(Warehouse(spark, output_dir))
    results = export.process_export_requests(tables.requests, tables.feeds, store)
    versions = store.archive().join(broadcast_if_small(results), list(DELIVERY_KEY))
    return versions.selectExpr(
        "request_id", "requested_ts", "run_dt", *DELIVERY_COLUMNS
    )


def landing_to_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: merge landing files into both feed tables, then export every business day."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    bootstrap_feed_tables(tables, warehouse)
    ingest(tables.landing_files, tables.calendar, warehouse)
    store = Deliveries(warehouse)
    return _read_delivered_rows(
        _run_backfill(read_current_feeds(warehouse, tables.calendar), store), store
    )


def combined_load_and_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dt: date = date(2024, 1, 5),
) -> DataFrame:
    """Load the extracts (files with header rows), then write and return one day's unvalidated delivery base."""
    tables = Tables(spark, data_dir)
    return load_and_export(
        tables.extracts, run_dt, tables.feeds, Warehouse(spark, output_dir)
    )


def delivery_text_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the delivery base as CSV with a header row and read it back as text."""
    return export_base_as_csv(
        delivery.build_delivery_base(*Tables(spark, data_dir).feeds),
        Warehouse(spark, output_dir),
    )


def export_run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each business day's export would succeed or which quality gate fails. Nothing is written."""
    bonds, prices, calendar = Tables(spark, data_dir).feeds
    schedule = materialize_control_table(
        runs.with_unbounded_as_of(business_day_runs(calendar))
    )
    verdicts = runs.compute_run_verdicts(
        schedule, runs.build_security_snapshots(schedule, bonds, prices)
    )
    return verdicts.drop("days", "as_of_ts", "row_count")


def check_results_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log an alert for every rejected file and every run blocked by invalid data, and return the log."""
    tables = Tables(spark, data_dir)
    alerts = build_file_alerts(
        compute_file_verdicts(tables.landing_files, tables.calendar)
    )
    return log_alerts(
        alerts.union(build_run_alerts(export_run_verdicts(spark, data_dir))),
        Warehouse(spark, output_dir),
    )


def delivery_gate_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find securities whose invalid prices or duplicate rows block an export, along with their source files."""
    return reports.find_gate_violations(*Tables(spark, data_dir).feeds)


def holiday_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that are new or changed on a run's holiday compared with its pricing date."""
    tables = Tables(spark, data_dir)
    return runs.holiday_price_changes(business_day_runs(tables.calendar), tables.prices)


def holiday_copies_all_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build repriced copies for every holiday in a run's window, to cover multi-day market closures."""
    return reports.build_all_holiday_copies(*Tables(spark, data_dir).feeds)


def delivery_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find securities added to or dropped from the delivery between consecutive pricing dates."""
    return reports.day_over_day_changes(*Tables(spark, data_dir).feeds)


def deliveries_to_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested deliveries that are outdated because of later loads."""
    tables = Tables(spark, data_dir)
    return reports.find_outdated_deliveries(
        explode_requested_runs(decode_requests(tables.requests)), *tables.feeds
    )


def _run_backfill(
    feeds: StoredFeeds,
    store: Deliveries,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    start, end = get_calendar_range(feeds.calendar)
    return export.backfill(first or start, last or end, feeds, store)


def _read_delivered_rows(verdicts: DataFrame, store: Deliveries) -> DataFrame:
    return store.archived(deliveries_of(runs.filter_exported(verdicts))).drop("version")
