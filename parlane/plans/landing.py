"""Queries that inspect landing files and their arrival notifications without writing to the feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlane.jobs.ingest import compute_file_verdicts
from parlane.layouts import FEEDS
from parlane.monitoring import landing
from parlane.operators.file_checks import (
    find_invalid_lines,
    validate_bond_files,
    validate_price_files,
)
from parlane.sinks.warehouse import Warehouse
from parlane.sources.messages import decode_notifications
from parlane.sources.tables import Tables
from parlane.sources.vendor_files import numbered_lines, parse_files, route_files


def file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed, file name, date and source code from each landing file's path."""
    files = Tables(spark, data_dir).read("landing_files")
    return route_files(files).select(
        "file_id", "feed", "file_name", "file_dt", "inv_source_cd"
    )


def file_line_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the lines of each vendor file and classify them as banner, header, data, blank or footer."""
    return numbered_lines(
        parse_files(Tables(spark, data_dir).landing_files, *FEEDS)
    ).drop("file_path")


def bond_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bond file's validation result: accepted, or the first failed check."""
    tables = Tables(spark, data_dir)
    verdicts = validate_bond_files(tables.landing_files, tables.calendar)
    return verdicts.select(
        "file_id", "file_dt", "banner_dt", "expected_dt", "data_lines", "verdict"
    )


def price_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price file's validation result: accepted, or the first failed check."""
    verdicts = validate_price_files(Tables(spark, data_dir).landing_files)
    return verdicts.select(
        "file_id", "file_dt", "first_row_dt", "data_lines", "verdict"
    )


def faulty_line_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine lines that cause a file rejection in the ``faulty_lines`` table, for the vendor to correct."""
    lines = find_invalid_lines(Tables(spark, data_dir).landing_files)
    quarantine = Warehouse(spark, output_dir).append_new(
        "faulty_lines", lines, ["file_id", "file_path", "line_no"]
    )
    return quarantine.drop("file_path")


def bond_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each bond file's header with the 26 expected columns."""
    return landing.detect_header_drift(Tables(spark, data_dir).landing_files)


def price_date_strays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted price files containing lines whose date differs from the file date."""
    return landing.find_date_mismatches(Tables(spark, data_dir).landing_files)


def feed_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, invalid numbers and value ranges per feed, day and column."""
    return landing.profile_cells(Tables(spark, data_dir).landing_files)


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each redelivered file against its previous version to distinguish duplicates from corrections."""
    return landing.diff_redeliveries(Tables(spark, data_dir).read("landing_files"))


def feed_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each day's files became usable and how many were never accepted."""
    tables = Tables(spark, data_dir)
    return landing.compute_timeliness(
        compute_file_verdicts(tables.landing_files, tables.calendar)
    )


def open_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejected files with no later accepted file of the same name, which still need a vendor correction."""
    tables = Tables(spark, data_dir)
    return landing.find_unresolved_rejections(
        compute_file_verdicts(tables.landing_files, tables.calendar)
    )


def arrival_event_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate arrival notifications and decode the bucket, path and size from each valid payload."""
    return decode_notifications(Tables(spark, data_dir).notices.distinct()).drop(
        "payload"
    )


def arrival_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths whose notification count differs from their landing file count."""
    files = Tables(spark, data_dir).read("landing_files")
    return landing.reconcile_notifications(
        files, arrival_event_decoding(spark, data_dir)
    )
