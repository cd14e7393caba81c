"""Combined batch job: load extracts with header rows, then write one day's delivery base as Parquet."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlane.execution import run_concurrently
from parlane.functions.dates import timestamp_ntz_literal
from parlane.layouts import BOND, FEEDS, Feed
from parlane.operators.calendar import run_windows
from parlane.operators.delivery import build_delivery_base
from parlane.operators.feed_rows import parse_extracts_as_text
from parlane.session import session_now
from parlane.sinks.warehouse import Warehouse
from parlane.sources.extracts import has_exact_header, parse_extracts
from parlane.sources.folders import read_extract_folder
from parlane.sources.tables import StoredFeeds

FINAL_OUTPUT = "final_output"
REJECTED_EXTRACTS = "rejected_extracts"


def load_extracts(
    extracts: DataFrame, feed: Feed, warehouse: Warehouse, run_ts: datetime
) -> DataFrame:
    """Overwrite ``processed_<feed>`` with the feed's extracts, parsed as strings, and return that table.

    Price columns are resolved by name. Bond extracts whose header doesn't match exactly are recorded in
    ``rejected_extracts`` instead of being loaded.
    """
    parsed_df = parse_extracts(extracts, feed)
    if feed is BOND:
        rejected_df = parsed_df.filter(~has_exact_header(feed)).select(
            "extract_id", "file_path", "header"
        )
        warehouse.append_new(
            REJECTED_EXTRACTS, rejected_df, ["extract_id", "file_path"]
        )
        parsed_df = parsed_df.filter(has_exact_header(feed))
    return warehouse.overwrite(
        f"processed_{feed.name}", parse_extracts_as_text(parsed_df, feed, run_ts)
    )


def write_final_output(
    run_dt: date, feeds: StoredFeeds, warehouse: Warehouse, run_ts: datetime
) -> DataFrame:
    """Overwrite the run date's ``final_output`` partition with the full, unvalidated delivery base and return it.

    Nothing is written unless both feeds have data for the trading day before the run date.
    """
    run_window = (
        run_windows(feeds.calendar)
        .filter(F.col("run_dt") == run_dt)
        .select("expected_dt")
        .first()
    )
    is_expected_date = F.col("pricing_dt") == F.lit(
        run_window and run_window.expected_dt
    ).cast("date")
    bonds = feeds.bonds.filter(is_expected_date)
    prices = feeds.prices.filter(is_expected_date)
    output_df = build_delivery_base(bonds, prices, feeds.calendar).withColumns(
        {
            "load_ts": timestamp_ntz_literal(run_ts),
            "processing_date": F.lit(run_dt.isoformat()),
        }
    )
    if bonds.isEmpty() or prices.isEmpty():
        return output_df.limit(0)
    return warehouse.overwrite_partition(
        FINAL_OUTPUT, output_df, "processing_date", run_dt.isoformat()
    )


def load_and_export(
    extracts: DataFrame, run_dt: date, feeds: StoredFeeds, warehouse: Warehouse
) -> DataFrame:
    """Load the extracts for both feeds, then export from the stored feeds and return the exported rows."""
    run_ts = session_now(warehouse.spark)
    load_actions = (
        partial(load_extracts, extracts, feed, warehouse, run_ts) for feed in FEEDS
    )
    run_concurrently(warehouse.spark, *load_actions)
    return write_final_output(run_dt, feeds, warehouse, run_ts)


def load_folder_and_export(
    input_dir: str,
    run_dt: date,
    feeds: StoredFeeds,
    warehouse: Warehouse,
    prefix: str = "",
) -> DataFrame:
    """Run ``load_and_export`` on the CSV files under ``input_dir``, optionally limited to the subfolder ``prefix``."""
    return load_and_export(
        read_extract_folder(warehouse.spark, input_dir, prefix),
        run_dt,
        feeds,
        warehouse,
    )
