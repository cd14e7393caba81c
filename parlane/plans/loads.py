"""Queries that load vendor files and extracts into tables, then read the results back."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlane.execution import run_concurrently
from parlane.functions.dates import timestamp_ntz_literal
from parlane.jobs.combined import load_extracts
from parlane.jobs.ingest import ingest, ingest_leniently, bootstrap_feed_tables
from parlane.jobs.publishing import compact_prices, summarize_published_dates
from parlane.layouts import BOND, FEEDS, PRICE, Feed
from parlane.operators.feed_rows import conform_extracts
from parlane.session import session_now
from parlane.sinks.feed_table import FeedTable
from parlane.sinks.warehouse import Warehouse
from parlane.sources.extracts import parse_extracts
from parlane.sources.tables import Tables


def ingest_bond_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, clean and store the landed bond files."""
    return _ingest_feed(Tables(spark, data_dir), BOND, Warehouse(spark, output_dir))


def ingest_price_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, clean and store the landed price files."""
    return _ingest_feed(Tables(spark, data_dir), PRICE, Warehouse(spark, output_dir))


def merge_bond_redeliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the landed bond files into the stored history; a corrected file fully replaces its earlier version."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    bootstrap_feed_tables(tables, warehouse, [BOND])
    return _ingest_feed(tables, BOND, warehouse)


def merge_price_redeliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the landed price files into the stored history; a corrected file fully replaces its earlier version."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    bootstrap_feed_tables(tables, warehouse, [PRICE])
    return _ingest_feed(tables, PRICE, warehouse)


def lenient_bond_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the bond files that have the expected pricing date, keeping any numeric values that parse."""
    tables = Tables(spark, data_dir)
    return ingest_leniently(
        tables.landing_files, BOND, tables.calendar, Warehouse(spark, output_dir)
    )


def lenient_price_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the price files without validation, taking each row's pricing date from the file name."""
    return ingest_leniently(
        Tables(spark, data_dir).landing_files, PRICE, None, Warehouse(spark, output_dir)
    )


def headed_bond_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the processed bond table with the extracts whose header matches exactly, loaded as strings."""
    return load_extracts(
        Tables(spark, data_dir).extracts,
        BOND,
        Warehouse(spark, output_dir),
        session_now(spark),
    )


def headed_price_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the processed price table with the price extracts, loaded as strings with columns resolved by name."""
    return load_extracts(
        Tables(spark, data_dir).extracts,
        PRICE,
        Warehouse(spark, output_dir),
        session_now(spark),
    )


def conform_drifted_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename, reorder, cast and clean bond extract columns to match the table schema, tolerating schema drift."""
    return conform_extracts(
        parse_extracts(Tables(spark, data_dir).extracts, BOND), BOND
    )


def publish_feed_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_over: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Publish both feeds as catalog tables and summarize the published data by pricing date.

    The initial load publishes the history before ``cut_over``. Every run then appends any missing rows.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    table_names = {feed.name: f"published_{feed.table}" for feed in FEEDS}
    is_history = F.col("load_ts") < timestamp_ntz_literal(cut_over)

    def publish_feed(feed: Feed) -> None:
        feed_df = tables.read(feed.table)
        if not warehouse.files.exists(table_names[feed.name]):
            warehouse.append_missing(
                table_names[feed.name], feed_df.filter(is_history), "pricing_dt"
            )
        warehouse.append_missing(table_names[feed.name], feed_df, "pricing_dt")

    run_concurrently(spark, *(partial(publish_feed, feed) for feed in FEEDS))
    return summarize_published_dates(warehouse, table_names)


def compact_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the price table into live and archive tables, and return their row counts per pricing date."""
    live_df, archive_df = compact_prices(
        Tables(spark, data_dir).prices, Warehouse(spark, output_dir)
    )
    df = live_df.selectExpr("pricing_dt", "load_ts as live_load").union(
        archive_df.selectExpr("pricing_dt", "null")
    )
    return df.groupBy("pricing_dt").agg(
        F.count("live_load").alias("live_rows"),
        F.count_if(F.col("live_load").isNull()).alias("archived_rows"),
        F.count_distinct("live_load").alias("live_loads"),
    )


def _ingest_feed(tables: Tables, feed: Feed, warehouse: Warehouse) -> DataFrame:
    ingest(
        tables.landing_files,
        tables.calendar if feed is BOND else None,
        warehouse,
        [feed],
    )
    return FeedTable(warehouse, feed).read()
