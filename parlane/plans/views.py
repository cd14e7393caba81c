"""Queries for the calendar, the latest-load views and the delivery base that every export depends on."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parlane.jobs.publishing import register_views, run_sql
from parlane.operators import calendar, delivery, latest
from parlane.sources.messages import decode_requests, explode_requested_runs
from parlane.sources.tables import Tables

DELIVERY_OVERVIEW = """
SELECT base.pricing_date,
       days.trading_date_typ,
       count(*) AS base_rows,
       min(base.prices) AS lowest_price,
       max(base.prices) AS highest_price,
       max(base.oas_bps) AS widest_spread
FROM delivery_base AS base
JOIN trading_calendar AS days
  ON days.asset_class_desc = 'fixed income' AND date_format(days.calendar_dt, 'yyyyMMdd') = base.pricing_date
GROUP BY base.pricing_date, days.trading_date_typ
"""


def trading_calendar_extension(
    spark: SparkSession, data_dir: str, through: date = date(2025, 12, 31)
) -> DataFrame:
    """Generate the dates after the calendar's end, applying market closures and continuing the trading day numbers."""
    tables = Tables(spark, data_dir)
    return calendar.extend_calendar(tables.calendar, tables.closures, through)


def run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each possible run date with the previous trading day and the holiday that its delivery covers."""
    return calendar.run_windows(Tables(spark, data_dir).calendar).drop("holidays")


def requested_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand daily and backfill requests into run dates."""
    return explode_requested_runs(decode_requests(Tables(spark, data_dir).requests))


def newest_bond_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows from the latest bond load for each pricing date."""
    return latest.get_latest_load_per_date(Tables(spark, data_dir).bonds)


def newest_price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows from the latest price load for each pricing date."""
    return latest.get_latest_load_per_date(Tables(spark, data_dir).prices)


def current_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded price rows for each pricing date and CUSIP."""
    return latest.latest_load_rows(
        latest.drop_null_dates(Tables(spark, data_dir).prices)
    )


def current_bond_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded bond rows for each pricing date and CUSIP."""
    return latest.latest_load_rows(Tables(spark, data_dir).bonds)


def delivery_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current bond analytics with their scaled price, source files and trading day number."""
    return delivery.build_delivery_base(*Tables(spark, data_dir).feeds)


def adhoc_sql_on_views(
    spark: SparkSession,
    data_dir: str,
    statement: str = DELIVERY_OVERVIEW,
    all_text: bool = False,
) -> DataFrame:
    """Register the feed, calendar, latest-load and delivery base views, then run a SQL statement against them."""
    register_views(Tables(spark, data_dir).feeds)
    return run_sql(spark, statement, all_text)
