"""Trading calendar operators and run scheduling.

A calendar has one row per day and asset class: 36,525 rows per class per century, regardless of feed
size. Each asset class therefore fits in a single task, and derived DataFrames are safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlane.functions.dates import business_date_range, date_range, is_business_day

FIXED_INCOME = "fixed income"


def calendar_days(calendar: DataFrame) -> DataFrame:
    """Filter the calendar to the fixed income asset class."""
    return calendar.filter(F.col("asset_class_desc") == FIXED_INCOME)


def trading_days(calendar: DataFrame) -> DataFrame:
    """Return each trading day as ``pricing_dt``, with its 1-based ``day_no``, ``previous_dt`` and ``next_dt``."""
    date_window = Window.partitionBy("asset_class_desc").orderBy("calendar_dt")
    return (
        calendar_days(calendar)
        .filter(_is_day_type("trading"))
        .coalesce(1)
        .select(
            F.col("calendar_dt").alias("pricing_dt"),
            F.row_number().over(date_window).cast("bigint").alias("day_no"),
            F.lag("calendar_dt").over(date_window).alias("previous_dt"),
            F.lead("calendar_dt").over(date_window).alias("next_dt"),
        )
    )


def run_windows(calendar: DataFrame) -> DataFrame:
    """Return each day as ``run_dt``, with its expected pricing date and any holidays since that date.

    ``expected_dt`` is the trading day whose number is one less than the run date's. Weekends and holidays
    repeat the previous number, so they look back two trading days. ``holidays`` lists the holidays from
    ``expected_dt`` through ``run_dt``; ``holiday_dt`` is the earliest and ``holiday_count`` is their count.
    """
    asset_class_window = Window.partitionBy("asset_class_desc")
    previous_day_window = asset_class_window.orderBy("trading_day_num").rangeBetween(
        -1, -1
    )
    day = F.col("calendar_dt")
    holidays = F.filter(
        "all_holidays",
        lambda holiday: holiday.between(F.col("expected_dt"), F.col("run_dt")),
    )
    return (
        calendar_days(calendar)
        .coalesce(1)
        .select(
            day.alias("run_dt"),
            F.max(F.when(_is_day_type("trading"), day))
            .over(previous_day_window)
            .alias("expected_dt"),
            F.collect_list(F.when(_is_day_type("holiday"), day))
            .over(asset_class_window)
            .alias("all_holidays"),
        )
        .select("run_dt", "expected_dt", holidays.alias("holidays"))
        .withColumns(
            {
                "holiday_dt": F.array_min("holidays"),
                "holiday_count": F.size("holidays").cast("bigint"),
            }
        )
    )


def run_schedule(calendar: DataFrame, all_holidays: bool = False) -> DataFrame:
    """Return each ``run_dt`` with its ``expected_dt``, ``holiday_dt`` and delivery dates (``days``).

    ``days`` holds the expected date and the first holiday since, or every holiday since if ``all_holidays`` is set.
    """
    holiday_dates = F.col("holidays") if all_holidays else F.array("holiday_dt")
    days = F.array_compact(F.concat(F.array("expected_dt"), holiday_dates))
    return run_windows(calendar).select(
        "run_dt", "expected_dt", "holiday_dt", days.alias("days")
    )


def with_run_schedule(
    runs: DataFrame, calendar: DataFrame, all_holidays: bool = False
) -> DataFrame:
    """Add the ``run_schedule`` columns to ``runs``; they are null for a ``run_dt`` outside the calendar."""
    return runs.join(
        F.broadcast(run_schedule(calendar, all_holidays)), "run_dt", "left"
    )


def business_day_runs(calendar: DataFrame, all_holidays: bool = False) -> DataFrame:
    """Return the ``run_schedule`` for Monday to Friday, including holidays."""
    return run_schedule(calendar, all_holidays).filter(is_business_day("run_dt"))


def get_calendar_range(calendar: DataFrame) -> tuple[date | None, date | None]:
    """Return the first and last dates of the fixed income calendar."""
    return tuple(
        calendar_days(calendar).agg(F.min("calendar_dt"), F.max("calendar_dt")).first()
    )


def runs_between(
    spark: SparkSession, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Return one ``run_dt`` per weekday in the inclusive range; an open-ended or reversed range yields no rows."""
    return _create_runs_df(
        spark,
        business_date_range(
            F.lit(start_date).cast("date"), F.lit(end_date).cast("date")
        ),
    )


def single_run(spark: SparkSession, run_date: date) -> DataFrame:
    """Return a single ``run_dt`` row, which may fall on any day of the week."""
    return _create_runs_df(spark, F.lit([run_date]))


def with_trading_days_elapsed(
    df: DataFrame, calendar: DataFrame, after: str, through: str, name: str
) -> DataFrame:
    """Add the number of trading days between the date columns ``after`` (exclusive) and ``through`` (inclusive)."""
    days = trading_days(calendar)
    fill_dates = F.sequence(
        "pricing_dt", F.coalesce(F.date_sub("next_dt", 1), "pricing_dt")
    )
    day_numbers = F.broadcast(days.select(F.explode(fill_dates), "day_no"))
    last_day = days.agg(F.max("pricing_dt")).scalar()
    for date_col in (after, through):
        day = F.least(F.col(date_col), last_day)
        df = (
            df.withColumn("day", day)
            .join(day_numbers.toDF("day", f"{date_col}_no"), "day", "left")
            .drop("day")
        )
    elapsed = F.coalesce(f"{through}_no", F.lit(0)) - F.coalesce(
        f"{after}_no", F.lit(0)
    )
    has_both_dates = F.col(after).isNotNull() & F.col(through).isNotNull()
    return df.withColumn(name, F.when(has_both_dates, elapsed)).drop(
        f"{after}_no", f"{through}_no"
    )


def extend_calendar(
    calendar: DataFrame, closures: DataFrame, through: date
) -> DataFrame:
    """Return the new rows that extend each asset class to ``through``, continuing its trading day numbers.

    A weekday is a holiday if a closure exactly matches its date and asset class.
    """
    last_days = calendar.groupBy("asset_class_desc").agg(
        F.max("calendar_dt").alias("last_dt"),
        F.max_by("trading_day_num", "calendar_dt").alias("last_num"),
    )
    closed = closures.select(
        F.col("closure_dt").alias("calendar_dt"),
        "asset_class_desc",
        F.lit(True).alias("closed"),
    )
    day_type = (
        F.when(~is_business_day("calendar_dt"), "weekend")
        .when(F.col("closed"), "holiday")
        .otherwise("trading")
    )
    new_trading_days = F.count_if(_is_day_type("trading")).over(
        Window.partitionBy("asset_class_desc").orderBy("calendar_dt")
    )
    return (
        last_days.withColumn(
            "calendar_dt",
            F.explode(date_range(F.date_add("last_dt", 1), F.lit(through))),
        )
        .join(closed.distinct(), ["calendar_dt", "asset_class_desc"], "left")
        .withColumn("trading_date_typ", day_type)
        .withColumn("trading_day_num", F.col("last_num") + new_trading_days)
        .select(
            "calendar_dt", "asset_class_desc", "trading_day_num", "trading_date_typ"
        )
    )


def build_calendar(
    closures: DataFrame, asset_classes: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Build a calendar from ``start_date`` to ``end_date``, numbering trading days from 1."""
    seed_calendar = closures.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(asset_classes))).alias("asset_class_desc"),
        F.lit(start_date - timedelta(days=1)).alias("calendar_dt"),
        F.lit(0).alias("trading_day_num"),
    )
    return extend_calendar(seed_calendar, closures, end_date)


def _create_runs_df(spark: SparkSession, run_dates: Column) -> DataFrame:
    return spark.range(1, numPartitions=1).select(F.explode(run_dates).alias("run_dt"))


def _is_day_type(day_type: str) -> Column:
    return F.col("trading_date_typ") == day_type
