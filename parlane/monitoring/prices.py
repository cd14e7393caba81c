"""Reports on each security's price and attribute history.

Rows are aggregated to one per security and date (or load) before any window is applied, so window partition
size is bounded by the length of a security's history, regardless of how many portfolios hold it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlane.functions.amounts import finite_or_null
from parlane.functions.paths import is_manual
from parlane.layouts import SECURITY_DAY_KEYS
from parlane.operators.calendar import trading_days, with_trading_days_elapsed
from parlane.operators.latest import (
    drop_null_dates,
    get_daily_prices,
    drop_null_cusips,
    security_history_window,
)

JUMP_THRESHOLD = 0.05
REVERSION_TOLERANCE = 0.02

_ATTRIBUTES = ("security_nm", "security_typ", "currency_typ")


def find_restatements(prices: DataFrame) -> DataFrame:
    """Return the loads whose highest finite price for a date and CUSIP differs from the previous load's."""
    load_window = Window.partitionBy(*SECURITY_DAY_KEYS).orderBy("load_ts")
    return (
        drop_null_dates(prices)
        .groupBy(*SECURITY_DAY_KEYS, "load_ts")
        .agg(
            F.max(finite_or_null("price_close_amt")).alias("new_price"),
            F.bool_or(is_manual(F.col("inv_source_cd"))).alias("is_manual"),
        )
        .select(
            *SECURITY_DAY_KEYS,
            "load_ts",
            F.lag("load_ts").over(load_window).alias("previous_load_ts"),
            F.lag("new_price").over(load_window).alias("old_price"),
            "new_price",
            "is_manual",
        )
        .filter("previous_load_ts is not null and old_price is distinct from new_price")
    )


def build_attribute_history(prices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 security master that tracks each CUSIP's name, type and currency."""
    complete_rows = drop_null_dates(prices).filter(
        " and ".join(f"{name} != ''" for name in ("cusip_id", *_ATTRIBUTES))
    )
    daily_attributes = (
        complete_rows.groupBy(*SECURITY_DAY_KEYS)
        .agg(F.max(F.struct("load_ts", *_ATTRIBUTES)).alias("latest"))
        .select(*SECURITY_DAY_KEYS, "latest.*")
    )
    period_window = Window.partitionBy("cusip_id").orderBy("first_dt")
    return _collapse_unchanged_periods(daily_attributes, _ATTRIBUTES).select(
        "cusip_id",
        F.col("first_dt").alias("valid_from"),
        F.lead("first_dt").over(period_window).alias("valid_to"),
        *_ATTRIBUTES,
        F.col("days").alias("days_seen"),
    )


def find_stale_price_periods(
    prices: DataFrame, calendar: DataFrame, min_days: int = 5
) -> DataFrame:
    """Return the periods in which a daily price was unchanged for at least ``min_days`` priced trading days."""
    trading_day_prices = get_daily_prices(prices).join(
        F.broadcast(trading_days(calendar)), "pricing_dt", "left_semi"
    )
    return (
        _collapse_unchanged_periods(trading_day_prices, ["price"])
        .filter(F.col("days") >= min_days)
        .selectExpr("cusip_id", "first_dt", "last_dt", "days as priced_days", "price")
    )


def detect_price_jumps(
    prices: DataFrame,
    threshold: float = JUMP_THRESHOLD,
    reversion_tolerance: float = REVERSION_TOLERANCE,
) -> DataFrame:
    """Return the daily prices that moved by more than ``threshold``, flagging whether the next price reverted."""
    return _compute_price_changes(prices, reversion_tolerance).filter(
        F.abs("change") > threshold
    )


def remove_price_spikes(prices: DataFrame) -> DataFrame:
    """Return the daily prices, excluding jumps that reverted (see ``detect_price_jumps``)."""
    is_spike = F.coalesce(
        (F.abs("change") > JUMP_THRESHOLD) & F.col("reverted"), F.lit(False)
    )
    return (
        _compute_price_changes(prices, REVERSION_TOLERANCE)
        .filter(~is_spike)
        .select(*SECURITY_DAY_KEYS, "price")
    )


def forward_fill_prices(
    bonds: DataFrame, prices: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Forward-fill daily prices to each date and CUSIP with analytics, adding the price's age in trading days."""
    target_keys = (
        drop_null_cusips(bonds)
        .selectExpr(*SECURITY_DAY_KEYS, "true as wanted")
        .distinct()
    )
    daily_prices = get_daily_prices(prices).withColumn("price_dt", F.col("pricing_dt"))
    filled_prices = (
        target_keys.unionByName(daily_prices, allowMissingColumns=True)
        .select(
            *SECURITY_DAY_KEYS,
            "wanted",
            F.max_by("price", "price_dt")
            .over(security_history_window())
            .alias("price"),
            F.max("price_dt").over(security_history_window()).alias("price_dt"),
        )
        .filter("wanted")
        .drop("wanted")
    )
    return with_trading_days_elapsed(
        filled_prices,
        calendar,
        after="price_dt",
        through="pricing_dt",
        name="age_trading_days",
    )


def _compute_price_changes(prices: DataFrame, reversion_tolerance: float) -> DataFrame:
    history_window = security_history_window()
    previous_price = F.lag("price").over(history_window)
    return get_daily_prices(prices).select(
        "cusip_id",
        "pricing_dt",
        F.lag("pricing_dt").over(history_window).alias("previous_dt"),
        previous_price.alias("previous_price"),
        "price",
        (F.col("price") / previous_price - 1).alias("change"),
        (
            F.abs(F.lead("price").over(history_window) / previous_price - 1)
            <= reversion_tolerance
        ).alias("reverted"),
    )


def _collapse_unchanged_periods(
    daily_rows: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse one row per CUSIP and date into one row per period of unchanged ``value_cols`` (gaps and islands)."""
    current = F.struct(*value_cols)
    return (
        daily_rows.withColumn(
            "changed",
            ~current.eqNullSafe(F.lag(current).over(security_history_window())),
        )
        .withColumn("stretch_no", F.count_if("changed").over(security_history_window()))
        .groupBy("cusip_id", "stretch_no", *value_cols)
        .agg(
            F.min("pricing_dt").alias("first_dt"),
            F.max("pricing_dt").alias("last_dt"),
            F.count("*").alias("days"),
        )
    )
