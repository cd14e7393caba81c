"""Data quality reports on the stored feeds: completeness, internal consistency and cross-feed reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlane.functions.amounts import finite_or_null, finite_or_null_sql
from parlane.functions.text import to_number
from parlane.layouts import BOND, KEY_RATES, PRICE, SECURITY_DAY_KEYS
from parlane.operators.calendar import trading_days
from parlane.operators.delivery import (
    missing_feed_reason,
    feed_presence_flags,
    with_feed_presence,
)
from parlane.operators.latest import (
    drop_null_dates,
    drop_null_cusips,
    latest_load_rows,
    aggregate_latest_load,
    aggregate_lots,
    security_history_window,
)
from parlane.operators.skew import hint_shuffle_join


def feed_presence(
    bonds: DataFrame, prices: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Report, for every trading day, whether each feed has rows and therefore whether the day is 'ready'."""
    daily_presence = with_feed_presence(
        trading_days(calendar).select("pricing_dt"), bonds, prices
    )
    return daily_presence.withColumn(
        "status", F.coalesce(missing_feed_reason(), F.lit("ready"))
    )


def find_portfolio_gaps(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the ranges of missing trading days between each portfolio's first and last appearance."""
    portfolio_window = Window.partitionBy("portfolio_id").orderBy("day_no")
    return (
        prices.select("portfolio_id", "pricing_dt")
        .distinct()
        .join(F.broadcast(trading_days(calendar)), "pricing_dt")
        .select(
            "portfolio_id",
            F.lag("next_dt").over(portfolio_window).alias("first_dt"),
            F.col("previous_dt").alias("last_dt"),
            (F.col("day_no") - F.lag("day_no").over(portfolio_window) - 1).alias(
                "missing_days"
            ),
        )
        .filter("missing_days > 0")
    )


def find_coverage_gaps(bonds: DataFrame, prices: DataFrame) -> DataFrame:
    """Return securities missing from one feed on a date both feeds cover, with their last-seen date in that feed."""
    flags = drop_null_dates(feed_presence_flags(bonds, prices, SECURITY_DAY_KEYS))
    covered_dates = feed_presence_flags(bonds, prices, ["pricing_dt"]).filter(
        "has_bond and has_price"
    )
    history_window = security_history_window()
    pricing_dt = F.col("pricing_dt")
    has_bond = F.col("has_bond")
    last_bond_dt, last_price_dt = (
        F.max(F.when(flag, pricing_dt)).over(history_window)
        for flag in (has_bond, F.col("has_price"))
    )
    return (
        drop_null_cusips(flags)
        .withColumn("missing_feed", F.when(has_bond, PRICE.name).otherwise(BOND.name))
        .withColumn(
            "last_seen_dt", F.when(has_bond, last_price_dt).otherwise(last_bond_dt)
        )
        .filter("has_bond != has_price")
        .join(F.broadcast(covered_dates), "pricing_dt", "left_semi")
        .select(*SECURITY_DAY_KEYS, "missing_feed", "last_seen_dt")
    )


def find_accrual_breaks(bonds: DataFrame) -> DataFrame:
    """Return the current bond rows whose accrued interest is 'not_a_number' or 'above_annual_coupon'.

    The accrual is stored and delivered as a string, so file validation doesn't cover it.
    """
    accrued = to_number(F.col("accrual_amt"), groups_digits=True)
    annual_coupon = F.abs(F.col("par_value") * finite_or_null("coupon_pct") / 100)
    finding = F.when(accrued.isNull(), "not_a_number").when(
        F.abs(accrued) > annual_coupon, "above_annual_coupon"
    )
    return (
        latest_load_rows(drop_null_cusips(bonds))
        .filter("accrual_amt != ''")
        .select(
            *SECURITY_DAY_KEYS,
            "accrual_amt",
            annual_coupon.alias("annual_coupon"),
            finding.alias("finding"),
        )
        .filter("finding is not null")
    )


def find_par_breaks(
    bonds: DataFrame, prices: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Return the dates and CUSIPs whose par value in the bond feed doesn't reconcile with total portfolio holdings."""
    holdings = (
        aggregate_lots(prices, F.sum(finite_or_null("holdings_qty")).alias("quantity"))
        .groupBy(*SECURITY_DAY_KEYS)
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("held_qty"),
            F.count("*").alias("portfolio_count"),
        )
    )
    return (
        aggregate_latest_load(
            drop_null_cusips(bonds),
            SECURITY_DAY_KEYS,
            F.max("par_value").alias("par_value"),
        )
        .join(hint_shuffle_join(holdings), list(SECURITY_DAY_KEYS))
        .selectExpr(
            *SECURITY_DAY_KEYS,
            "par_value",
            "held_qty",
            "par_value - held_qty as difference",
            "portfolio_count",
        )
        .filter(F.abs("difference") > tolerance)
    )


def find_key_rate_breaks(bonds: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Return the current bond rows whose key rate durations are incomplete or don't sum to the effective duration."""
    missing_count_sql = " + ".join(
        f"int({finite_or_null_sql(name)} is null)"
        for name in ("effective_duration", *KEY_RATES)
    )
    raw_gap = F.expr(f"{' + '.join(KEY_RATES)} - effective_duration")
    finding = F.when(F.col("missing_values") > 0, "incomplete").when(
        F.abs("gap") > tolerance, "mismatch"
    )
    # Prefilter on the raw sum to discard nearly all rows before counting missing values and rounding.
    is_candidate = F.coalesce(F.abs(raw_gap) > tolerance - 1e-4, F.lit(True))
    return (
        latest_load_rows(drop_null_cusips(bonds))
        .filter(is_candidate)
        .withColumn("missing_values", F.expr(missing_count_sql))
        .withColumn("gap", F.when(F.col("missing_values") == 0, F.round(raw_gap, 4)))
        .select(*SECURITY_DAY_KEYS, finding.alias("finding"), "missing_values", "gap")
        .filter("finding is not null")
    )
