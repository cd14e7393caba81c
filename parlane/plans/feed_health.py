"""Data quality queries that check the completeness and plausibility of the stored feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlane.monitoring import feeds, prices, sketches
from parlane.sources.tables import Tables


def feed_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed has data for each trading day."""
    return feeds.feed_presence(*Tables(spark, data_dir).feeds)


def missing_portfolio_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading days on which a portfolio is missing from the price feed."""
    tables = Tables(spark, data_dir)
    return feeds.find_portfolio_gaps(tables.prices, tables.calendar)


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find securities that appear in only one feed and are therefore silently dropped from the delivery."""
    tables = Tables(spark, data_dir)
    return feeds.find_coverage_gaps(tables.bonds, tables.prices)


def par_holdings_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the analytics vendor's par value and the total quantity held across portfolios."""
    tables = Tables(spark, data_dir)
    return feeds.find_par_breaks(tables.bonds, tables.prices)


def key_rate_sum_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bonds whose key rate durations are incomplete or don't sum to their effective duration."""
    return feeds.find_key_rate_breaks(Tables(spark, data_dir).bonds)


def accrual_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bonds whose accrued interest is non-numeric or exceeds the annual coupon."""
    return feeds.find_accrual_breaks(Tables(spark, data_dir).bonds)


def price_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored prices that were restated by reloads or manual loads."""
    return prices.find_restatements(Tables(spark, data_dir).prices)


def security_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 security master from the price feed's names, types and currencies."""
    return prices.build_attribute_history(Tables(spark, data_dir).prices)


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that were unchanged for five or more consecutive priced trading days."""
    tables = Tables(spark, data_dir)
    return prices.find_stale_price_periods(tables.prices, tables.calendar)


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price moves of more than 5% and flag one-day spikes that revert."""
    return prices.detect_price_jumps(Tables(spark, data_dir).prices)


def price_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the latest valid price for each bond and date, and report that price's age."""
    return prices.forward_fill_prices(*Tables(spark, data_dir).feeds)


def approx_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of securities and security-days per feed and month."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_distinct_counts(tables.bonds, tables.prices)


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily spread and duration quantiles to detect distribution drift in vendor files."""
    return sketches.estimate_spread_quantiles(Tables(spark, data_dir).bonds)


def approx_most_held_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent securities in the price feed, where a bad price affects the most holdings."""
    return sketches.estimate_most_held_securities(Tables(spark, data_dir).prices)
