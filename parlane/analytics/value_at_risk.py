"""Historical simulation value at risk (VaR): revalue each day's holdings using the returns of every past trading day.

Prices per security and quantities per holding are shuffled as arrays, with at most one element per trading day.
Portfolio losses are a single matrix product, (days x securities) by (securities x scenarios), which avoids
materializing a row per scenario.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlane.analytics.portfolios import PORTFOLIO_DAY_KEYS
from parlane.execution import checkpoint, estimate_num_partitions
from parlane.functions.amounts import finite_or_null
from parlane.monitoring.prices import remove_price_spikes
from parlane.operators.calendar import trading_days
from parlane.operators.latest import (
    aggregate_lots,
    filter_by_dates,
    security_history_window,
)
from parlane.operators.skew import salted_join_by_security, find_hot_securities

_ROWS_PER_LANE = 200_000


def compute_historical_var(
    prices: DataFrame, calendar: DataFrame, one_in: int = 20
) -> DataFrame:
    """Compute value at risk and expected shortfall at a tail probability of ``1 / one_in``.

    Returns one row per trading day, portfolio and currency once ``one_in`` days of returns are available. Reverting
    price spikes are treated as missing, and the return is null if a price more than doubles or halves. Short lots
    gain when prices fall.
    """
    days = trading_days(calendar).select("pricing_dt", "day_no")
    hot_securities = checkpoint(find_hot_securities(prices))
    quotes = _with_daily_returns(
        remove_price_spikes(prices).join(F.broadcast(days), "pricing_dt")
    )
    price_series = checkpoint(
        _collect_time_series(quotes, ["cusip_id"], "quoted_on", "price", "move")
    )
    returns_by_date = price_series.selectExpr(
        "inline(arrays_zip(quoted_on, move))"
    ).groupBy("quoted_on")
    scenario_flags = dict(sorted(returns_by_date.agg(F.count("move") > 0).collect()))
    report_dates = [
        day
        for day, count in zip(scenario_flags, accumulate(scenario_flags.values()))
        if count >= one_in
    ]

    num_partitions = estimate_num_partitions(prices.sparkSession, prices.count())
    partitioned_prices = filter_by_dates(prices, report_dates).repartition(
        num_partitions, "portfolio_id", "cusip_id"
    )
    positions = aggregate_lots(
        partitioned_prices,
        F.sum(finite_or_null("holdings_qty")).alias("quantity"),
        by=["currency_typ"],
    )
    holding_keys = ["portfolio_id", "currency_typ", "cusip_id"]
    holdings = _collect_time_series(
        positions.filter("quantity is not null"), holding_keys, "held_on", "quantity"
    )
    partial_losses = _compute_scenario_losses(
        _with_salt_buckets(
            salted_join_by_security(
                holdings, price_series, ["cusip_id"], hot_securities
            ),
            prices,
        ),
        scenario_flags,
    )

    def tail_losses(losses: Column | str) -> Column:
        return F.slice(
            F.sort_array(losses, asc=False),
            1,
            F.ceil(F.col("scenario_count") / one_in).cast("int"),
        )

    total_losses_sql = "aggregate(slice(parts, 2, size(parts)), parts[0], (total, part) -> zip_with(total, part, (a, b) -> a + b))"
    # Losses are already final for portfolios with a single salt bucket, so only the tail needs to be shuffled.
    return (
        partial_losses.withColumn(
            "losses",
            F.when(F.col("lanes") == 1, tail_losses("losses")).otherwise(
                F.col("losses")
            ),
        )
        .groupBy(*PORTFOLIO_DAY_KEYS, "scenario_count")
        .agg(F.collect_list("losses").alias("parts"))
        .withColumn("worst", tail_losses(F.expr(total_losses_sql)))
        .selectExpr(
            *PORTFOLIO_DAY_KEYS,
            "scenario_count",
            "element_at(worst, -1) as value_at_risk",
            "aggregate(worst, 0d, (total, loss) -> total + loss) / size(worst) as expected_shortfall",
        )
    )


def _with_daily_returns(quotes: DataFrame) -> DataFrame:
    price = F.col("price")
    previous_price = F.lag("price").over(security_history_window())
    is_consecutive = (
        F.lag("day_no").over(security_history_window()) == F.col("day_no") - 1
    )
    is_plausible = (price <= 2 * previous_price) & (previous_price <= 2 * price)
    return quotes.withColumn(
        "move", F.when(is_consecutive & is_plausible, price / previous_price - 1)
    )


def _collect_time_series(
    df: DataFrame, keys: Sequence[str], dates_col: str, *value_cols: str
) -> DataFrame:
    """Return one row per key, with pricing dates in the ``dates_col`` array and an aligned array per value column."""
    series = df.groupBy(*keys).agg(
        F.collect_list(
            F.struct(F.col("pricing_dt").alias(dates_col), *value_cols)
        ).alias("days")
    )
    return series.select(*keys, *(f"days.{name}" for name in (dates_col, *value_cols)))


def _with_salt_buckets(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Add a salt bucket (``lane``) and the portfolio's bucket count (``lanes``), sized so each bucket fits one task."""
    large_portfolios = (
        prices.groupBy(F.col("portfolio_id").alias("large_id"))
        .count()
        .filter(F.col("count") > _ROWS_PER_LANE)
    )
    num_buckets = F.coalesce(F.ceil(F.col("count") / _ROWS_PER_LANE), F.lit(1))
    return holdings.join(
        F.broadcast(large_portfolios), F.expr("portfolio_id <=> large_id"), "left"
    ).select(
        *holdings.columns,
        num_buckets.alias("lanes"),
        F.pmod(F.xxhash64("cusip_id"), num_buckets).alias("lane"),
    )


def _compute_scenario_losses(
    holdings: DataFrame, scenario_flags: dict[date, bool]
) -> DataFrame:
    """Compute date-ordered ``losses`` under all scenarios to date, for each salt bucket and day with a priced lot.

    ``scenario_flags`` must map every date with a quote, in ascending order, to whether it is a scenario.
    """
    dates = np.array(list(scenario_flags), "datetime64[D]")
    scenario_mask = np.array(list(scenario_flags.values()), bool)
    scenario_counts = np.cumsum(scenario_mask)
    group_keys = ["portfolio_id", "currency_typ", "lanes"]

    def revalue(table: pa.Table) -> pa.Table:
        def pivot_by_date(dates_col: str, value_col: str) -> np.ndarray:
            date_lists = table[dates_col].combine_chunks()
            values = table[value_col].combine_chunks().flatten()
            matrix = np.full((len(table), len(dates)), np.nan)
            date_indices = np.searchsorted(
                dates, date_lists.flatten().to_numpy(zero_copy_only=False)
            )
            matrix[date_lists.value_parent_indices().to_numpy(), date_indices] = (
                values.to_numpy(zero_copy_only=False)
            )
            return matrix

        market_values = (
            pivot_by_date("held_on", "quantity")
            * pivot_by_date("quoted_on", "price")
            / 100
        )
        returns = pivot_by_date("quoted_on", "move")[:, scenario_mask]
        is_missing = np.isnan(market_values)
        has_positions = ~is_missing.all(axis=0)
        losses = 0 - np.where(is_missing, 0, market_values)[
            :, has_positions
        ].T @ np.where(np.isnan(returns), 0, returns)
        counts = scenario_counts[has_positions]
        losses_to_date = losses[np.arange(losses.shape[1]) < counts[:, None]]
        loss_lists = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)).astype(np.int32), losses_to_date
        )
        key_arrays = {
            name: pa.repeat(table[name][0], len(counts)) for name in group_keys
        }
        return pa.table(
            key_arrays
            | {
                "pricing_dt": dates[has_positions],
                "scenario_count": counts,
                "losses": loss_lists,
            }
        )

    schema = "portfolio_id string, currency_typ string, lanes bigint, pricing_dt date, scenario_count bigint"
    return holdings.groupBy(*group_keys, "lane").applyInArrow(
        revalue, f"{schema}, losses array<double>"
    )
