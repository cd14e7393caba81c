"""Portfolio valuation, risk and position changes, computed from the lots in the price feed.

Lots are first aggregated by date, portfolio and security. Joins to per-security data are salted to handle skew,
because nearly every portfolio holds a cash sweep note. Amounts are never summed across currencies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlane.execution import estimate_num_partitions
from parlane.functions.amounts import finite_or_null, positive_or_null
from parlane.layouts import HOLDING_DAY_KEYS, KEY_RATES, SECURITY_DAY_KEYS
from parlane.operators.latest import (
    drop_null_dates,
    get_daily_analytics,
    get_daily_prices,
    aggregate_latest_load,
    aggregate_lots,
)
from parlane.operators.skew import (
    hint_shuffle_join,
    salted_join_by_security,
    find_hot_securities,
)

PORTFOLIO_DAY_KEYS = ("pricing_dt", "portfolio_id", "currency_typ")
RISK_MEASURES = ("effective_duration", "convexity", "spread_duration", "oas_bps")
ISSUER_LENGTH = 6

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_ISSUER_SALT_BUCKETS = 64
_TIE_TOLERANCE = 1e-9
_MIN_TIE_CHAIN_RATIO = (1 - _TIE_TOLERANCE) ** 10_000_000


def compute_valuation(prices: DataFrame) -> DataFrame:
    """Aggregate market value per date and currency at four levels: portfolio and type, portfolio, type, and total."""
    value = finite_or_null("holdings_qty") * finite_or_null("price_close_amt") / 100
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("lot_count", "unvalued_lots", "market_value")
    ]
    base_keys = ["pricing_dt", "currency_typ"]
    portfolio_col = "portfolio_id"
    type_col = "security_typ"
    level = F.get(
        F.lit(["portfolio_type", "portfolio", "type", "total"]),
        F.grouping_id().cast("int"),
    )
    return (
        aggregate_lots(
            prices,
            F.count("*").alias("lot_count"),
            F.count_if(value.isNull()).alias("unvalued_lots"),
            F.sum(value).alias("market_value"),
            by=["currency_typ", type_col],
        )
        .groupBy(*base_keys, portfolio_col, type_col)
        .agg(*sum_exprs)
        .groupingSets(
            [
                [*base_keys, portfolio_col, type_col],
                [*base_keys, portfolio_col],
                [*base_keys, type_col],
                base_keys,
            ],
            *base_keys,
            portfolio_col,
            type_col,
        )
        .agg(level.alias("level"), *sum_exprs)
        .select(
            *base_keys,
            "level",
            portfolio_col,
            type_col,
            "lot_count",
            "unvalued_lots",
            "market_value",
        )
    )


def compute_risk_measures(bonds: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute value-weighted duration, convexity and spread, and analytics coverage, for each portfolio's long lots."""
    analytics = get_daily_analytics(bonds, RISK_MEASURES).withColumn(
        "covered", F.lit(True)
    )
    weighted_means = (
        f"try_divide(sum(value * {name}), sum(nvl2({name}, value, null))) as {name}"
        for name in RISK_MEASURES
    )
    return (
        salted_join_by_security(
            _aggregate_long_positions(prices),
            analytics,
            SECURITY_DAY_KEYS,
            find_hot_securities(prices),
            "left",
        )
        .groupBy(*PORTFOLIO_DAY_KEYS)
        .agg(
            F.sum("value").alias("market_value"),
            F.sum(F.when(F.col("covered"), F.col("value")).otherwise(0.0)).alias(
                "covered_value"
            ),
            *map(F.expr, weighted_means),
        )
    )


def compute_key_rate_exposure(bonds: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the ``dv01`` (loss per basis point) of each portfolio's long lots at each curve tenor.

    Tenors are unpivoted after aggregation to avoid shuffling 18 times as many rows.
    """
    dv01_exprs = [
        f"sum(value * nullif({tenor}, 0)) / 10000 as {tenor}_dv01"
        for tenor in KEY_RATES
    ]
    count_exprs = [
        f"sum(if({tenor} != 0, lots, 0)) as {tenor}_lots" for tenor in KEY_RATES
    ]
    stack_args = ", ".join(
        f"'{tenor}', {tenor}_dv01, {tenor}_lots" for tenor in KEY_RATES
    )
    return (
        salted_join_by_security(
            _aggregate_long_positions(prices),
            get_daily_analytics(bonds, KEY_RATES),
            SECURITY_DAY_KEYS,
            find_hot_securities(prices),
        )
        .groupBy(*PORTFOLIO_DAY_KEYS)
        .agg(*map(F.expr, dv01_exprs + count_exprs))
        .selectExpr(
            *PORTFOLIO_DAY_KEYS,
            f"stack({len(KEY_RATES)}, {stack_args}) as (tenor, dv01, lot_count)",
        )
        .filter("lot_count > 0")
    )


def detect_position_changes(prices: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return the positions that each portfolio opened, closed, increased or decreased since its previous date."""
    window = Window.partitionBy("portfolio_id", "cusip_id").orderBy("day")
    positions = (
        aggregate_lots(
            prices.filter("cusip_id != ''"),
            F.sum(finite_or_null("holdings_qty")).alias("quantity"),
        )
        .withColumnRenamed("pricing_dt", "day")
        .withColumns(
            {
                "held_before": F.lag("day").over(window),
                "quantity_before": F.lag("quantity").over(window),
                "held_after": F.lead("day").over(window),
            }
        )
        .join(
            hint_shuffle_join(
                _get_portfolio_dates(prices).withColumnRenamed("pricing_dt", "day")
            ),
            ["portfolio_id", "day"],
        )
    )
    held_on_previous_date = F.expr("held_before <=> date_before")
    held_on_next_date = F.expr("held_after <=> date_after")
    qty_delta = F.col("quantity") - F.col("quantity_before")
    change_type = (
        F.when(~held_on_previous_date, "opened")
        .when(qty_delta > tolerance, "increased")
        .when(qty_delta < -tolerance, "decreased")
    )
    stack_sql = """stack(2, day, date_before, arriving, opening_qty, quantity,
                            date_after, day, leaving, quantity, 0d)
                   as (pricing_dt, previous_dt, change, old_qty, new_qty)"""
    return (
        positions.withColumns(
            {
                "arriving": change_type,
                "opening_qty": F.when(
                    held_on_previous_date, F.col("quantity_before")
                ).otherwise(0.0),
                "leaving": F.when(~held_on_next_date, "closed"),
            }
        )
        .selectExpr("portfolio_id", "cusip_id", stack_sql)
        .filter("change is not null")
        .select(
            "portfolio_id",
            "pricing_dt",
            "cusip_id",
            "previous_dt",
            "change",
            "old_qty",
            "new_qty",
        )
    )


def compute_monthly_returns(prices: DataFrame) -> DataFrame:
    """Compute monthly price-only ``growth`` by revaluing each period's opening lots and compounding the returns."""
    hot_securities = find_hot_securities(prices)
    daily_prices = get_daily_prices(prices)
    opening_positions = (
        aggregate_lots(
            prices,
            F.sum(positive_or_null("holdings_qty")).alias("quantity"),
            by=["currency_typ"],
        )
        .filter("quantity is not null")
        .join(
            hint_shuffle_join(_get_portfolio_dates(prices)),
            ["portfolio_id", "pricing_dt"],
        )
    )
    period_end_positions = salted_join_by_security(
        opening_positions, daily_prices, SECURITY_DAY_KEYS, hot_securities
    ).selectExpr(
        "date_after as pricing_dt",
        "portfolio_id",
        "currency_typ",
        "cusip_id",
        "quantity",
        "price as opening_price",
    )
    return (
        salted_join_by_security(
            period_end_positions, daily_prices, SECURITY_DAY_KEYS, hot_securities
        )
        .groupBy(*PORTFOLIO_DAY_KEYS)
        .agg(
            F.expr(
                "try_divide(sum(quantity * price), sum(quantity * opening_price)) as factor"
            )
        )
        .groupBy(
            "portfolio_id",
            "currency_typ",
            F.trunc("pricing_dt", "month").alias("month_start"),
        )
        .agg(
            F.product("factor").alias("growth"), F.count("factor").alias("period_count")
        )
    )


def compute_issuer_concentration(prices: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` issuers by long market value per portfolio and day, with their share of the total.

    Floating-point sums depend on summation order, so adjacent values within a relative tolerance of 1e-9 are tied.
    Ties are transitive and broken by ascending issuer. Issuers are prefiltered within salt buckets so that no single
    task processes an entire portfolio.
    """
    value = F.col("market_value")
    num_partitions = estimate_num_partitions(prices.sparkSession, prices.count())
    rank_window = Window.partitionBy(*PORTFOLIO_DAY_KEYS).orderBy(value.desc())
    share = F.try_divide(
        value, F.sum("lane_total").over(rank_window.rowsBetween(*_UNBOUNDED_FRAME))
    )
    return (
        _prefilter_top_issuers(prices, top, num_partitions)
        .repartition(num_partitions, *PORTFOLIO_DAY_KEYS)
        .withColumns(
            {
                "share": share,
                "opens_tier": _is_below_with_tolerance(
                    value, F.lag(value).over(rank_window)
                ),
            }
        )
        .withColumn("tier", F.count_if("opens_tier").over(rank_window))
        .withColumn(
            "issuer_rank", F.row_number().over(rank_window.orderBy("tier", "issuer"))
        )
        .filter(F.col("issuer_rank") <= top)
        .select(*PORTFOLIO_DAY_KEYS, "issuer_rank", "issuer", "market_value", "share")
    )


def _prefilter_top_issuers(
    prices: DataFrame, top: int, num_partitions: int
) -> DataFrame:
    """Hash each portfolio's issuers into salt buckets (``lane``) and keep the candidates for each bucket's ``top``.

    The first row of each bucket also holds the bucket total in ``lane_total``. All loads of a holding hash to the
    same bucket, so selecting the latest lots, aggregating and ranking share a single shuffle.
    """
    bucket_keys = [*PORTFOLIO_DAY_KEYS, "lane"]
    value = F.col("market_value")
    rank_window = Window.partitionBy(*bucket_keys).orderBy(value.desc(), "issuer")
    bucket_window = rank_window.rowsBetween(*_UNBOUNDED_FRAME)
    # Transitive ties can span buckets. A chain would need ten million issuers to extend below this cutoff.
    is_below_cutoff = _is_below_with_tolerance(
        value, F.nth_value(value, top).over(bucket_window) * _MIN_TIE_CHAIN_RATIO
    )
    is_excess_tie = value.eqNullSafe(F.lag(value, top).over(rank_window))
    bucket_total = F.when(
        F.row_number().over(rank_window) == 1, F.sum(value).over(bucket_window)
    )
    issuer = F.substring("cusip_id", 1, ISSUER_LENGTH)
    salted_prices = (
        prices.filter("cusip_id != ''")
        .withColumn("lane", F.pmod(F.xxhash64(issuer), F.lit(_ISSUER_SALT_BUCKETS)))
        .repartition(num_partitions, "pricing_dt", "portfolio_id", "lane")
    )
    return (
        _aggregate_long_positions(salted_prices, [*HOLDING_DAY_KEYS, "lane"])
        .withColumn("issuer", issuer)
        .groupBy(*bucket_keys, "issuer")
        .agg(F.sum("value").alias("market_value"))
        .withColumns(
            {"lane_total": bucket_total, "is_out": is_below_cutoff | is_excess_tie}
        )
        .filter("not is_out")
    )


def _is_below_with_tolerance(value: Column, other: Column) -> Column:
    return F.coalesce(value < other * (1 - _TIE_TOLERANCE), F.lit(False))


def _aggregate_long_positions(
    prices: DataFrame, holding_keys: Sequence[str] = HOLDING_DAY_KEYS
) -> DataFrame:
    """Sum the ``value`` and count the ``lots`` with a positive quantity and price, per holding and currency."""
    value = positive_or_null("holdings_qty") * positive_or_null("price_close_amt") / 100
    agg_exprs = F.sum(value).alias("value"), F.count(value).alias("lots")
    return (
        aggregate_latest_load(
            drop_null_dates(prices), holding_keys, *agg_exprs, by=["currency_typ"]
        )
        .drop("load_ts")
        .filter("lots > 0")
    )


def _get_portfolio_dates(prices: DataFrame) -> DataFrame:
    """Return each portfolio's distinct dates, with its previous (``date_before``) and next (``date_after``) date."""
    window = Window.partitionBy("portfolio_id").orderBy("pricing_dt")
    return (
        drop_null_dates(prices)
        .select("portfolio_id", "pricing_dt")
        .distinct()
        .withColumn("date_before", F.lag("pricing_dt").over(window))
        .withColumn("date_after", F.lead("pricing_dt").over(window))
    )
