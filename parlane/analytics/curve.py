"""Attribution of daily price changes to yield curve and spread moves."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlane.analytics.regression import fit_per_group
from parlane.execution import checkpoint
from parlane.functions.amounts import finite_or_null_sql, positive_or_null
from parlane.layouts import KEY_RATES, SECURITY_DAY_KEYS
from parlane.operators.calendar import trading_days
from parlane.operators.latest import (
    get_daily_analytics,
    get_daily_prices,
    drop_null_cusips,
    aggregate_latest_load,
    aggregate_lots,
    security_history_window,
)
from parlane.operators.skew import (
    hint_shuffle_join,
    salted_join_by_security,
    find_hot_securities,
)

# Yield curve segments: up to 3 years, 4 to 10 years, and 15 years or more.
SEGMENTS = {"short": KEY_RATES[:6], "mid": KEY_RATES[6:13], "long": KEY_RATES[13:]}

# Larger daily changes are more likely bad prices than market moves, so they are excluded from regressions.
MAX_FITTED_CHANGE = 0.05
MIN_OBSERVATIONS = 10

# An overnight price change by more than this factor, in either direction, is most likely a decimal point error.
MAX_PRICE_RATIO = 5

_CURVE_FACTORS = {f"{segment}_bps": f"{segment}_effect" for segment in SEGMENTS}
_PREVIOUS_DAY_JOIN_KEYS = ["previous_dt", "cusip_id"]


def compute_price_changes(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return trading-day prices with ``change_bps``, for securities also priced on the previous trading day."""
    window = security_history_window()
    is_consecutive = F.lag("pricing_dt").over(window) == F.col("previous_dt")
    return (
        get_daily_prices(prices)
        .join(
            F.broadcast(trading_days(calendar).select("pricing_dt", "previous_dt")),
            "pricing_dt",
        )
        .withColumn(
            "previous_price", F.when(is_consecutive, F.lag("price").over(window))
        )
        .filter("previous_price is not null")
        .withColumn("change_bps", F.expr("(price / previous_price - 1) * 10000"))
    )


def fit_implied_curve_moves(
    bonds: DataFrame, prices: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Fit the short, mid and long curve moves, in basis points, that best explain each day's price changes."""
    exposures = _rename_to_previous_dt(
        _with_curve_effects(get_daily_analytics(bonds, KEY_RATES))
    )
    observations = compute_price_changes(prices, calendar).join(
        hint_shuffle_join(exposures), _PREVIOUS_DAY_JOIN_KEYS
    )
    return _fit_daily_regression(
        observations, "change_bps", _CURVE_FACTORS
    ).withColumnRenamed("observations", "bond_count")


def estimate_prices(
    bonds: DataFrame, prices: DataFrame, calendar: DataFrame, held_out: Column
) -> DataFrame:
    """Estimate the next trading day's price for each bond and day with both a price and analytics.

    Daily curve and market-wide spread moves are fitted on the bonds that aren't ``held_out``, then
    applied to each bond's previous-day durations. If no fit is available, the previous price is carried
    forward. ``actual_price`` is null where the vendor price is missing.
    """
    measures = (*KEY_RATES, "spread_duration")
    avg_exprs = (
        F.expr(f"coalesce(avg({finite_or_null_sql(name)}), 0) as {name}")
        for name in measures
    )
    exposures = _with_curve_effects(
        aggregate_latest_load(drop_null_cusips(bonds), SECURITY_DAY_KEYS, *avg_exprs)
    )
    factors = _CURVE_FACTORS | {"spread_bps": "spread_effect"}

    window = security_history_window()
    next_price = F.when(
        F.lead("pricing_dt").over(window) == F.col("next_dt"),
        F.lead("price").over(window),
    )
    observations = checkpoint(
        get_daily_prices(prices)
        .join(
            F.broadcast(trading_days(calendar).select("pricing_dt", "next_dt")),
            "pricing_dt",
        )
        .withColumn("actual_price", next_price)
        .filter("next_dt is not null")
        .join(hint_shuffle_join(exposures), list(SECURITY_DAY_KEYS))
        .selectExpr(
            "next_dt as pricing_dt",
            "cusip_id",
            "price as previous_price",
            "actual_price",
            "(actual_price / price - 1) * 10000 as change_bps",
            *_CURVE_FACTORS.values(),
            "-spread_duration as spread_effect",
        )
    )
    factor_moves = _fit_daily_regression(
        observations.filter(~held_out), "change_bps", factors
    )
    predicted_change = F.coalesce(_explained_bps(factors) / 10000, F.lit(0.0))
    clipped_change = F.greatest(
        F.least(predicted_change, F.lit(MAX_FITTED_CHANGE)), F.lit(-MAX_FITTED_CHANGE)
    )
    return (
        observations.join(F.broadcast(factor_moves), "pricing_dt", "left")
        .withColumn("predicted_price", F.col("previous_price") * (1 + clipped_change))
        .select(*SECURITY_DAY_KEYS, "previous_price", "actual_price", "predicted_price")
    )


def compute_return_attribution(
    bonds: DataFrame, prices: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Decompose each portfolio's return per trading day, in basis points of its opening value, into:

    - ``carry_bps``: coupon accrued over the calendar days since the previous trading day;
    - ``spread_bps``: each bond's spread change times its spread duration;
    - ``curve_bps``: its key rate durations times the day's curve move, fitted net of spread effects;
    - ``residual_bps``: the remainder, including the full price change of securities without analytics.

    Opening long lots are assumed to be held all day, so trades have no effect. Positions with implausible
    price jumps would dominate the result, so they get no weight and are counted in ``suspect_positions``.
    Similarly, a spread effect whose magnitude is 100% of the price or more is set to zero.
    """
    positions = aggregate_lots(
        prices,
        F.sum(positive_or_null("holdings_qty")).alias("quantity"),
        by=["currency_typ"],
    )
    opening_positions = _rename_to_previous_dt(positions.filter("quantity is not null"))
    is_plausible = (1 + F.col("change_bps") / 10000).between(
        1 / MAX_PRICE_RATIO, MAX_PRICE_RATIO
    )
    attribution_cols = (
        "total_bps",
        "carry_bps",
        "curve_bps",
        "spread_bps",
        "residual_bps",
    )
    return (
        salted_join_by_security(
            opening_positions,
            _compute_security_returns(bonds, prices, calendar),
            _PREVIOUS_DAY_JOIN_KEYS,
            find_hot_securities(prices),
        )
        .withColumn(
            "value", F.when(is_plausible, F.expr("quantity * previous_price / 100"))
        )
        .groupBy("pricing_dt", "portfolio_id", "currency_typ", "previous_dt")
        .agg(
            F.sum("value").alias("opening_value"),
            *(
                F.expr(f"try_divide(sum(value * {name}), sum(value)) as {name}")
                for name in attribution_cols
            ),
            F.count_if(~is_plausible).alias("suspect_positions"),
        )
    )


def _compute_security_returns(
    bonds: DataFrame, prices: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Extend ``compute_price_changes`` with the per-security components of ``compute_return_attribution``."""
    window = security_history_window()
    spread = F.nullif("oas_bps", F.lit(0)).cast("double")
    next_spread = F.when(
        F.lead("pricing_dt").over(window) == F.col("next_dt"),
        F.lead(spread).over(window),
    )
    exposures = (
        _with_curve_effects(
            get_daily_analytics(
                bonds, (*KEY_RATES, "spread_duration", "coupon_pct", "oas_bps")
            )
        )
        .join(
            F.broadcast(trading_days(calendar).select("pricing_dt", "next_dt")),
            "pricing_dt",
        )
        .withColumn("spread_effect", F.col("spread_duration") * (spread - next_spread))
    )
    returns = checkpoint(
        compute_price_changes(prices, calendar)
        .join(
            hint_shuffle_join(_rename_to_previous_dt(exposures)),
            _PREVIOUS_DAY_JOIN_KEYS,
            "left",
        )
        .selectExpr(
            *SECURITY_DAY_KEYS,
            "previous_dt",
            "previous_price",
            "change_bps",
            *_CURVE_FACTORS.values(),
            "coalesce(coupon_pct * datediff(pricing_dt, previous_dt) / 365 / previous_price * 10000, 0) as carry_bps",
            "if(abs(spread_effect) < 10000, spread_effect, 0) as spread_bps",
        )
    )
    curve_moves = _fit_daily_regression(
        returns.withColumn("net_bps", F.expr("change_bps - spread_bps")),
        "net_bps",
        _CURVE_FACTORS,
    )
    return (
        returns.join(F.broadcast(curve_moves), "pricing_dt", "left")
        .withColumn("curve_bps", F.coalesce(_explained_bps(_CURVE_FACTORS), F.lit(0.0)))
        .withColumn("residual_bps", F.expr("change_bps - curve_bps - spread_bps"))
        .withColumn("total_bps", F.expr("change_bps + carry_bps"))
    )


def _with_curve_effects(analytics: DataFrame) -> DataFrame:
    """Replace key rate durations with the price sensitivity to a one basis point rise in each curve segment."""
    effects = {
        f"{segment}_effect": F.expr(f"-({' + '.join(tenors)})")
        for segment, tenors in SEGMENTS.items()
    }
    return analytics.withColumns(effects).drop(*KEY_RATES)


def _rename_to_previous_dt(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("pricing_dt", "previous_dt")


def _fit_daily_regression(
    observations: DataFrame, target: str, factors: Mapping[str, str]
) -> DataFrame:
    """Return one row of coefficients for each date with enough complete, plausible observations."""
    valid_df = observations.filter(
        F.abs("change_bps") <= MAX_FITTED_CHANGE * 10000
    ).dropna(subset=list(factors.values()))
    return fit_per_group(valid_df, ["pricing_dt"], target, factors).filter(
        F.col("observations") >= MIN_OBSERVATIONS
    )


def _explained_bps(factors: Mapping[str, str]) -> Column:
    return F.expr(" + ".join(f"{move} * {effect}" for move, effect in factors.items()))
