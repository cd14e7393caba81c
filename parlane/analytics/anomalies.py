"""Anomaly scoring for values that pass rule-based validation but are still likely to be wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlane.execution import checkpoint
from parlane.layouts import SECURITY_DAY_KEYS
from parlane.operators.calendar import trading_days
from parlane.operators.latest import (
    get_daily_analytics,
    get_daily_prices,
    security_history_window,
)

# Daily change treated as noise for each scored measure, regardless of historical volatility:
# 0.1% of price, 1 basis point of spread, and 0.01 years of duration.
NOISE_FLOORS = {"price": 0.001, "spread": 1.0, "duration": 0.01}

_MIN_HISTORY = 5
_MIN_PEER_COUNT = 5

# Half of a normal distribution lies within this many standard deviations of the mean.
_NORMAL_QUARTILE_Z_SCORE = 0.6745


def compute_anomaly_scores(
    bonds: DataFrame,
    prices: DataFrame,
    calendar: DataFrame,
    lookback: int = 20,
    threshold: float = 6.0,
) -> DataFrame:
    """Compute robust z-scores for price, spread and duration per security and trading day.

    The change since the last observation is adjusted by subtracting the median change of peers with
    similar duration. It is scaled by the larger of that day's peer dispersion and the security's own
    volatility over the last ``lookback`` days. Market-wide moves, consistently volatile bonds and
    reversions after a bad value do not score high. ``score`` is the maximum across the three measures,
    and ``measure`` identifies which one produced it.
    """
    changes = checkpoint(_compute_daily_changes(bonds, prices, calendar))
    peer_stats = changes.groupBy("pricing_dt", "peer_group").agg(
        *map(_peer_quartiles, NOISE_FLOORS)
    )
    peer_adjusted_changes = {
        name: F.expr(f"{name} - coalesce({name}_quartiles[1], 0)")
        for name in NOISE_FLOORS
    }
    lookback_window = security_history_window().rowsBetween(-lookback, -1)
    scores = {name: F.col(f"{name}_score") for name in NOISE_FLOORS}
    max_score_measure = F.coalesce(
        *(F.when(score == F.col("score"), name) for name, score in scores.items())
    )
    return (
        changes.join(F.broadcast(peer_stats), ["pricing_dt", "peer_group"])
        .withColumns(peer_adjusted_changes)
        .withColumns(
            {
                f"{name}_past": F.collect_list(name).over(lookback_window)
                for name in NOISE_FLOORS
            }
        )
        .select(*SECURITY_DAY_KEYS, *map(_anomaly_score, NOISE_FLOORS))
        .withColumn("score", F.greatest(*scores.values()))
        .filter("score is not null")
        .withColumns(
            {"measure": max_score_measure, "is_anomaly": F.col("score") > threshold}
        )
    )


def _compute_daily_changes(
    bonds: DataFrame, prices: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the ``peer_group`` and the changes in log price, spread and duration per trading day and CUSIP."""
    levels = (
        get_daily_prices(prices)
        .join(
            get_daily_analytics(bonds, ["oas_bps", "effective_duration"]),
            list(SECURITY_DAY_KEYS),
            "full",
        )
        .join(
            F.broadcast(trading_days(calendar).select("pricing_dt", "day_no")),
            "pricing_dt",
        )
        .selectExpr(
            *SECURITY_DAY_KEYS,
            "day_no",
            "ln(price) as price",
            "double(nullif(oas_bps, 0)) as spread",
            "effective_duration as duration",
        )
    )

    def previous_non_null(value: Column) -> Column:
        return F.last(value, ignorenulls=True).over(
            security_history_window().rowsBetween(Window.unboundedPreceding, -1)
        )

    def daily_change(level: Column) -> Column:
        # Normalize for gaps in the series: volatility scales with the square root of time.
        gap_days = F.col("day_no") - previous_non_null(
            F.when(level.isNotNull(), F.col("day_no"))
        )
        return (level - previous_non_null(level)) / F.sqrt(gap_days)

    duration_bucket = F.width_bucket(
        previous_non_null(F.col("duration")), F.lit(0.0), F.lit(16.0), F.lit(8)
    )
    return levels.select(
        *SECURITY_DAY_KEYS,
        F.coalesce(duration_bucket, F.lit(-1)).alias("peer_group"),
        *(daily_change(F.col(name)).alias(name) for name in NOISE_FLOORS),
    )


def _peer_quartiles(measure: str) -> Column:
    quartiles = F.percentile_approx(measure, [0.25, 0.5, 0.75], 1000)
    return F.when(F.count(measure) >= _MIN_PEER_COUNT, quartiles).alias(
        f"{measure}_quartiles"
    )


def _anomaly_score(measure: str) -> Column:
    change = F.col(measure)
    history = F.col(f"{measure}_past")
    quartiles = F.col(f"{measure}_quartiles")
    two_period_change = change + F.try_element_at(history, F.lit(-1))
    median_abs_change = F.get(
        F.sort_array(F.transform(history, lambda x: F.abs(x))),
        (F.size(history) / 2).cast("int"),
    )
    history_scale = F.when(F.size(history) >= _MIN_HISTORY, median_abs_change)
    peer_scale = (quartiles[2] - quartiles[0]) / 2
    sigma = F.greatest(
        F.greatest(history_scale, peer_scale) / _NORMAL_QUARTILE_Z_SCORE,
        F.lit(NOISE_FLOORS[measure]),
    )
    has_baseline = (F.size(history) >= _MIN_HISTORY) | quartiles.isNotNull()
    return F.when(
        has_baseline, F.least(F.abs(change), F.abs(two_period_change)) / sigma
    ).alias(f"{measure}_score")
