"""Outlier detection for daily spreads."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlane.execution import broadcast_if_small, checkpoint
from parlane.layouts import SECURITY_DAY_KEYS
from parlane.operators.latest import get_daily_analytics

_PASSES_PER_JOB = 6
_FLOAT_TOLERANCE = 1e-12


def find_spread_outliers(bonds: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Find each day's spread outliers by iterative sigma clipping, with the pass number and z-score of each.

    Each pass removes values more than ``z_threshold`` standard deviations from the mean of the remaining
    values, until a pass removes nothing. Spreads are integer basis points, so the passes run on a daily
    histogram, whose size levels off as the number of bonds grows.
    """
    spreads = get_daily_analytics(bonds, ["oas_bps"]).filter("oas_bps != 0")
    histogram = spreads.groupBy("pricing_dt", "oas_bps").agg(
        F.count("*").alias("bonds")
    )
    histogram = histogram.selectExpr(
        "*", "cast(null as int) as round_no", "cast(null as double) as z_score"
    )
    for pass_no in count(1):
        histogram = _apply_sigma_clip_pass(histogram, pass_no, z_threshold)
        if pass_no % _PASSES_PER_JOB == 0:
            histogram = checkpoint(histogram)
            if histogram.filter(F.col("round_no") == pass_no).isEmpty():
                break
    outliers = broadcast_if_small(histogram.filter("round_no is not null"))
    return spreads.join(outliers, ["pricing_dt", "oas_bps"]).select(
        *SECURITY_DAY_KEYS, "oas_bps", "round_no", "z_score"
    )


def _apply_sigma_clip_pass(
    histogram: DataFrame, pass_no: int, z_threshold: float
) -> DataFrame:
    def inlier_mean_sql(value: str) -> str:
        window = "over (partition by pricing_dt)"
        return f"sum(if(round_no is null, bonds * {value}, null)) {window} / sum(if(round_no is null, bonds, null)) {window}"

    # A value exactly at the threshold is not an outlier; the tolerance guards against floating-point error.
    is_outlier = (
        f"round_no is null and abs(score) > {z_threshold * (1 + _FLOAT_TOLERANCE)!r}d"
    )
    return (
        histogram.selectExpr(
            "*", f"oas_bps - {inlier_mean_sql('double(oas_bps)')} as distance"
        )
        .selectExpr(
            "*",
            f"try_divide(distance, sqrt({inlier_mean_sql('distance * distance')})) as score",
        )
        .selectExpr(
            "pricing_dt",
            "oas_bps",
            "bonds",
            f"if({is_outlier}, {pass_no}, round_no) as round_no",
            f"if({is_outlier}, score, z_score) as z_score",
        )
    )
