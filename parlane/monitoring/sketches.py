"""Approximate metrics over the full history, using mergeable sketches that support map-side aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlane.functions.amounts import finite_or_null
from parlane.layouts import BOND, PRICE, SECURITY_DAY_KEYS
from parlane.operators.latest import drop_null_dates, drop_null_cusips, latest_load_rows

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
SPREAD_MEASURES = ("oas_bps", "effective_duration", "spread_duration")

_MERGE_BUCKETS = 256


def estimate_distinct_counts(
    bonds: DataFrame, prices: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Count rows and estimate distinct CUSIPs and CUSIP-days per feed, by month and across 'all' months.

    The default HyperLogLog size has a standard error of 0.8%. Totals merge the monthly sketches.
    """
    bond_keys = bonds.select(F.lit(BOND.name).alias("feed"), *SECURITY_DAY_KEYS)
    all_keys = drop_null_dates(
        bond_keys.union(prices.select(F.lit(PRICE.name), *SECURITY_DAY_KEYS))
    )
    # Sketches skip nulls and empty strings, so hash the CUSIP first to count them as values.
    cusip_hash = F.xxhash64("cusip_id", F.col("cusip_id").isNull())
    return (
        all_keys.groupBy("feed", F.trunc("pricing_dt", "month").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(cusip_hash, lg_config_k).alias("cusips"),
            F.hll_sketch_agg(F.xxhash64(cusip_hash, "pricing_dt"), lg_config_k).alias(
                "cusip_dates"
            ),
        )
        .withColumn(
            "period",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .groupBy("feed", "period")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("cusips")).alias("approx_cusips"),
            F.hll_sketch_estimate(F.hll_union_agg("cusip_dates")).alias(
                "approx_cusip_dates"
            ),
        )
    )


def estimate_spread_quantiles(bonds: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate daily quantiles of spreads and durations, with a relative rank error of at most ``1 / accuracy``."""
    probabilities = list(QUANTILES.values())
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(finite_or_null(measure)).alias("value_count"),
            F.percentile_approx(
                finite_or_null(measure).cast("double"), probabilities, accuracy
            ).alias("quantiles"),
        )
        for measure in SPREAD_MEASURES
    ]
    return (
        latest_load_rows(drop_null_cusips(bonds))
        .groupBy("pricing_dt")
        .agg(F.array(*summaries).alias("summaries"))
        .select("pricing_dt", F.inline("summaries"))
        .filter("value_count > 0")
        .withColumns(
            {name: F.get("quantiles", idx) for idx, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def estimate_most_held_securities(
    prices: DataFrame, min_share: float = 0.005, max_items_tracked: int = 10_000
) -> DataFrame:
    """Return the CUSIPs that account for at least ``min_share`` of all price rows, using a frequent-items sketch.

    Counts are never underestimated, and are overestimated by at most ``3.5 / max_items_tracked`` of all rows.
    Sketches are merged in two stages so that no single task has to merge one from every input partition.
    """
    bucket_sketches = prices.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_BUCKETS)).alias("lane")
    ).agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(cusip_id, {max_items_tracked})").alias(
            "sketch"
        ),
    )
    top_k = min(max_items_tracked, int(2 / min_share))
    return (
        bucket_sketches.groupBy((F.col("rows") > 0).alias("has_rows"))
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) as (cusip_id, approx_rows)",
            "total_rows",
        )
        .filter(F.col("approx_rows") / F.col("total_rows") >= min_share)
    )
