"""Point-in-time snapshots, validation checks and delivery rows for export runs.

Runs are rows in a DataFrame, so a single day, a backfill and a request queue share the same query plan.
Each run has a ``run_dt``, an ``expected_dt`` whose rows it exports, the delivery dates in ``days`` (that date
and possibly holidays), and an ``as_of_ts`` cutoff: only rows loaded by then are visible. If a feed has a
``replaced_ts`` column, rows already replaced by the cutoff are also excluded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlane.execution import (
    broadcast_if_small,
    checkpoint,
    materialize_control_table,
    estimate_num_partitions,
)
from parlane.functions.amounts import is_bad_price, scaled_price
from parlane.functions.dates import format_compact_date, timestamp_ntz_literal
from parlane.layouts import ANALYTICS, SECURITY_DAY_KEYS
from parlane.operators.delivery import missing_feed_reason, get_current_prices
from parlane.operators.latest import filter_by_dates
from parlane.operators.skew import hint_shuffle_join

EXPORTED = "exported"

_SNAPSHOT_SECURITY_KEY = ("pricing_dt", "as_of_ts", "cusip_id")
_EXPLODE_DAYS_EXPR = "explode(days) as pricing_dt"


@dataclass(frozen=True)
class ValidatedRuns:
    """Run validation results (``verdicts``) and the security ``snapshots`` they were computed from."""

    verdicts: DataFrame
    snapshots: DataFrame

    @property
    def passed(self) -> DataFrame:
        return filter_exported(self.verdicts)


def validate_runs(
    runs: DataFrame, bonds: DataFrame, prices: DataFrame, carry: Sequence[str] = ()
) -> ValidatedRuns:
    """Validate runs eagerly. Prices are read once, and only for the dates the runs need."""
    runs = materialize_control_table(runs)
    snapshots = checkpoint(build_security_snapshots(runs, bonds, prices, carry))
    return ValidatedRuns(
        materialize_control_table(compute_run_verdicts(runs, snapshots)), snapshots
    )


def with_unbounded_as_of(runs: DataFrame) -> DataFrame:
    """Set ``as_of_ts`` to the maximum timestamp so that no load is cut off."""
    return runs.withColumn("as_of_ts", timestamp_ntz_literal(datetime.max))


def as_of_last_load(runs: DataFrame, bonds: DataFrame, prices: DataFrame) -> DataFrame:
    """Move each run's ``as_of_ts`` back to the latest visible load for its dates, or null if there is none.

    Runs that read the same rows then have the same timestamp, so any number of them can share one snapshot.
    """
    runs = materialize_control_table(runs)
    request_key = F.struct("days", "as_of_ts")
    bond_loads, price_loads = (
        feed.select("pricing_dt", "load_ts", _replaced_ts(feed))
        for feed in (bonds, prices)
    )
    change_ts_expr = "explode(array_compact(array(load_ts, replaced_ts))) as load_ts"
    loads = bond_loads.union(price_loads).selectExpr("pricing_dt", change_ts_expr)
    as_of_window = Window.partitionBy("pricing_dt").orderBy(
        F.coalesce("load_ts", "asked.as_of_ts")
    )
    last_loads = (
        runs.select(request_key.alias("asked"), F.expr(_EXPLODE_DAYS_EXPR))
        .unionByName(
            filter_by_dates(loads, runs.selectExpr(_EXPLODE_DAYS_EXPR)).distinct(),
            allowMissingColumns=True,
        )
        .withColumn("load_ts", F.max("load_ts").over(as_of_window))
        .groupBy("asked")
        .agg(F.max("load_ts").alias("last_load_ts"))
    )
    return (
        runs.join(last_loads, request_key == F.col("asked"), "left")
        .withColumn("as_of_ts", F.col("last_load_ts"))
        .select(runs.columns)
    )


def build_security_snapshots(
    runs: DataFrame, bonds: DataFrame, prices: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Build point-in-time security snapshots, with one narrow row per ``pricing_dt``, ``as_of_ts`` and CUSIP.

    The bond feed provides the current ``load_ts`` and its ``bond_rows``. The price feed provides the counts of
    distinct current prices (``price_count``) and of missing or zero ones (``bad_prices``), plus the two highest
    prices. Validation and delivery both use these aggregates, avoiding a row-level join of bonds to prices.
    Bond columns listed in ``carry`` are passed through as their maximum current value.
    """
    load_keys = [*SECURITY_DAY_KEYS, "load_ts"]
    price = scaled_price(F.col("price_close_amt")).alias("prices")
    combined_feeds = bonds.select(
        *load_keys, _replaced_ts(bonds), F.lit(True).alias("is_bond"), *carry
    ).unionByName(
        prices.select(
            *load_keys, _replaced_ts(prices), F.lit(False).alias("is_bond"), price
        ),
        allowMissingColumns=True,
    )
    # Sorting is faster when the first key resolves most comparisons, so CUSIP precedes the low-cardinality dates.
    over_clause = "over (partition by cusip_id, pricing_dt, as_of_ts)"
    visible_rows = (
        filter_by_dates(combined_feeds, runs.selectExpr(_EXPLODE_DAYS_EXPR))
        .join(
            broadcast_if_small(runs)
            .selectExpr(_EXPLODE_DAYS_EXPR, "as_of_ts")
            .distinct(),
            "pricing_dt",
        )
        .filter(
            "load_ts <= as_of_ts and (replaced_ts is null or replaced_ts > as_of_ts)"
        )
    )
    return (
        visible_rows.groupBy(*_SNAPSHOT_SECURITY_KEY, "is_bond", "load_ts", "prices")
        .agg(
            F.count("*").alias("repeats"), *(F.max(name).alias(name) for name in carry)
        )
        .repartition(
            estimate_num_partitions(runs.sparkSession, visible_rows.count()),
            *SECURITY_DAY_KEYS,
        )
        .selectExpr(
            "*",
            f"max(if(is_bond, load_ts, null)) {over_clause} as bond_load_ts",
            f"max(if(is_bond, null, struct(load_ts, prices))) {over_clause} as top",
        )
        .filter("load_ts = if(is_bond, bond_load_ts, top.load_ts)")
        .groupBy(*_SNAPSHOT_SECURITY_KEY)
        .agg(
            F.expr("max(bond_load_ts) as load_ts"),
            F.expr("sum(if(is_bond, repeats, 0)) as bond_rows"),
            F.expr("count_if(not is_bond) as price_count"),
            F.count_if(~F.col("is_bond") & is_bad_price(F.col("prices"))).alias(
                "bad_prices"
            ),
            F.expr("max(prices) as top_price"),
            F.expr("max(if(prices < top.prices, prices, null)) as second_price"),
            *(F.max(name).alias(name) for name in carry),
        )
    )


def compute_run_verdicts(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add each run's validation counts, ``verdict`` and delivered ``row_count``.

    The verdict is 'exported' or the first failed check: 'no_expected_date', 'no_bond_data',
    'no_price_data', 'bad_price', 'duplicate_key' or 'empty'.
    """
    validation_metrics = snapshots.groupBy(
        F.col("pricing_dt").alias("expected_dt"), "as_of_ts"
    ).agg(
        F.expr("bool_or(bond_rows > 0) as has_bond"),
        F.expr("bool_or(price_count > 0) as has_price"),
        F.expr("sum(bond_rows * price_count) as base_rows"),
        F.expr("sum(bond_rows * bad_prices) as bad_price_rows"),
        F.expr("count_if(bond_rows * price_count > 1) as duplicate_cusips"),
    )
    verdict = F.coalesce(
        F.when(F.col("expected_dt").isNull(), "no_expected_date"),
        missing_feed_reason(),
        F.when(F.col("bad_price_rows") > 0, "bad_price")
        .when(F.col("duplicate_cusips") > 0, "duplicate_key")
        .when(F.col("base_rows") == 0, "empty")
        .otherwise(EXPORTED),
    )
    delivered_date_count = F.when(
        F.col("verdict") == EXPORTED, F.size("days")
    ).otherwise(0)
    return (
        runs.join(validation_metrics, ["expected_dt", "as_of_ts"], "left")
        .fillna(
            {
                "has_bond": False,
                "has_price": False,
                "base_rows": 0,
                "bad_price_rows": 0,
                "duplicate_cusips": 0,
            }
        )
        .select(
            *runs.columns,
            "base_rows",
            "bad_price_rows",
            "duplicate_cusips",
            verdict.alias("verdict"),
        )
        .withColumn("row_count", F.col("base_rows") * delivered_date_count)
    )


def filter_exported(verdicts: DataFrame) -> DataFrame:
    """Keep the runs that passed all validation checks."""
    return verdicts.filter(F.col("verdict") == EXPORTED)


def filter_deliverable(snapshots: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Keep securities with exactly one current bond row and one current price, returned as ``base_price``."""
    deliverable = snapshots.filter("bond_rows = 1 and price_count = 1")
    return deliverable.selectExpr(
        *_SNAPSHOT_SECURITY_KEY, "load_ts", "top_price as base_price", *carry
    )


def get_run_prices(passed_runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return one row per passed run, ``day`` and delivered CUSIP, with the ``prices`` to export for that day.

    Holidays use that day's highest current price that differs from ``base_price``, if there is one.
    Holiday prices are not validated, so they may be zero.
    """
    return _prices_to_send(_explode_run_days(passed_runs), snapshots)


def build_delivery_rows(
    passed_runs: DataFrame, snapshots: DataFrame, bonds: DataFrame
) -> DataFrame:
    """Join passed runs to their delivery rows, including the repriced copies for holidays.

    Runs are joined last, so their columns aren't shuffled and runs that export the same rows share the bond join.
    """
    run_days = _explode_run_days(passed_runs)
    delivery_keys = ["expected_dt", "as_of_ts", "day"]
    delivery_prices = (
        _prices_to_send(run_days.select(delivery_keys).distinct(), snapshots)
        .repartition(
            estimate_num_partitions(bonds.sparkSession, snapshots.count()),
            "cusip_id",
            "expected_dt",
            "load_ts",
        )
        .withColumnRenamed("expected_dt", "pricing_dt")
    )
    return (
        filter_by_dates(bonds, passed_runs.select("expected_dt"))
        .join(hint_shuffle_join(delivery_prices), ["cusip_id", "pricing_dt", "load_ts"])
        .withColumnRenamed("pricing_dt", "expected_dt")
        .join(run_days, delivery_keys)
        .withColumn("pricing_date", format_compact_date("day"))
        .selectExpr(
            *passed_runs.columns,
            "pricing_date",
            "cusip_id as cusip9",
            "prices",
            *ANALYTICS,
        )
    )


def get_delivered_keys(passed_runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the ``pricing_date`` and ``cusip9`` of each delivered row, along with its run's columns."""
    securities = filter_deliverable(snapshots).withColumnsRenamed(
        {"pricing_dt": "expected_dt", "cusip_id": "cusip9"}
    )
    rows = securities.join(_explode_run_days(passed_runs), ["expected_dt", "as_of_ts"])
    return rows.select(
        *passed_runs.columns, format_compact_date("day").alias("pricing_date"), "cusip9"
    )


def holiday_price_changes(runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Return scaled prices present on a run's holiday but not on its pricing date, using null-safe comparison.

    ``changed_prices`` counts them per CUSIP, and ``chosen`` flags the highest.
    """
    run_keys = ["run_dt", "expected_dt", "holiday_dt"]
    runs = materialize_control_table(runs.filter("holiday_dt is not null"))
    cusip_window = Window.partitionBy("run_dt", "cusip9")
    return (
        get_current_prices(filter_by_dates(prices, runs.selectExpr(_EXPLODE_DAYS_EXPR)))
        .join(
            broadcast_if_small(runs).selectExpr("*", _EXPLODE_DAYS_EXPR), "pricing_dt"
        )
        .groupBy(*run_keys, F.col("cusip_id").alias("cusip9"), "prices")
        .agg(
            F.bool_and(F.col("pricing_dt") == F.col("holiday_dt")).alias(
                "only_on_holiday"
            )
        )
        .filter("only_on_holiday")
        .select(
            *run_keys,
            "cusip9",
            "prices",
            F.count("*").over(cusip_window).alias("changed_prices"),
            F.coalesce(
                F.col("prices") == F.max("prices").over(cusip_window), F.lit(False)
            ).alias("chosen"),
        )
    )


def _explode_run_days(runs: DataFrame) -> DataFrame:
    return broadcast_if_small(runs).withColumn("day", F.explode("days"))


def _prices_to_send(run_days: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Resolve export prices per run day. Only holiday rows need a second price lookup, so only they are shuffled."""
    securities = filter_deliverable(snapshots).withColumnRenamed(
        "pricing_dt", "expected_dt"
    )
    base_days = run_days.filter("day = expected_dt")
    holidays = run_days.filter("day != expected_dt")
    holiday_prices = (
        snapshots.withColumnRenamed("pricing_dt", "day")
        .join(holidays, ["day", "as_of_ts"], "left_semi")
        .select("day", "as_of_ts", "cusip_id", "top_price", "second_price")
    )
    holiday_rows = (
        securities.join(holidays, ["expected_dt", "as_of_ts"])
        .join(
            hint_shuffle_join(holiday_prices), ["day", "as_of_ts", "cusip_id"], "left"
        )
        .withColumn(
            "prices",
            F.coalesce(
                F.nullif("top_price", "base_price"), "second_price", "base_price"
            ),
        )
        .drop("top_price", "second_price")
    )
    base_rows = securities.join(base_days, ["expected_dt", "as_of_ts"]).withColumn(
        "prices", F.col("base_price")
    )
    return holiday_rows.unionByName(base_rows)


def _replaced_ts(feed: DataFrame) -> Column:
    null_ts = F.lit(None).cast("timestamp_ntz").alias("replaced_ts")
    return F.col("replaced_ts") if "replaced_ts" in feed.columns else null_ts
