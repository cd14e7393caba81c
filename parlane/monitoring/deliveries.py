"""Delivery reports: quality gate violations, day-over-day changes and outdated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlane.execution import materialize_control_table
from parlane.functions.dates import format_compact_date
from parlane.layouts import ANALYTICS, FILE_PATH_COLUMN, SECURITY_DAY_KEYS
from parlane.operators import runs
from parlane.operators.calendar import (
    business_day_runs,
    calendar_days,
    with_run_schedule,
)
from parlane.operators.delivery import get_current_prices
from parlane.operators.latest import (
    drop_null_cusips,
    aggregate_latest_load,
    security_history_window,
)
from parlane.operators.skew import hint_shuffle_join


def find_gate_violations(
    bonds: DataFrame, prices: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per date, CUSIP and violated gate ``rule`` in the delivery base, with its source files.

    Both feeds are aggregated per security and date first, so duplicate bond rows and prices can't fan out in the join.
    """
    bond_stats = aggregate_latest_load(
        drop_null_cusips(bonds),
        SECURITY_DAY_KEYS,
        F.count("*").alias("bond_rows"),
        F.min(FILE_PATH_COLUMN).alias("bond_file"),
    )
    price = F.col("prices")
    price_stats = (
        get_current_prices(prices)
        .groupBy(*SECURITY_DAY_KEYS)
        .agg(
            F.count("*").alias("price_count"),
            F.bool_or(price.isNull()).alias("has_missing"),
            F.bool_or(price == 0).alias("has_zero"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            F.min(f"price_file.{FILE_PATH_COLUMN}").alias("price_file"),
        )
    )
    rules = F.array(
        F.when(F.col("has_missing"), "missing_price"),
        F.when(F.col("has_zero"), "zero_price"),
        F.when(F.col("price_count") > 1, "conflicting_prices"),
        F.when(F.col("bond_rows") > 1, "repeated_analytics"),
    )
    calendar_dates = calendar_days(calendar).select(
        F.col("calendar_dt").alias("pricing_dt")
    )
    return (
        bond_stats.join(hint_shuffle_join(price_stats), list(SECURITY_DAY_KEYS))
        .join(F.broadcast(calendar_dates), "pricing_dt", "left_semi")
        .select(
            format_compact_date("pricing_dt").alias("pricing_date"),
            F.col("cusip_id").alias("cusip9"),
            F.explode(F.array_compact(rules)).alias("rule"),
            (F.col("bond_rows") * F.col("price_count")).alias("row_count"),
            "min_price",
            "max_price",
            "bond_file",
            "price_file",
        )
    )


def build_all_holiday_copies(
    bonds: DataFrame, prices: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the prices each exported run would deliver for every holiday in its window, not only the first."""
    holiday_runs = business_day_runs(calendar, all_holidays=True).filter(
        "holiday_dt is not null"
    )
    validation = runs.validate_runs(
        runs.with_unbounded_as_of(holiday_runs), bonds, prices
    )
    holiday_prices = runs.get_run_prices(
        validation.passed, validation.snapshots
    ).filter("day != expected_dt")
    return holiday_prices.selectExpr(
        "run_dt",
        "day as holiday_dt",
        "cusip_id as cusip9",
        "base_price",
        "prices",
        "prices != base_price as swapped",
    )


def day_over_day_changes(
    bonds: DataFrame, prices: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the securities 'added' or 'dropped' between consecutive delivered pricing dates."""
    pricing_dates = (
        business_day_runs(calendar)
        .selectExpr("expected_dt", "array(expected_dt) as days")
        .distinct()
    )
    validation = runs.validate_runs(
        runs.with_unbounded_as_of(pricing_dates), bonds, prices, carry=["par_value"]
    )
    date_window = Window.partitionBy("as_of_ts").orderBy("expected_dt")
    delivered_dates = validation.passed.select(
        F.col("expected_dt").alias("pricing_dt"),
        F.lag("expected_dt").over(date_window).alias("date_before"),
        F.lead("expected_dt").over(date_window).alias("date_after"),
    )
    history_window = security_history_window()
    added_label = F.when(
        ~F.lag("pricing_dt").over(history_window).eqNullSafe(F.col("date_before")),
        "added",
    )
    dropped_label = F.when(
        ~F.lead("pricing_dt").over(history_window).eqNullSafe(F.col("date_after")),
        "dropped",
    )
    unpivot_expr = (
        "stack(2, arriving, pricing_dt, date_before, leaving, date_after, pricing_dt)"
    )
    changes = (
        runs.filter_deliverable(validation.snapshots, carry=["par_value"])
        .join(F.broadcast(delivered_dates), "pricing_dt")
        .withColumns({"arriving": added_label, "leaving": dropped_label})
        .selectExpr(
            "cusip_id",
            "base_price",
            "par_value",
            f"{unpivot_expr} as (change, change_dt, previous_dt)",
        )
        .filter("change is not null")
    )
    return changes.selectExpr(
        "change_dt as pricing_dt",
        "previous_dt",
        "cusip_id as cusip9",
        "change",
        "base_price as prices",
        "par_value",
    )


def find_outdated_deliveries(
    requests: DataFrame, bonds: DataFrame, prices: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the run dates whose latest delivery differs from a rerun against the current tables.

    ``requests`` has ``request_id``, ``run_dt`` and ``requested_ts``. Rows are only compared for the
    run dates that have had a load since their latest delivery.
    """
    requested_runs = requests.selectExpr(
        "run_dt",
        "requested_ts as as_of_ts",
        "struct(requested_ts, request_id) as request",
    )
    current_runs = runs.with_unbounded_as_of(requests.select("run_dt").distinct())
    all_runs = with_run_schedule(
        requested_runs.unionByName(current_runs, allowMissingColumns=True), calendar
    )
    validation = runs.validate_runs(
        runs.as_of_last_load(all_runs, bonds, prices), bonds, prices
    )

    is_current = F.col("request").isNull()
    has_passed = F.col("verdict") == runs.EXPORTED
    candidate_runs = materialize_control_table(
        validation.verdicts.filter(is_current | has_passed)
        .groupBy("run_dt", "expected_dt", "days")
        .agg(
            F.max("request")["request_id"].alias("request_id"),
            F.max_by("as_of_ts", "request").alias("sent_ts"),
            F.max("as_of_ts").alias("today_ts"),
            F.bool_or(is_current & has_passed).alias("passes_today"),
        )
        .filter("sent_ts < today_ts")
    )

    def build_comparison_rows(passed_runs: DataFrame, prefix: str) -> DataFrame:
        rows = runs.build_delivery_rows(
            passed_runs.withColumn("as_of_ts", F.col(f"{prefix}_ts")),
            validation.snapshots,
            bonds,
        )
        return rows.selectExpr(
            *join_keys,
            f"prices as {prefix}_price",
            f"struct({', '.join(ANALYTICS)}) as {prefix}_analytics",
        )

    join_keys = ["run_dt", "request_id", "pricing_date", "cusip9"]
    diff_conditions = {
        "added_rows": "sent_price is null",
        "removed_rows": "today_price is null",
        "repriced_rows": "sent_price != today_price",
        "restated_rows": "sent_analytics != today_analytics",
    }
    return (
        build_comparison_rows(candidate_runs, "sent")
        .join(
            build_comparison_rows(candidate_runs.filter("passes_today"), "today"),
            join_keys,
            "full",
        )
        .groupBy("run_dt", "request_id")
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in diff_conditions.items()
            )
        )
        .filter(F.greatest(*diff_conditions) > 0)
    )
