"""The delivery base dataset shared by all exports, plus feed presence checks and control totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlane.functions.amounts import scaled_price
from parlane.functions.dates import format_compact_date
from parlane.layouts import (
    ANALYTICS,
    FILE_NAME_COLUMN,
    FILE_PATH_COLUMN,
    INTERNAL_COLUMNS,
    SECURITY_DAY_KEYS,
)
from parlane.operators.calendar import calendar_days
from parlane.operators.latest import (
    drop_null_dates,
    drop_null_cusips,
    aggregate_latest_load,
)
from parlane.operators.skew import hint_shuffle_join


def get_current_prices(prices: DataFrame) -> DataFrame:
    """Return distinct scaled ``prices`` from the latest load per date and CUSIP, each with its min ``price_file``."""
    scaled = scaled_price(F.col("price_close_amt")).alias("prices")
    source_file = F.min(F.struct(FILE_PATH_COLUMN, FILE_NAME_COLUMN)).alias(
        "price_file"
    )
    return aggregate_latest_load(
        drop_null_dates(prices), SECURITY_DAY_KEYS, source_file, by=[scaled]
    ).drop("load_ts")


def build_delivery_base(
    bonds: DataFrame, prices: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Join current bond rows to distinct current prices on date and CUSIP, keeping source file lineage.

    Latest loads are joined to prices on a narrow projection, so the wide bond rows are shuffled only once.
    """
    day_numbers = calendar_days(calendar).selectExpr(
        "calendar_dt as pricing_dt", "trading_day_num"
    )
    priced_loads = (
        drop_null_cusips(bonds)
        .groupBy(*SECURITY_DAY_KEYS)
        .agg(F.max("load_ts").alias("load_ts"))
        .join(hint_shuffle_join(get_current_prices(prices)), list(SECURITY_DAY_KEYS))
    )
    source_cols = (
        FILE_NAME_COLUMN,
        f"price_file.{FILE_NAME_COLUMN}",
        FILE_PATH_COLUMN,
        f"price_file.{FILE_PATH_COLUMN}",
        "trading_day_num",
    )
    internal_exprs = (
        f"{source} as {name}"
        for source, name in zip(source_cols, INTERNAL_COLUMNS, strict=True)
    )
    return (
        bonds.join(hint_shuffle_join(priced_loads), [*SECURITY_DAY_KEYS, "load_ts"])
        .join(
            F.broadcast(
                day_numbers.withColumn(
                    "pricing_date", format_compact_date("pricing_dt")
                )
            ),
            "pricing_dt",
        )
        .selectExpr(
            "pricing_date", "cusip_id as cusip9", "prices", *ANALYTICS, *internal_exprs
        )
    )


def drop_internal_columns(delivery_base: DataFrame) -> DataFrame:
    """Drop the internal columns. Raise if any is missing, since a renamed one would leak into the export."""
    missing_cols = [
        name for name in INTERNAL_COLUMNS if name not in delivery_base.columns
    ]
    if missing_cols:
        raise ValueError(
            f"The delivery base lacks the internal columns {missing_cols}."
        )
    return delivery_base.drop(*INTERNAL_COLUMNS)


def with_feed_presence(
    days: DataFrame, bonds: DataFrame, prices: DataFrame
) -> DataFrame:
    """Add ``has_bond`` and ``has_price`` flags indicating whether each feed has rows for the ``pricing_dt``."""
    flags_by_date = feed_presence_flags(bonds, prices, ["pricing_dt"])
    return days.join(F.broadcast(flags_by_date), "pricing_dt", "left").fillna(
        False, ["has_bond", "has_price"]
    )


def feed_presence_flags(
    bonds: DataFrame, prices: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key found in either feed, with ``has_bond`` and ``has_price`` flags."""
    tagged = bonds.selectExpr(*keys, "true as is_bond").union(
        prices.selectExpr(*keys, "false")
    )
    return tagged.groupBy(*keys).agg(
        F.expr("bool_or(is_bond) as has_bond"),
        F.expr("bool_or(not is_bond) as has_price"),
    )


def missing_feed_reason() -> Column:
    """Return 'no_bond_data' or 'no_price_data' for the first feed missing the date, or null if both have it."""
    return F.when(~F.col("has_bond"), "no_bond_data").when(
        ~F.col("has_price"), "no_price_data"
    )


def control_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute audit control totals per delivery. A null CUSIP counts as a distinct value."""
    daily_counts = df.groupBy(*keys, "pricing_date").agg(
        F.count("*").alias("rows"), F.count_distinct(F.struct("cusip9")).alias("cusips")
    )
    date_number = F.col("pricing_date").cast("bigint")
    return daily_counts.groupBy(*keys).agg(
        F.count("*").alias("pricing_dt_count"),
        F.min(date_number).alias("min_pricing_dt"),
        F.max(date_number).alias("max_pricing_dt"),
        F.sum("rows").alias("row_count"),
        F.sum("cusips").alias("cusip_date_combo_count"),
    )
