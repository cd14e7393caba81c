"""Latest-load views: a date can be loaded several times, and each key's latest load supersedes earlier ones.

Window functions here never run over raw rows. A security held in every portfolio would cause skew, so rows
are first reduced by an aggregation with a map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parlane.functions.amounts import finite_or_null_sql, positive_or_null
from parlane.layouts import HOLDING_DAY_KEYS, SECURITY_DAY_KEYS
from parlane.operators.skew import hint_shuffle_join


def drop_null_dates(rows: DataFrame) -> DataFrame:
    """Drop rows with a null pricing date."""
    return rows.filter("pricing_dt is not null")


def filter_by_dates(
    rows: DataFrame, dates: DataFrame | Sequence[date], date_col: str = "pricing_dt"
) -> DataFrame:
    """Keep rows whose ``date_col`` is in ``dates``, a sequence or a single-column DataFrame.

    There are few distinct dates, so they are inlined as literals to prune partitions and row groups at scan time.
    """
    if isinstance(dates, DataFrame):
        dates = [day for (day,) in dates.distinct().collect()]
    sorted_dates = sorted(filter(None, dates))
    date_literals = ", ".join(f"date '{day}'" for day in sorted_dates)
    return rows.filter(f"{date_col} in ({date_literals})" if sorted_dates else "false")


def drop_null_cusips(bonds: DataFrame) -> DataFrame:
    """Drop rows with a null CUSIP."""
    return bonds.filter("cusip_id is not null")


def latest_load_rows(
    rows: DataFrame, keys: Sequence[str] = SECURITY_DAY_KEYS
) -> DataFrame:
    """Return all rows with the latest ``load_ts`` for their key, unchanged. Key comparison is null-safe."""
    latest_rows, earlier_rows = _join_later_loads(rows, keys, "left_anti")
    return latest_rows.union(earlier_rows)


def with_superseded_flag(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``superseded`` flag indicating whether the row's key appears in a later load."""
    latest_rows, earlier_rows = _join_later_loads(rows, keys, "left")
    flagged_rows = earlier_rows.select(*rows.columns, F.col("latest_ts").isNotNull())
    return latest_rows.select(*rows.columns, F.lit(False).alias("superseded")).union(
        flagged_rows
    )


def _join_later_loads(
    rows: DataFrame, keys: Sequence[str], how: str
) -> tuple[DataFrame, DataFrame]:
    """Return each date's latest-load rows, and the remaining rows joined to their key's latest load if it is newer.

    A date's last load is never superseded and its first supersedes nothing, so dates loaded only once are never
    shuffled. For reloaded dates, both join sides get a new shuffle, which lets Spark split skewed keys.
    """
    date_expr = "pricing_dt" if "pricing_dt" in keys else "true"
    reloaded_dates = F.broadcast(
        rows.groupBy(F.expr(f"{date_expr} as reloaded_dt"))
        .agg(F.min("load_ts").alias("first_ts"), F.max("load_ts").alias("last_ts"))
        .filter("first_ts < last_ts")
    )
    before_last = F.expr(f"{date_expr} <=> reloaded_dt and load_ts < last_ts")
    after_first = F.expr(f"{date_expr} <=> reloaded_dt and load_ts > first_ts")
    reloaded_keys = (
        rows.join(reloaded_dates, after_first, "left_semi")
        .groupBy(*(F.col(key).alias(f"reloaded_{key}") for key in keys))
        .agg(F.max("load_ts").alias("latest_ts"))
    )
    latest, earlier = (
        rows.join(reloaded_dates, before_last, join_type)
        for join_type in ("left_anti", "left_semi")
    )
    keys_match = " and ".join(f"{key} <=> reloaded_{key}" for key in keys)
    return latest, earlier.join(
        hint_shuffle_join(reloaded_keys),
        F.expr(f"{keys_match} and load_ts < latest_ts"),
        how,
    )


def get_latest_load_per_date(rows: DataFrame) -> DataFrame:
    """Return all rows from each pricing date's latest load; even a partial load fully supersedes earlier ones."""
    latest_loads = (
        drop_null_dates(rows)
        .groupBy("pricing_dt")
        .agg(F.max("load_ts").alias("load_ts"))
    )
    return rows.join(
        F.broadcast(latest_loads), ["pricing_dt", "load_ts"], "left_semi"
    ).select(rows.columns)


def aggregate_latest_load(
    rows: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Aggregate each key's latest load, returning one row per key and ``by`` group with its ``load_ts``."""
    return (
        rows.groupBy(*keys, "load_ts", *by)
        .agg(*agg_exprs)
        .withColumn("latest_ts", F.max("load_ts").over(Window.partitionBy(*keys)))
        .filter("load_ts = latest_ts")
        .drop("latest_ts")
    )


def aggregate_lots(
    prices: DataFrame, *agg_exprs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the lots (price rows) in the latest load of each date, portfolio and CUSIP."""
    return aggregate_latest_load(
        drop_null_dates(prices), HOLDING_DAY_KEYS, *agg_exprs, by=by
    ).drop("load_ts")


def get_daily_prices(prices: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return one unscaled ``price`` per date and CUSIP: the highest positive, finite price in the latest load."""
    with_cusip = drop_null_dates(prices).filter("cusip_id != ''")
    latest = aggregate_latest_load(
        with_cusip,
        SECURITY_DAY_KEYS,
        F.max(positive_or_null("price_close_amt")).alias("price"),
        *agg_exprs,
    )
    return latest.filter("price is not null").drop("load_ts")


def get_daily_analytics(bonds: DataFrame, metric_cols: Sequence[str]) -> DataFrame:
    """Return finite ``metric_cols`` values per date and CUSIP, excluding bonds duplicated in their latest load."""
    agg_exprs = [
        F.expr(f"max({finite_or_null_sql(name)}) as {name}") for name in metric_cols
    ]
    latest = aggregate_latest_load(
        drop_null_cusips(bonds),
        SECURITY_DAY_KEYS,
        F.count("*").alias("listings"),
        *agg_exprs,
    )
    return latest.filter("listings = 1").drop("load_ts", "listings")


def security_history_window() -> WindowSpec:
    """Return a per-security window ordered by date. Use it on one row per day to keep partition sizes bounded."""
    return Window.partitionBy("cusip_id").orderBy("pricing_dt")
