"""Streaming queries that maintain small tables as loads and notifications arrive.

None of them uses a watermark: a correction can arrive months late and must still be processed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parlane.functions.amounts import is_bad_price, positive_or_null, scaled_price
from parlane.functions.dates import truncate_to_hour
from parlane.functions.paths import detect_feed
from parlane.layouts import BOND, PRICE, SECURITY_DAY_KEYS
from parlane.operators.latest import drop_null_dates
from parlane.sinks.warehouse import Warehouse
from parlane.sources.messages import decode_notifications
from parlane.streaming.batches import start_stream

LAST_KNOWN_PRICES = "last_known_prices"
FEED_READINESS = "feed_readiness"
PRICE_ALERTS = "price_alerts"
ARRIVAL_COUNTS = "arrival_counts"

# Number of batches between full snapshots of the last known prices. Other batches write only their own prices.
BATCHES_PER_COMPACTION = 20

_QUOTES = "last_known_price_changes"
_QUOTES_SCHEMA = "cusip_id string, pricing_dt date, price_close_amt double, load_ts timestamp_ntz, batch bigint"
_TALLIES = "price_tallies"
_ALERT_CHANGES = "price_alert_changes"
_ALERT_SCHEMA = (
    "pricing_dt date, cusip_id string, load_ts timestamp_ntz, row_count bigint, bad_rows bigint, "
    "distinct_prices bigint, batch bigint"
)
_LOAD = [*SECURITY_DAY_KEYS, "load_ts"]
_LAST_QUOTE = "max(struct(pricing_dt, load_ts, price_close_amt))"
_LAST_QUOTE_COLUMNS = [
    f"{_LAST_QUOTE}.{name} AS {name}"
    for name in ("pricing_dt", "price_close_amt", "load_ts")
]


def track_last_known_prices(
    prices: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each CUSIP's latest valid price in ``last_known_prices``, ranked by date, then load time, then price.

    Each batch appends its latest prices to the view's underlying table, so its cost depends only on its own rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % BATCHES_PER_COMPACTION == 0:
            batch_df = batch_df.union(warehouse.table(LAST_KNOWN_PRICES))
        warehouse.append_once(
            _QUOTES,
            batch_df.groupBy("cusip_id").agg(*map(F.expr, _LAST_QUOTE_COLUMNS)),
            batch_id,
        )
        _publish_last_known_prices(warehouse)

    _publish_last_known_prices(warehouse)
    valid = drop_null_dates(prices).filter(
        (F.col("cusip_id") != "") & positive_or_null("price_close_amt").isNotNull()
    )
    quotes = valid.select("cusip_id", "pricing_dt", "price_close_amt", "load_ts")
    return start_stream(quotes, process_batch, warehouse, LAST_KNOWN_PRICES, interval)


def count_arrivals(
    notices: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain notification and byte counts per hour and feed in ``arrival_counts``, deduplicated by ``event_id``."""
    feed = F.coalesce(
        F.when(F.col("status") != "ok", "unusable"),
        detect_feed(F.col("file_path")),
        F.lit("other"),
    )
    counts = (
        decode_notifications(notices)
        .select(
            "event_id",
            truncate_to_hour(F.col("event_ts")).alias("hour_start"),
            feed.alias("feed"),
            "size_bytes",
        )
        .dropDuplicates(["event_id"])
        .groupBy("hour_start", "feed")
        .agg(
            F.count("*").alias("event_count"),
            F.sum(F.coalesce("size_bytes", F.lit(0))).alias("total_bytes"),
        )
    )

    def process_batch(updated_counts: DataFrame, _: int) -> None:
        warehouse.upsert(ARRIVAL_COUNTS, updated_counts, ["hour_start", "feed"])

    return start_stream(
        counts, process_batch, warehouse, ARRIVAL_COUNTS, interval, output_mode="update"
    )


def track_feed_readiness(
    bonds: DataFrame,
    prices: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a row in ``feed_readiness`` for each pricing date that has data from both feeds."""

    def select_loads(df: DataFrame, feed_name: str) -> DataFrame:
        return drop_null_dates(df).select(
            F.lit(feed_name).alias("feed"), "pricing_dt", "load_ts"
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        loads = warehouse.append_new(
            "feed_loads", batch_df.distinct(), batch_df.columns
        )
        warehouse.overwrite(FEED_READINESS, compute_readiness(loads))

    feed_loads = select_loads(bonds, BOND.name).union(select_loads(prices, PRICE.name))
    return start_stream(feed_loads, process_batch, warehouse, FEED_READINESS, interval)


def compute_readiness(loads: DataFrame) -> DataFrame:
    """Compute each date's ready time, last feed to arrive and later load count from both feeds' distinct loads."""
    date_window = Window.partitionBy("pricing_dt")
    bond_ts = F.col("first_bond_ts")
    price_ts = F.col("first_price_ts")
    first_loads = {
        f"first_{feed.name}_ts": F.min(
            F.when(F.col("feed") == feed.name, F.col("load_ts"))
        ).over(date_window)
        for feed in (BOND, PRICE)
    }
    waited_for = (
        F.when(bond_ts > price_ts, BOND.name)
        .when(price_ts > bond_ts, PRICE.name)
        .otherwise("neither")
    )
    return (
        loads.withColumns(first_loads)
        .filter(bond_ts.isNotNull() & price_ts.isNotNull())
        .withColumns(
            {"ready_ts": F.greatest(bond_ts, price_ts), "waited_for": waited_for}
        )
        .groupBy("pricing_dt", *first_loads, "ready_ts", "waited_for")
        .agg(F.count_if(F.col("load_ts") > F.col("ready_ts")).alias("later_loads"))
    )


def track_price_alerts(
    prices: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain a row in ``price_alerts`` for each load of a security with a missing, zero or conflicting price.

    A stateful aggregation would retain every security of every load indefinitely. Instead, each batch stores its row
    counts per price, partitioned by date, and appends alerts for the affected groups to the view's underlying table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        price_counts = batch_df.groupBy(*_LOAD, "prices").agg(
            F.count("*").alias("rows")
        )
        partition_paths = warehouse.append_once(
            _TALLIES, price_counts, batch_id, ["pricing_dt"]
        )
        dates = [
            date.fromisoformat(path.split("/")[1].partition("=")[2])
            for path in partition_paths
        ]
        alerts = get_affected_alerts(warehouse.table(_TALLIES), batch_id, dates)
        warehouse.append_once(_ALERT_CHANGES, alerts, batch_id, ["pricing_dt"])

    _publish_price_alerts(warehouse)
    scaled_prices = drop_null_dates(prices).select(
        *_LOAD, scaled_price(F.col("price_close_amt")).alias("prices")
    )
    return start_stream(scaled_prices, process_batch, warehouse, PRICE_ALERTS, interval)


def get_affected_alerts(
    price_counts: DataFrame, batch_id: int, dates: list[date]
) -> DataFrame:
    """Return the alerts for groups with rows in the given batch. Only the partitions for ``dates`` are read."""
    return (
        price_counts.filter(F.col("pricing_dt").isin(dates))
        .groupBy(_LOAD)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(
                F.when(is_bad_price(F.col("prices")), F.col("rows")).otherwise(0)
            ).alias("bad_rows"),
            F.count_distinct("prices").alias("distinct_prices"),
            F.bool_or(F.col("batch") == batch_id).alias("touched"),
        )
        .filter("touched and (bad_rows > 0 or distinct_prices > 1)")
        .drop("touched")
    )


def republish_views(warehouse: Warehouse) -> None:
    """Re-register the views maintained by earlier streams in a catalog that no longer has them."""
    for change_table, publish in (
        (_QUOTES, _publish_last_known_prices),
        (_ALERT_CHANGES, _publish_price_alerts),
    ):
        if warehouse.files.exists(change_table):
            publish(warehouse)


def _publish_last_known_prices(warehouse: Warehouse) -> None:
    warehouse.declare(_QUOTES, _QUOTES_SCHEMA, ["batch"])
    batch_paths = {
        int(path.rpartition("=")[2]): path
        for path in warehouse.files.glob(f"{_QUOTES}/batch=*")
    }
    last_compacted_id = max(
        (
            batch_id
            for batch_id in batch_paths
            if batch_id % BATCHES_PER_COMPACTION == 0
        ),
        default=0,
    )
    warehouse.add_folders(
        _QUOTES,
        [
            path
            for batch_id, path in batch_paths.items()
            if batch_id >= last_compacted_id
        ],
    )
    warehouse.spark.sql(f"""
        CREATE OR REPLACE VIEW {warehouse.name(LAST_KNOWN_PRICES)} AS
        SELECT cusip_id, {", ".join(_LAST_QUOTE_COLUMNS)}
        FROM {warehouse.name(_QUOTES)} WHERE batch >= {last_compacted_id} GROUP BY cusip_id
    """)


def _publish_price_alerts(warehouse: Warehouse) -> None:
    """Create or replace the ``price_alerts`` view. A group's counts never decrease, so ``max`` gives the latest."""
    warehouse.declare_partitioned(
        _ALERT_CHANGES, _ALERT_SCHEMA, ["pricing_dt", "batch"]
    )
    warehouse.spark.sql(f"""
        CREATE OR REPLACE VIEW {warehouse.name(PRICE_ALERTS)} AS
        SELECT {", ".join(_LOAD)},
               max(row_count) AS row_count, max(bad_rows) AS bad_rows, max(distinct_prices) AS distinct_prices
        FROM {warehouse.name(_ALERT_CHANGES)} GROUP BY ALL
    """)
