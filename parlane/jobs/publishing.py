"""Publishing jobs for SQL users: temp views, published feed tables, CSV exports and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlane.layouts import BOND, HOLDING_DAY_KEYS, PRICE
from parlane.operators.calendar import run_windows
from parlane.operators.delivery import build_delivery_base, drop_internal_columns
from parlane.operators.latest import (
    drop_null_dates,
    latest_load_rows,
    get_latest_load_per_date,
    with_superseded_flag,
)
from parlane.sinks.csv_files import PLAIN_READ_OPTIONS, cast_to_strings, csv_writer
from parlane.sinks.deliveries import Deliveries
from parlane.sinks.warehouse import Warehouse, parquet_writer, to_schema_ddl
from parlane.sources.tables import StoredFeeds


def register_views(feeds: StoredFeeds) -> list[str]:
    """Register the feeds, the calendar and their derived views as temp views, and return the view names."""
    views = {
        BOND.table: feeds.bonds,
        PRICE.table: feeds.prices,
        "trading_calendar": feeds.calendar,
        "run_windows": run_windows(feeds.calendar),
        "current_bond_analytics": latest_load_rows(feeds.bonds),
        "current_price_rows": latest_load_rows(drop_null_dates(feeds.prices)),
        "newest_bond_load": get_latest_load_per_date(feeds.bonds),
        "newest_price_load": get_latest_load_per_date(feeds.prices),
        "delivery_base": build_delivery_base(feeds.bonds, feeds.prices, feeds.calendar),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)


def register_output_tables(warehouse: Warehouse) -> None:
    """Re-register the logs, auxiliary tables and archive from earlier jobs in a catalog that no longer lists them."""
    warehouse.republish()
    Deliveries(warehouse).archive()
    Deliveries(warehouse).audit_log()


def run_sql(spark: SparkSession, statement: str, all_text: bool = False) -> DataFrame:
    """Run SQL against the registered views and published tables. ``all_text`` casts all result columns to strings."""
    result = spark.sql(statement)
    return cast_to_strings(result) if all_text else result


def summarize_published_dates(
    warehouse: Warehouse, tables_by_feed: dict[str, str]
) -> DataFrame:
    """Return row, file and load statistics per feed and pricing date for the given published tables."""
    feed_queries = (f"""
        SELECT '{feed}' AS feed, pricing_dt,
               sum(row_count) AS row_count,
               sum(manual_rows) AS manual_rows,
               count(DISTINCT inv_source_file_nm) AS file_count,
               count(DISTINCT load_ts) AS load_count,
               max(load_ts) AS last_load_ts
        FROM (
            SELECT pricing_dt, inv_source_file_nm, load_ts,
                   count(*) AS row_count,
                   count_if(endswith(inv_source_cd, '-X')) AS manual_rows
            FROM {warehouse.name(table)}
            GROUP BY ALL
        )
        GROUP BY pricing_dt
        """ for feed, table in tables_by_feed.items())
    return warehouse.spark.sql(" UNION ALL ".join(feed_queries))


def export_base_as_csv(
    delivery_base: DataFrame, warehouse: Warehouse, folder: str = "delivery_text"
) -> DataFrame:
    """Write a delivery base as CSV with headers, partitioned by pricing date, and read it back as string columns."""
    rows = drop_internal_columns(delivery_base)
    rebalanced = rows.hint("rebalance", "pricing_date").withColumn(
        "day", F.col("pricing_date")
    )
    snapshot_path = warehouse.write_snapshot(
        folder, csv_writer(rebalanced).partitionBy("day")
    )
    reader = warehouse.spark.read.schema(
        to_schema_ddl(cast_to_strings(rebalanced))
    ).options(**PLAIN_READ_OPTIONS)
    return reader.csv(warehouse.files.url(snapshot_path)).drop("day")


def compact_prices(
    prices: DataFrame, warehouse: Warehouse, name: str = "compacted_prices"
) -> tuple[DataFrame, DataFrame]:
    """Compact the price history into ``<name>_live`` and ``<name>_archive``, and return both tables.

    A row is archived if a later load contains the same date, portfolio and CUSIP. The tables are repointed
    to the new files only after the output row count has been verified against the input.
    """
    is_superseded = F.col("superseded") & F.col("pricing_dt").isNotNull()
    with_state = with_superseded_flag(prices, HOLDING_DAY_KEYS).select(
        *prices.columns,
        F.when(is_superseded, "archive").otherwise("live").alias("state"),
    )
    snapshot_path = warehouse.write_snapshot(
        name, parquet_writer(with_state, ["state", "pricing_dt"])
    )
    output_count = warehouse.stored(snapshot_path, to_schema_ddl(with_state)).count()
    input_count = prices.count()
    if output_count != input_count:
        raise RuntimeError(
            f"Compaction wrote {output_count} rows for {input_count} in the price history."
        )

    def publish(state: str) -> DataFrame:
        warehouse.unpublish(f"{name}_{state}")
        table = warehouse.publish(
            f"{name}_{state}",
            to_schema_ddl(prices),
            ["pricing_dt"],
            f"{snapshot_path}/state={state}",
        )
        return table.select(prices.columns)

    return publish("live"), publish("archive")
