"""Read input tables from a folder of Parquet datasets with fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from parlane.execution import ensure_min_parallelism
from parlane.layouts import BOND, PRICE

SCHEMAS = {
    "landing_files": "file_id bigint, file_path string, arrived_ts timestamp_ntz, content string",
    "arrival_events": "event_id bigint, event_ts timestamp_ntz, payload string",
    "headed_extracts": "extract_id bigint, file_path string, content string",
    BOND.table: BOND.stored_schema,
    PRICE.table: PRICE.stored_schema,
    "trading_calendar": "calendar_dt date, asset_class_desc string, trading_day_num bigint, trading_date_typ string",
    "market_closures": "closure_dt date, asset_class_desc string, closure_nm string",
    "export_requests": "request_id bigint, requested_ts timestamp_ntz, payload string",
}

# By default, file streams ignore files modified more than a week before the newest file.
UNLIMITED_FILE_AGE = "36500d"


class StoredFeeds(NamedTuple):
    """The inputs to an export: both stored feeds and the trading calendar."""

    bonds: DataFrame
    prices: DataFrame
    calendar: DataFrame


@dataclass(frozen=True)
class Tables:
    """Reads input tables stored as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def landing_files(self) -> DataFrame:
        return ensure_min_parallelism(self.read("landing_files"), "file_id")

    @property
    def extracts(self) -> DataFrame:
        return ensure_min_parallelism(self.read("headed_extracts"), "extract_id")

    @property
    def notices(self) -> DataFrame:
        return self.read("arrival_events")

    @property
    def bonds(self) -> DataFrame:
        return self.read(BOND.table)

    @property
    def prices(self) -> DataFrame:
        return self.read(PRICE.table)

    @property
    def calendar(self) -> DataFrame:
        return self.read("trading_calendar")

    @property
    def feeds(self) -> StoredFeeds:
        return StoredFeeds(self.bonds, self.prices, self.calendar)

    @property
    def closures(self) -> DataFrame:
        return self.read("market_closures")

    @property
    def requests(self) -> DataFrame:
        return self.read("export_requests")


def read_catalog_feeds(
    spark: SparkSession, bonds_table: str, prices_table: str, calendar_table: str
) -> StoredFeeds:
    """Refresh and read the feeds and the calendar from the named catalog tables or views."""
    for name in (bonds_table, prices_table, calendar_table):
        spark.catalog.refreshTable(name)
    return StoredFeeds(
        spark.table(bonds_table), spark.table(prices_table), spark.table(calendar_table)
    )


def stream_table(
    spark: SparkSession,
    name: str,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream an input table from the Parquet files that arrive under ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
