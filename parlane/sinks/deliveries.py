"""Delivery storage in the warehouse: the outgoing directory, the archive and the audit log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlane.execution import create_empty_df, run_concurrently
from parlane.functions.dates import (
    COMPACT_DATE_FORMAT,
    format_compact_date,
    timestamp_ntz_literal,
)
from parlane.layouts import DELIVERY_COLUMNS, DELIVERY_FILE_SCHEMA
from parlane.operators.delivery import control_totals
from parlane.sinks.csv_files import EXACT_READ_OPTIONS, csv_writer
from parlane.sinks.delivery_files import (
    ARCHIVE,
    DELIVERY_KEY,
    FILE_STEM,
    OUTGOING,
    Delivery,
    archive_files,
    deliveries_of,
    get_latest_versions,
    send_file,
)
from parlane.sinks.warehouse import Warehouse

AUDIT = "delivery_audit"

_ARCHIVE_SCHEMA = f"{DELIVERY_FILE_SCHEMA}, run_dt date, version string"
_AUDIT_SCHEMA = (
    "run_dt date, version string, output_process_ts timestamp_ntz, pricing_dt_count bigint, min_pricing_dt bigint, "
    "max_pricing_dt bigint, row_count bigint, cusip_date_combo_count bigint, output_file_name string, "
    "output_file_path string"
)
_AUDIT_COLUMNS = [column.split()[0] for column in _AUDIT_SCHEMA.split(", ")]


@dataclass(frozen=True)
class Deliveries:
    """Manages a warehouse's outgoing directory, archive and audit log, and holds the recipient's delivery options.

    With ``all_holidays``, the recipient gets a copy for every day of a multi-day market closure, not only the first.
    """

    warehouse: Warehouse
    all_holidays: bool = False

    def is_archived(self, delivery: Delivery) -> bool:
        return self.warehouse.files.exists(delivery.folder)

    def write(self, deliveries: Sequence[Delivery], df: DataFrame) -> None:
        """Archive new deliveries, and send those that are the latest for their run date to the outgoing directory."""
        archive_files(self.warehouse.files, deliveries, df)
        self._release(deliveries)

    def record_audit(self, df: DataFrame, run_ts: datetime) -> None:
        """Log control totals per delivery. ``df`` must contain the delivery key, ``pricing_date`` and ``cusip9``."""
        file_name = F.format_string(
            f"{FILE_STEM}_%s.csv", format_compact_date("run_dt")
        )
        totals_df = control_totals(df, DELIVERY_KEY).withColumns(
            {
                "output_process_ts": timestamp_ntz_literal(
                    run_ts.replace(microsecond=0)
                ),
                "output_file_name": file_name,
                "output_file_path": F.concat(
                    F.lit(self.warehouse.files.url(f"{OUTGOING}/")), file_name
                ),
            }
        )
        csv_writer(totals_df.selectExpr(_AUDIT_COLUMNS)).mode("append").save(
            self.warehouse.files.url(AUDIT)
        )
        self.audit_log()

    def finish(self, deliveries: Sequence[Delivery], run_ts: datetime) -> None:
        """Send and audit deliveries left pending by an interrupted job, computing totals from their archived files."""
        if not deliveries:
            return
        audit_df = self.audit_log().filter(
            F.col("version").isin(list({delivery.version for delivery in deliveries}))
        )
        if pending := sorted(set(deliveries) - set(deliveries_of(audit_df))):
            self._release(pending)
            self.record_audit(self.archived(pending), run_ts)

    def audit_log(self) -> DataFrame:
        """Publish the audit log as ``delivery_audit`` and return all its rows."""
        return self.warehouse.publish(
            AUDIT, _AUDIT_SCHEMA, csv_options=EXACT_READ_OPTIONS
        )

    def archive(self) -> DataFrame:
        """Publish the archive as ``delivery_archive`` and return the rows of all versions."""
        return _move_keys_first(
            self.warehouse.publish(
                ARCHIVE, _ARCHIVE_SCHEMA, DELIVERY_KEY, csv_options=EXACT_READ_OPTIONS
            )
        )

    def archived(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Read the archived rows of the given deliveries without listing any other partitions."""
        spark = self.warehouse.spark
        files = self.warehouse.files
        if not deliveries:
            return _move_keys_first(create_empty_df(spark, _ARCHIVE_SCHEMA))
        reader = spark.read.schema(_ARCHIVE_SCHEMA).options(
            basePath=files.url(ARCHIVE), **EXACT_READ_OPTIONS
        )
        return _move_keys_first(
            reader.csv([files.url(delivery.folder) for delivery in deliveries])
        )

    def outgoing(self) -> DataFrame:
        """Read the outgoing directory, parsing ``run_dt`` from each file name."""
        self.warehouse.files.make_folder(OUTGOING)
        reader = self.warehouse.spark.read.schema(DELIVERY_FILE_SCHEMA).options(
            **EXACT_READ_OPTIONS
        )
        run_dt = F.to_date(
            F.regexp_extract("_metadata.file_name", "[0-9]{8}", 0), COMPACT_DATE_FORMAT
        )
        return (
            reader.csv(self.warehouse.files.url(OUTGOING))
            .select(run_dt, "*")
            .toDF("run_dt", *DELIVERY_COLUMNS)
        )

    def outgoing_totals(self) -> DataFrame:
        """Compute ``file_rows`` and an exact ``price_sum`` for each run date's outgoing delivery."""
        exact_sum = F.sum(F.col("prices").cast("decimal(38,8)"))
        return (
            self.outgoing()
            .groupBy("run_dt")
            .agg(F.count("*").alias("file_rows"), exact_sum.alias("price_sum"))
        )

    def reconciliation(self) -> DataFrame:
        """Join each outgoing delivery's totals to its ``audit_rows`` count and its latest audited row count."""
        audit_summary_df = (
            self.audit_log()
            .groupBy("run_dt")
            .agg(
                F.count("*").alias("audit_rows"),
                F.max_by("row_count", "version").alias("audited_row_count"),
            )
        )
        return (
            self.outgoing_totals()
            .join(audit_summary_df, "run_dt", "left")
            .fillna(0, ["audit_rows"])
        )

    def _release(self, deliveries: Sequence[Delivery]) -> None:
        """Register the deliveries' archive partitions in the catalog and send the latest version for each run date."""
        warehouse = self.warehouse
        files = self.warehouse.files
        warehouse.declare(
            ARCHIVE, _ARCHIVE_SCHEMA, DELIVERY_KEY, csv_options=EXACT_READ_OPTIONS
        )
        warehouse.add_folders(ARCHIVE, [delivery.folder for delivery in deliveries])
        run_concurrently(
            warehouse.spark,
            *(
                partial(send_file, files, delivery)
                for delivery in get_latest_versions(files, deliveries)
            ),
        )


def _move_keys_first(archive_df: DataFrame) -> DataFrame:
    return archive_df.toDF(*DELIVERY_COLUMNS, *DELIVERY_KEY).selectExpr(
        *DELIVERY_KEY, *DELIVERY_COLUMNS
    )
