"""Write each delivery as a single CSV file, regardless of size, with the following naming convention.

    Outgoing/DailyFSAttr/DailyFSAttr_20240102.csv                           the latest version of each run date
    delivery_archive/run_dt=2024-01-02/version=V/DailyFSAttr_20240102.csv   every version, never overwritten

Spark writes all files to a staging directory in one job. They are then renamed, so a recipient never sees a
partial file. The outgoing copy is stored in the archive partition under a hidden name and moved out when sent.
After an interruption, the partition's contents therefore show whether that version has been sent.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial
from posixpath import dirname
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlane.execution import broadcast_if_small, run_concurrently
from parlane.filesystem import FileSystem
from parlane.layouts import DELIVERY_COLUMNS, DELIVERY_HEADINGS
from parlane.sinks.csv_files import csv_line

FILE_STEM = "DailyFSAttr"
OUTGOING = f"Outgoing/{FILE_STEM}"
ARCHIVE = "delivery_archive"
DELIVERY_KEY = ("run_dt", "version")

_UNSENT_FOLDER = "_unsent"
_TO_ARCHIVE, _TO_SEND = 0, 1


class Delivery(NamedTuple):
    """One version of a run date's delivery. Versions sort chronologically."""

    run_dt: date
    version: str

    @property
    def folder(self) -> str:
        """The path of this delivery's archive partition."""
        return f"{ARCHIVE}/run_dt={self.run_dt}/version={self.version}"

    @property
    def file_name(self) -> str:
        return f"{FILE_STEM}_{self.run_dt:%Y%m%d}.csv"


def deliveries_of(runs: DataFrame) -> list[Delivery]:
    """Collect a sorted list with one delivery per run, regardless of how many rows the run delivers."""
    return sorted(Delivery(*run) for run in runs.select(*DELIVERY_KEY).collect())


def list_archived_versions(
    files: FileSystem, run_dates: Iterable[date]
) -> list[Delivery]:
    """List the archived deliveries for the given run dates by parsing their partition paths."""
    partition_paths = files.glob(
        f"{ARCHIVE}/run_dt={{{','.join(map(str, set(run_dates)))}}}/version=*"
    )
    partition_values = (
        [segment.partition("=")[2] for segment in path.split("/")[1:]]
        for path in partition_paths
    )
    return [
        Delivery(date.fromisoformat(run_dt), version)
        for run_dt, version in partition_values
    ]


def get_latest_versions(
    files: FileSystem, deliveries: Sequence[Delivery]
) -> set[Delivery]:
    """Return the given deliveries that are the latest for their run date, across both archived and new versions."""
    latest = dict(
        sorted(
            [
                *deliveries,
                *list_archived_versions(
                    files, (delivery.run_dt for delivery in deliveries)
                ),
            ]
        )
    )
    return {
        delivery
        for delivery in deliveries
        if delivery.version == latest[delivery.run_dt]
    }


def archive_files(
    files: FileSystem, deliveries: Sequence[Delivery], df: DataFrame
) -> None:
    """Archive the new deliveries in ``df``, adding an outgoing copy of those that are the latest for their run date."""
    latest_deliveries = get_latest_versions(files, deliveries)
    with files.staging() as staging_dir:

        def commit_delivery(file_index: int, delivery: Delivery) -> None:
            archive_copy, *outgoing_copies = files.glob(
                f"{staging_dir}/copy=*/file={file_index}/part-*"
            )
            for path, name in zip(
                [archive_copy, *outgoing_copies],
                [delivery.file_name, _UNSENT_FOLDER],
                strict=False,
            ):
                files.move(path, f"{dirname(archive_copy)}/{name}")
            files.move(dirname(archive_copy), delivery.folder)

        _write_copies(df, deliveries, latest_deliveries, files.url(staging_dir))
        run_concurrently(
            df.sparkSession,
            *(partial(commit_delivery, *args) for args in enumerate(deliveries)),
        )


def send_file(files: FileSystem, delivery: Delivery) -> None:
    """Move an archived delivery's outgoing copy to the outgoing directory, unless it has already been sent."""
    if files.exists(unsent_path := f"{delivery.folder}/{_UNSENT_FOLDER}"):
        files.put(unsent_path, f"{OUTGOING}/{delivery.file_name}")


def _write_copies(
    df: DataFrame, deliveries: Sequence[Delivery], to_send: set[Delivery], folder: str
) -> None:
    """Write each delivery's copies in a single task. Rows are formatted as CSV before the shuffle to use all cores."""
    file_specs = [
        delivery._asdict()
        | {
            "file": file_index,
            "copies": [_TO_ARCHIVE, *[_TO_SEND] * (delivery in to_send)],
        }
        for file_index, delivery in enumerate(deliveries)
    ]
    file_specs_df = df.sparkSession.createDataFrame(pa.Table.from_pylist(file_specs))
    header = ",".join(DELIVERY_HEADINGS.get(name, name) for name in DELIVERY_COLUMNS)
    sort_columns = ["pricing_date", "cusip9"]
    lines_df = (
        df.join(broadcast_if_small(file_specs_df), list(DELIVERY_KEY))
        .select(
            "file", "copies", *sort_columns, csv_line(DELIVERY_COLUMNS).alias("line")
        )
        .unionByName(
            file_specs_df.select("file", "copies", F.lit(header).alias("line")),
            allowMissingColumns=True,
        )
        .repartitionById(len(deliveries), F.col("file").cast("int"))
        .withColumn("copy", F.explode("copies"))
        .sortWithinPartitions("copy", "file", *map(F.asc_nulls_first, sort_columns))
    )
    lines_df.select("copy", "file", "line").write.option(
        "maxRecordsPerFile", 0
    ).partitionBy("copy", "file").text(folder)
