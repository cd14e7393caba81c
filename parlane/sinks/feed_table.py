"""Feed table storage, where a vendor file replaces the previous version with the same file name.

Overwriting one partition per file would create millions of tiny partitions, and overwriting a daily partition
would rewrite terabytes for one corrected file. Loads are therefore append-only and write to two Parquet tables:

    <table>_files/load_no=N/                the files in the load and the versions they replace
    <table>_rows/load_no=N/pricing_dt=D/    the rows of those files

The ``<table>`` view exposes rows from committed loads, excluding superseded versions. Rows are staged and moved into
place once fully written, so a failed load is never visible and is safe to retry.
``compact`` limits the buildup of loads and superseded rows. Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlane.execution import create_empty_df
from parlane.functions.dates import load_time
from parlane.functions.paths import extract_file_date
from parlane.layouts import FILE_NAME_COLUMN, Feed
from parlane.operators.latest import filter_by_dates
from parlane.operators.skew import semi_join
from parlane.sinks.warehouse import (
    SUCCESS_MARKER,
    Warehouse,
    is_clustered,
    parquet_writer,
)
from parlane.sources.drops import BROADCAST_FILES
from parlane.sources.tables import UNLIMITED_FILE_AGE

CANDIDATE_COLUMNS = [
    "file_name",
    "file_dt",
    "file_id",
    "file_path",
    "arrived_ts",
    "pricing_dates",
]

_ARRIVAL_ORDER = ("arrived_ts", "file_id", "file_path")

# Marks a load that contains a full snapshot of the table.
_FULL_LOAD_MARKER = "_FULL"
# Folder for compacted rows. File streams ignore underscore-prefixed folders, so they don't reprocess these rows.
_COMPACTED = "_compacted"

_FILES_SCHEMA = (
    "file_name string, file_dt date, file_id bigint, file_path string, arrived_ts timestamp_ntz, "
    "pricing_dates array<date>, replaced_load_no int, load_no int"
)


class FeedTable:
    """The warehouse table for ``feed``. ``name`` and ``schema`` default to those of the feed."""

    def __init__(
        self,
        warehouse: Warehouse,
        feed: Feed,
        name: str | None = None,
        schema: str | None = None,
    ):
        self.warehouse = warehouse
        self.feed = feed
        self.name = name or feed.table
        self._schema = schema or feed.stored_schema
        self._rows, self._files = f"{self.name}_rows", f"{self.name}_files"

    def read(self) -> DataFrame:
        """Return the current rows."""
        self.publish()
        return self.warehouse.table(self.name)

    def history(self) -> DataFrame:
        """Return all rows since the last compaction. ``replaced_ts`` is the load time of the superseding file."""
        self.publish()
        loads = self._finished_loads() or [0]
        replacements_df = self.versions().filter("replaced_load_no is not null")
        replaced_df = replacements_df.select(
            "file_name", "replaced_load_no", load_time("arrived_ts")
        )
        return (
            self.warehouse.table(self._rows)
            .filter(F.col("load_no").between(loads[0], loads[-1]))
            .join(
                replaced_df.toDF(FILE_NAME_COLUMN, "load_no", "replaced_ts"),
                [FILE_NAME_COLUMN, "load_no"],
                "left",
            )
            .select(*self.feed.stored_columns, "replaced_ts")
        )

    def stream(self) -> DataFrame:
        """Stream the rows of each committed load exactly once. Compactions emit no rows."""
        self.publish()
        # The table schema lists partition columns last, which a stream requires when it starts on an empty folder.
        reader = self.warehouse.spark.readStream.schema(
            self.warehouse.table(self._rows).schema
        )
        reader = reader.option("maxFileAge", UNLIMITED_FILE_AGE)
        return reader.parquet(self.warehouse.files.url(self._rows)).selectExpr(
            self.feed.stored_columns
        )

    def versions(self) -> DataFrame:
        """Return every stored file version, current or superseded, with the ``pricing_dates`` of its rows."""
        loads = self._finished_loads()
        if not loads:
            return create_empty_df(self.warehouse.spark, _FILES_SCHEMA)
        self.publish()
        return self.warehouse.table(self._files).filter(
            F.col("load_no").between(loads[0], loads[-1])
        )

    def namesakes_of(self, files_df: DataFrame) -> DataFrame:
        """Return stored versions with matching file names, pruning the scan by ``file_dt`` (derived from the name)."""
        return semi_join(
            filter_by_dates(self.versions(), files_df.select("file_dt"), "file_dt"),
            files_df,
            "file_name",
        )

    def current_files(self) -> DataFrame:
        """Return the latest stored version for each file name."""
        versions_df = self.versions()
        latest = F.max_by(
            F.struct(*versions_df.drop("file_name").columns), "load_no"
        ).alias("latest")
        return (
            versions_df.groupBy("file_name").agg(latest).select("file_name", "latest.*")
        )

    def start_from(self, history_df: DataFrame) -> None:
        """Bootstrap the table with historical rows as its first load, unless it is already bootstrapped.

        Any file ingested afterward supersedes the historical file with the same name.
        """
        loads = self._finished_loads()
        if loads and loads[0] not in self._full_loads():
            raise ValueError(
                f"{self.name} already holds ingested files; a history has to be stored before them."
            )
        if not loads:
            # Deduplicate by file and date first: Spark sorts the input of collect_set when there are many groups.
            files_df = (
                history_df.select(
                    F.col(FILE_NAME_COLUMN).alias("file_name"), "pricing_dt"
                )
                .distinct()
                .groupBy("file_name")
                .agg(F.collect_set("pricing_dt").alias("pricing_dates"))
                .withColumn(
                    "file_dt",
                    extract_file_date(F.lit(self.feed.name), F.col("file_name")),
                )
            )
            self._write_full_load(
                files_df, history_df, self._rows, is_clustered(history_df, "pricing_dt")
            )
        self.publish()

    def compact(self) -> None:
        """Compact the current rows into one load of a few large files. Only streams still read the earlier loads."""
        files_df = self.current_files().drop("load_no", "replaced_load_no")
        self._write_full_load(files_df, self.read(), f"{self._rows}/{_COMPACTED}")
        self.publish()

    def store(
        self,
        candidates: DataFrame,
        read_rows: Callable[[DataFrame], DataFrame],
        file_dates: list[date] | None = None,
    ) -> None:
        """Store the latest candidate for each file name if it is newer than the stored version.

        ``candidates`` must have the ``CANDIDATE_COLUMNS``; pass their ``file_dates`` if already known. Versions are
        ordered by arrival time, then ID, then path. ``read_rows`` takes the selected files and returns their rows.
        """
        stored_df = filter_by_dates(
            self.versions(), file_dates or candidates.select("file_dt"), "file_dt"
        )
        # Candidates have a null load_no, so the stored version wins the tie if a file has already been loaded.
        version = F.struct(*_ARRIVAL_ORDER, "load_no", "file_dt", "pricing_dates")
        new_versions_df = (
            stored_df.unionByName(
                candidates.select(CANDIDATE_COLUMNS), allowMissingColumns=True
            )
            .groupBy("file_name")
            .agg(
                F.max(version).alias("latest"),
                F.max("load_no").alias("replaced_load_no"),
            )
            .filter("latest.load_no is null")
            .select("file_name", "latest.*", "replaced_load_no")
            .drop("load_no")
        )
        fs = self.warehouse.files
        load_partition = self._next_load()
        with fs.staging() as staging_path:
            parquet_writer(new_versions_df).save(fs.url(staging_path))
            if not self.warehouse.stored(staging_path, _FILES_SCHEMA).isEmpty():
                fs.move(staging_path, f"{self._files}/{load_partition}")
                selected_df = self.warehouse.stored(
                    f"{self._files}/{load_partition}", _FILES_SCHEMA
                )
                self._write_rows(
                    read_rows(selected_df), f"{self._rows}/{load_partition}"
                )
        self.publish()

    def publish(self) -> None:
        """Register committed loads missing from the catalog. Each load becomes visible to SQL users atomically."""
        warehouse = self.warehouse
        loads = self._finished_loads()
        first_load = min(loads, default=0)
        last_load = max(loads, default=0)
        last_published = self._last_load_shown()
        if last_published == last_load:
            return
        warehouse.declare(
            self._rows, f"{self._schema}, load_no int", ["load_no", "pricing_dt"]
        )
        warehouse.declare(self._files, _FILES_SCHEMA, ["load_no"])
        new_loads_glob = f"load_no={{{','.join(str(load_no) for load_no in loads if load_no > last_published)}}}"
        warehouse.add_partitions(self._rows, f"{new_loads_glob}/pricing_dt=*")
        warehouse.add_partitions(
            self._rows, f"{_COMPACTED}/{new_loads_glob}/pricing_dt=*"
        )
        warehouse.add_partitions(self._files, new_loads_glob)
        replaced_sql = f"""
            SELECT file_name, replaced_load_no
            FROM {warehouse.name(self._files)}
            WHERE load_no BETWEEN {first_load + 1} AND {last_load} AND replaced_load_no IS NOT NULL
        """
        # Spark estimates this subquery's size from all loaded files, so without a hint every read would shuffle
        # the table's rows by file name.
        can_broadcast = (
            first_load == last_load
            or warehouse.spark.sql(replaced_sql).count() <= BROADCAST_FILES
        )
        hint = "/*+ BROADCAST(replaced) */" if can_broadcast else ""
        warehouse.spark.sql(f"""
            CREATE OR REPLACE VIEW {warehouse.name(self.name)} TBLPROPERTIES (last_load = {last_load}) AS
            SELECT {hint} {", ".join(self.feed.stored_columns)}
            FROM {warehouse.name(self._rows)}
            LEFT ANTI JOIN ({replaced_sql}) AS replaced ON {FILE_NAME_COLUMN} = file_name AND load_no = replaced_load_no
            WHERE load_no BETWEEN {first_load} AND {last_load}
        """)

    def _write_full_load(
        self,
        files_df: DataFrame,
        df: DataFrame,
        base_path: str,
        clustered: bool = False,
    ) -> None:
        load_partition = self._next_load()
        sorted_files_df = files_df.hint("rebalance", "file_dt").sortWithinPartitions(
            "file_dt"
        )
        parquet_writer(sorted_files_df).save(
            self.warehouse.files.url(f"{self._files}/{load_partition}")
        )
        self.warehouse.files.make_folder(
            f"{self._files}/{load_partition}/{_FULL_LOAD_MARKER}"
        )
        self._write_rows(df, f"{base_path}/{load_partition}", clustered)

    def _write_rows(self, df: DataFrame, folder: str, clustered: bool = False) -> None:
        with self.warehouse.files.staging() as staging_path:
            parquet_writer(df, ["pricing_dt"], clustered).save(
                self.warehouse.files.url(staging_path)
            )
            self.warehouse.files.move(staging_path, folder)

    def _finished_loads(self) -> list[int]:
        """Return the committed load numbers in order, starting at the latest full load."""
        committed = self._load_numbers(f"{self._rows}/load_no=*/{SUCCESS_MARKER}")
        committed |= self._load_numbers(
            f"{self._rows}/{_COMPACTED}/load_no=*/{SUCCESS_MARKER}"
        )
        last_full_load = max(committed & self._full_loads(), default=0)
        return sorted(load_no for load_no in committed if load_no >= last_full_load)

    def _full_loads(self) -> set[int]:
        return self._load_numbers(f"{self._files}/load_no=*/{_FULL_LOAD_MARKER}")

    def _next_load(self) -> str:
        return f"load_no={max(self._load_numbers(f'{self._files}/load_no=*'), default=0) + 1}"

    def _load_numbers(self, pattern: str) -> set[int]:
        return {
            int(re.search(r"load_no=(\d+)", path)[1])
            for path in self.warehouse.files.glob(pattern)
        }

    def _last_load_shown(self) -> int:
        """Return the last load number published in the view, or -1 if the view doesn't exist."""
        spark = self.warehouse.spark
        view = self.warehouse.name(self.name)
        if not spark.catalog.tableExists(view):
            return -1
        return int(spark.sql(f"SHOW TBLPROPERTIES {view} (last_load)").first().value)
