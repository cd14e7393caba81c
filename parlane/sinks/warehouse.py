"""An output folder whose datasets are registered as tables in one catalog database.

Data written by earlier jobs is never deleted. An overwrite writes to a new ``snapshot-N`` folder and then
updates the table location. Readers never see a partially written table, and a failed job leaves the
previous snapshot intact.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from posixpath import dirname

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from parlane.execution import create_empty_df
from parlane.filesystem import FileSystem
from parlane.session import new_work_folder

# Spark adds this file to the output folder after a successful write, provided the option below is enabled.
SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Capped because each open file keeps its buffers in task memory.
_MAX_OPEN_FILES = 32
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Allow one extra output file per this many rows to avoid a shuffle.
_ROWS_PER_EXTRA_FILE = 50_000


class Warehouse:
    """Writes each table under ``<folder>/<table>`` and makes it queryable as ``<database>.<table>``.

    ``folder`` defaults to a new folder in the cluster's shared storage, and ``database`` to a name derived
    from the folder. The files are the source of truth: any session can register them in its catalog again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.files = FileSystem(spark, folder or new_work_folder(spark))
        self.database = (
            database
            or f"parlane_{hashlib.sha256(self.files.folder.encode()).hexdigest()[:12]}"
        )
        self._own_snapshots: dict[str, list[str]] = defaultdict(list)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(self.files.folder)}"
        )
        if database:
            db_location = FileSystem(
                spark, spark.catalog.getDatabase(f"`{database}`").locationUri
            ).folder
            if db_location != self.files.folder:
                raise ValueError(
                    f"Database {database} belongs to {db_location}, not to {self.files.folder}."
                )

    def name(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"`{self.database}`.`{table}`"

    def table(self, table: str) -> DataFrame:
        """Return a published table."""
        return self.spark.table(self.name(table))

    def stored(self, path: str | None, schema: str) -> DataFrame:
        """Read a Parquet dataset, or return an empty DataFrame if it doesn't exist."""
        if not (path and self.files.exists(path)):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.files.url(path))

    def append_new(self, table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Idempotently append the rows whose keys are not yet in a log table, and return the table."""
        existing_df = self.stored(table, to_schema_ddl(df.select(*keys))).toDF(
            *(f"logged_{key}" for key in keys)
        )
        new_df = df.join(
            existing_df,
            F.expr(" and ".join(f"{key} <=> logged_{key}" for key in keys)),
            "left_anti",
        )
        return self.append(table, new_df.hint("rebalance"))

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a log table and return the table."""
        parquet_writer(df).mode("append").save(self.files.url(table))
        return self.publish(table, to_schema_ddl(df))

    def append_once(
        self, table: str, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> list[str]:
        """Append ``<partition_by>/batch=N`` partitions, skipping existing ones, and return all of the batch's folders.

        ``df`` must contain the same rows when a batch is retried after a failure.
        """
        self.declare_partitioned(
            table, f"{to_schema_ddl(df)}, batch bigint", [*partition_by, "batch"]
        )
        with self.files.staging() as staging_path:
            parquet_writer(df, partition_by).save(self.files.url(staging_path))
            partitions = self.files.glob(
                "/".join([staging_path, *(f"{column}=*" for column in partition_by)])
            )
            folders = [
                f"{table}{partition.removeprefix(staging_path)}/batch={batch_id}"
                for partition in partitions
            ]
            for partition, folder in zip(partitions, folders, strict=True):
                if not self.files.exists(folder):
                    self.files.move(partition, folder)
        self.add_folders(table, folders)
        return folders

    def append_missing(self, table: str, df: DataFrame, date_column: str) -> DataFrame:
        """Append the rows of ``df`` missing from a table (``EXCEPT ALL`` semantics) and return the table.

        Only dates whose row counts differ are compared.
        """
        self.declare_partitioned(
            table, f"{to_schema_ddl(df)}, batch bigint", ["batch", date_column]
        )
        batch_id = len(self.files.glob(f"{table}/batch=*"))
        if batch_id:
            self.add_partitions(table, f"batch={batch_id - 1}/{date_column}=*")
            existing_df = self.table(table).select(df.columns)
            changed_counts_df = (
                df.groupBy(date_column)
                .count()
                .subtract(existing_df.groupBy(date_column).count())
            )
            changed_dates = [str(day or "") for day, _ in changed_counts_df.collect()]
            is_changed_date = F.coalesce(
                F.col(date_column).cast("string"), F.lit("")
            ).isin(changed_dates)
            df = df.filter(is_changed_date)
            existing_df = existing_df.filter(is_changed_date)
            if not existing_df.isEmpty():
                df = df.exceptAll(existing_df)
        with self.files.staging() as staging_path:
            parquet_writer(df, [date_column]).save(self.files.url(staging_path))
            self.files.move(staging_path, f"{table}/batch={batch_id}")
        self.add_partitions(table, f"batch={batch_id}/{date_column}=*")
        return self.table(table)

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the table."""
        self._point(
            table, to_schema_ddl(df), self.write_snapshot(table, parquet_writer(df))
        )
        return self.table(table)

    def overwrite_partition(
        self, table: str, df: DataFrame, column: str, value: str
    ) -> DataFrame:
        """Overwrite the ``column=value`` partition with ``df``, even if ``df`` is empty, and return the partition."""
        snapshot = self.write_snapshot(
            f"{table}/{column}={value}", parquet_writer(df.drop(column))
        )
        self.declare(table, to_schema_ddl(df), [column])
        self.add_folders(table, self._current_snapshots(f"{table}/{column}=*"))
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} {_partition_spec(snapshot)} SET {self._location(snapshot)}"
        )
        return self.table(table).filter(F.col(column) == value).selectExpr(df.columns)

    def upsert(
        self, table: str, updates_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert ``updates_df`` into a small table with one row per key, and return the table."""
        existing_df = self.stored(
            max(self._current_snapshots(table), default=None), to_schema_ddl(updates_df)
        )
        combined_df = existing_df.selectExpr("*", "false as is_new").union(
            updates_df.selectExpr("*", "true")
        )
        values = F.struct(*(name for name in updates_df.columns if name not in keys))
        merged_df = combined_df.groupBy(*keys).agg(
            F.max_by(values, "is_new").alias("winner")
        )
        return self.overwrite(
            table, merged_df.select(*keys, "winner.*").select(updates_df.columns)
        )

    def write_snapshot(self, folder: str, writer: DataFrameWriter) -> str:
        """Write the next snapshot under ``folder`` and return its path.

        Streams write one snapshot per micro-batch, so this instance retains only the last two of its own snapshots.
        """
        snapshot_ids = [
            int(path.rpartition("-")[2])
            for path in self.files.glob(f"{folder}/snapshot-*")
        ]
        snapshot = self.files.claim(
            f"{folder}/snapshot-{max(snapshot_ids, default=0) + 1:09d}"
        )
        writer.options(**_SUCCESS_MARKER_OPTIONS).save(self.files.url(snapshot))
        own_snapshots = self._own_snapshots[folder]
        own_snapshots.append(snapshot)
        if len(own_snapshots) > 2:
            self.files.release(own_snapshots.pop(0))
        return snapshot

    def declare(
        self,
        table: str,
        schema: str,
        partition_by: Sequence[str] = (),
        path: str | None = None,
        csv_options: Mapping[str, str] | None = None,
    ) -> None:
        """Create an external table if it doesn't exist. The format is Parquet, or CSV if ``csv_options`` are given."""
        clauses = [f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({schema})"]
        if csv_options:
            options = ", ".join(
                f"{key} {_quote_sql_string(value)}"
                for key, value in csv_options.items()
            )
            clauses.append(f"USING csv OPTIONS ({options})")
        else:
            clauses.append("USING parquet")
        if partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(partition_by)})")
        self.files.make_folder(path or table)
        self.spark.sql(" ".join([*clauses, self._location(path or table)]))

    def declare_partitioned(
        self, table: str, schema: str, partition_by: Sequence[str]
    ) -> None:
        """``declare`` a Parquet table, running partition discovery only if it is not yet in the catalog."""
        if not self.spark.catalog.tableExists(self.name(table)):
            self.publish(table, schema, partition_by)

    def add_folders(self, table: str, folders: Sequence[str]) -> None:
        """Register the given folders as partitions."""
        if folders:
            partitions = " ".join(
                f"{_partition_spec(folder)} {self._location(folder)}"
                for folder in folders
            )
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {partitions}"
            )

    def add_partitions(self, table: str, pattern: str) -> None:
        """Register the partition folders that match a glob pattern, without listing the rest of the table."""
        self.add_folders(table, self.files.glob(f"{table}/{pattern}"))

    def publish(
        self,
        table: str,
        schema: str,
        partition_by: Sequence[str] = (),
        path: str | None = None,
        csv_options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """``declare`` a table, refresh its metadata so that all written data is visible, and return the table."""
        self.declare(table, schema, partition_by, path, csv_options)
        if partition_by:
            self.spark.catalog.recoverPartitions(self.name(table))
        else:
            self.spark.catalog.refreshTable(self.name(table))
        return self.table(table)

    def unpublish(self, table: str) -> None:
        """Drop a table from the catalog. Its files are kept because all warehouse tables are external."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def republish(self) -> None:
        """Restore the catalog entries for unpartitioned Parquet tables written by earlier jobs."""
        log_paths = map(dirname, self.files.glob(f"*/{SUCCESS_MARKER}"))
        for path in (*log_paths, *self._current_snapshots("*")):
            if self.files.glob(f"{path}/part-00000-*.parquet"):
                self._point(
                    path.split("/")[0],
                    to_schema_ddl(self.spark.read.parquet(self.files.url(path))),
                    path,
                )

    def _point(self, table: str, schema: str, path: str) -> None:
        self.declare(table, schema, path=path)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET {self._location(path)}")

    def _current_snapshots(self, pattern: str) -> list[str]:
        """Return the latest committed snapshot in each folder that matches a glob pattern."""
        committed = map(
            dirname, self.files.glob(f"{pattern}/snapshot-*/{SUCCESS_MARKER}")
        )
        return list({dirname(snapshot): snapshot for snapshot in committed}.values())

    def _location(self, path: str) -> str:
        return f"LOCATION {_quote_sql_string(self.files.url(path))}"


def parquet_writer(
    df: DataFrame, partition_by: Sequence[str] = (), clustered: bool = False
) -> DataFrameWriter:
    """Return a Snappy Parquet writer that rebalances partitioned output into a few large files.

    Rebalancing coalesces small partitions and splits large ones. Already ``clustered`` data skips this shuffle.
    """
    if partition_by and not clustered:
        df = df.hint("rebalance", *partition_by)
    return (
        df.write.format("parquet")
        .options(compression="snappy", **_SUCCESS_MARKER_OPTIONS)
        .partitionBy(*partition_by)
    )


@contextmanager
def several_open_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers for the session, so tasks write partitions without sorting."""
    previous_value = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, int(previous_value) or _MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_value)


def is_clustered(df: DataFrame, column: str) -> bool:
    """Return whether ``df`` can be written partitioned by ``column`` without a shuffle, a sort or too many files."""
    max_writers = int(df.sparkSession.conf.get(_OPEN_FILES_SETTING))
    if not max_writers:
        return False
    output_files_df = df.groupBy(F.spark_partition_id().alias("task"), column).count()
    max_fanout, file_count, partition_count, row_count = (
        output_files_df.selectExpr(
            "*", "count(*) over (partition by task) as files_of_task"
        )
        .agg(
            F.max("files_of_task"),
            F.count("*"),
            F.count_distinct(F.struct(column)),
            F.sum("count"),
        )
        .first()
    )
    return (
        file_count > 0
        and max_fanout <= max_writers
        and file_count <= 2 * partition_count + row_count / _ROWS_PER_EXTRA_FILE
    )


def to_schema_ddl(df: DataFrame) -> str:
    """Return the schema of a DataFrame as a DDL string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in df.dtypes)


def _partition_spec(folder: str) -> str:
    pairs = (segment.split("=") for segment in folder.split("/") if "=" in segment)
    values = (
        f"{key} = {'null' if value == _NULL_PARTITION else _quote_sql_string(value)}"
        for key, value in pairs
    )
    return f"PARTITION ({', '.join(values)})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
