"""Read landed files from nested folders. Executors list file metadata first, then read only the selected files.

A file's path is relative to its landing folder, and its arrival time is its modification time in UTC. No file is
excluded by name, age or size. Each file is read whole because its header and footer are needed to interpret its
lines, so it must be under 2 GB.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlane.execution import checkpoint
from parlane.filesystem import FileSystem
from parlane.sources import folder_tasks
from parlane.sources.drops import (
    LANDED_FILE_COLUMNS,
    LANDED_FILE_SCHEMA,
    LandedFileStore,
    LandedFileTable,
)
from parlane.sources.tables import SCHEMAS

MANIFEST_SCHEMA = LANDED_FILE_SCHEMA
FOLDERS_PER_TASK = 500

_BYTES_PER_TASK = 128 << 20
# Separates the landing folder from the relative path in a file's location. Paths never contain an empty segment.
_BELOW = "//"


def list_folder(
    spark: SparkSession,
    folder: str,
    prefix: str = "",
    manifest: DataFrame | None = None,
) -> DataFrame:
    """List the files under ``folder``, or only its subfolder ``prefix``. The ID is the arrival time in microseconds.

    For stores that keep multiple versions of a path, ``manifest`` supplies the ID, path and arrival time
    of the file at each ``location`` within the folder.
    """
    fs = FileSystem(spark, folder)
    if not fs.exists(""):
        raise FileNotFoundError(fs.folder)
    key = F.lit(f"{prefix.strip('/')}/".lstrip("/"))
    files_df = _list_by_prefix(
        spark.range(1, numPartitions=1).select(
            F.lit(fs.folder).alias("root"), key.alias("key")
        )
    )
    if manifest is not None:
        metadata_columns = ("file_id", "file_path", "arrived_ts")
        overrides_df = manifest.select(
            F.col("location").alias("path"), F.struct(*metadata_columns).alias("listed")
        )
        merged_columns = {
            name: F.coalesce(f"listed.{name}", name) for name in metadata_columns
        }
        files_df = files_df.join(overrides_df, "path", "left").withColumns(
            merged_columns
        )
    return files_df.select(LANDED_FILE_COLUMNS)


def read_drops(drops: DataFrame) -> DataFrame:
    """Read the ``content`` of listed files.

    Files that are missing or have changed size are skipped; the next listing picks up the changed ones.
    """
    total_bytes = drops.agg(F.sum("size_bytes")).first()[0] or 0
    num_tasks = max(
        drops.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    path = F.substring_index("location", _BELOW, -1)
    root = F.left("location", F.length("location") - F.length(path) - len(_BELOW))
    paths_df = drops.repartition(num_tasks, "location").select(
        *LANDED_FILE_COLUMNS, root.alias("root"), path.alias("path")
    )
    files_df = paths_df.mapInArrow(
        folder_tasks.read,
        f"{LANDED_FILE_SCHEMA}, root string, path string, content binary",
    )
    return files_df.filter("content is not null").selectExpr(
        "file_id", "file_path", "arrived_ts", "string(content)"
    )


def read_folder(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Read every file returned by ``list_folder``."""
    return read_drops(list_folder(spark, folder, prefix))


def read_extract_folder(
    spark: SparkSession, folder: str, prefix: str = ""
) -> DataFrame:
    """Return the files from ``read_folder`` in the ``headed_extracts`` schema."""
    files_df = read_folder(spark, folder, prefix)
    return files_df.selectExpr(
        "xxhash64(file_path, file_id) as extract_id", "file_path", "content"
    )


class BucketFolders:
    """A store that maps buckets to folders. A key matches files in its own bucket by path prefix.

    Keys that escape the folder (path traversal) and unmapped buckets match nothing.
    """

    def __init__(self, spark: SparkSession, folders: Mapping[str, str]):
        self._roots = {
            bucket: FileSystem(spark, folder).folder
            for bucket, folder in folders.items()
        }

    def find(self, keys_df: DataFrame) -> DataFrame:
        root_by_bucket = F.create_map(
            *(F.lit(text) for pair in self._roots.items() for text in pair)
        )
        mapped_df = keys_df.withColumn("root", root_by_bucket[F.col("bucket")]).filter(
            "root is not null"
        )
        valid_df = (
            mapped_df.filter(~F.col("key").rlike(r"(\A|/)\.{0,2}/|\x00|[^/]{256}/"))
            .select("root", "key")
            .distinct()
        )
        files_df = _list_by_prefix(valid_df.sortWithinPartitions("root", "key"))
        file_id = F.xxhash64("location", "arrived_ts", "size_bytes")
        return (
            files_df.withColumn("file_id", file_id)
            .join(mapped_df, ["root", "key"])
            .select("bucket", "key", *LANDED_FILE_COLUMNS)
        )

    def read(self, drops: DataFrame) -> DataFrame:
        return read_drops(drops)


def open_buckets(spark: SparkSession, locations: Mapping[str, str]) -> LandedFileStore:
    """Open a store for the named buckets. Locations must be all folders or all ``.parquet`` tables of landed files."""
    is_table_flags = {
        location.rstrip("/").endswith(".parquet") for location in locations.values()
    }
    if len(is_table_flags) != 1:
        raise ValueError(
            "Name at least one bucket, and either only folders or only Parquet tables."
        )
    if is_table_flags == {False}:
        return BucketFolders(spark, locations)
    reader = spark.read.schema(SCHEMAS["landing_files"])
    tables = (
        reader.parquet(location).withColumn("bucket", F.lit(name))
        for name, location in locations.items()
    )
    return LandedFileTable(reduce(DataFrame.union, tables), by_prefix=True)


def _list_by_prefix(prefixes_df: DataFrame) -> DataFrame:
    """List files under each ``root`` whose ``path`` starts with ``key``, distributing large trees across executors."""
    search = partial(folder_tasks.search, folders_per_task=FOLDERS_PER_TASK)
    prefixes_df = prefixes_df.withColumn("path", F.col("key"))
    file_dfs = []
    while True:
        entries_df = checkpoint(
            prefixes_df.mapInArrow(search, folder_tasks.ENTRY_SCHEMA)
        )
        file_dfs.append(entries_df.filter("size_bytes is not null"))
        prefixes_df = entries_df.filter("size_bytes is null")
        if prefixes_df.isEmpty():
            break
        prefixes_df = prefixes_df.repartition(
            prefixes_df.sparkSession.sparkContext.defaultParallelism, "path"
        )
    return reduce(DataFrame.union, file_dfs).withColumns(
        {
            "location": F.concat_ws(_BELOW, "root", "path"),
            "file_id": F.col("changed_us"),
            "file_path": F.col("path"),
            "arrived_ts": F.timestamp_add(
                "microsecond", "changed_us", F.expr("timestamp_ntz '1970-01-01'")
            ),
        }
    )
