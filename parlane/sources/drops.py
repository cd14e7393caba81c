"""Look up landed files (drops) by path, then read the content of only the selected files."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlane.execution import ensure_min_parallelism

# Landed file metadata, without content. ``location`` is the storage location and ``file_path`` is the logical path.
LANDED_FILE_SCHEMA = "location string, file_id bigint, file_path string, arrived_ts timestamp_ntz, size_bytes bigint"
LANDED_FILE_COLUMNS = [column.split()[0] for column in LANDED_FILE_SCHEMA.split(", ")]

# Broadcast threshold: the join keys for this many files take tens of megabytes.
BROADCAST_FILES = 500_000


class LandedFileStore(Protocol):
    """Storage for the landed files referenced by arrival notifications."""

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Return each distinct ``bucket`` and ``key`` with the ``LANDED_FILE_COLUMNS`` of every matching file."""

    def read(self, drops: DataFrame) -> DataFrame:
        """Return ``file_id``, ``file_path``, ``arrived_ts`` and ``content`` for deduplicated results of ``find``."""


@dataclass(frozen=True)
class LandedFileTable:
    """A table-backed store with one row per landed file. Without a ``bucket`` column it matches every bucket.

    Each ID identifies one file, which may exist in several buckets. A key matches files by exact path, or by path
    prefix if ``by_prefix`` is set.
    """

    files: DataFrame
    by_prefix: bool = False

    def find(self, keys_df: DataFrame) -> DataFrame:
        path = F.col("file_path")
        join_keys = F.array(path)
        if self.by_prefix:
            # There are few distinct key lengths, so generate a prefix per length and match with an equi-join.
            key_lengths = F.lit(
                keys_df.agg(F.collect_set(F.length("key"))).first()[0]
            ).cast("array<int>")
            join_keys = F.array_distinct(
                F.transform(key_lengths, lambda length: F.left(path, length))
            )
        metadata_df = self.files.drop("content").withColumns(
            {
                "location": F.col("file_id").cast("string"),
                "size_bytes": F.lit(None).cast("bigint"),
            }
        )
        matched_df = metadata_df.withColumn("key", F.explode(join_keys)).join(
            keys_df, self._within_bucket("key")
        )
        return matched_df.select("bucket", "key", *LANDED_FILE_COLUMNS)

    def read(self, drops: DataFrame) -> DataFrame:
        """Read the given files, pushing their arrival time range down to the scan to skip older and newer data."""
        count, min_ts, max_ts = drops.selectExpr(
            "count(*)", "string(min(arrived_ts))", "string(max(arrived_ts))"
        ).first()
        in_range = F.col("arrived_ts").between(
            *(F.lit(bound).cast("timestamp_ntz") for bound in (min_ts, max_ts))
        )
        join_keys = self._within_bucket("file_id")
        keys_df = (
            F.broadcast(drops.select(join_keys))
            if count <= BROADCAST_FILES
            else drops.select(join_keys)
        )
        files_df = ensure_min_parallelism(self.files.filter(in_range), "file_id").join(
            keys_df, join_keys, "left_semi"
        )
        return files_df.select("file_id", "file_path", "arrived_ts", "content")

    def _within_bucket(self, column: str) -> list[str]:
        return ["bucket", column] if "bucket" in self.files.columns else [column]
