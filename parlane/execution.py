"""Execution helpers for materialization, partitioning, broadcast hints and concurrent actions."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlane.session import get_shared_folder

SMALL_TABLE_ROWS = 100_000
ROWS_PER_TASK = 500_000

_MAX_CONCURRENT_ACTIONS = 8


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_control_table(
    df: DataFrame, max_rows: int = SMALL_TABLE_ROWS
) -> DataFrame:
    """Materialize a control table, such as a job's runs or their verdicts, to avoid recomputing it.

    A table with at most ``max_rows`` rows becomes a local relation, which later plans can use without
    triggering a Spark job. Larger tables are checkpointed.
    """
    # Arrow rejects a null struct with non-nullable fields. Casting it to its own type makes the fields nullable.
    df = df.withColumns(
        {
            name: F.col(name).cast(dtype)
            for name, dtype in df.dtypes
            if dtype.startswith("struct")
        }
    )
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return checkpoint(df)
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Expects a narrow, materialized DataFrame."""
    return F.broadcast(df) if df.offset(max_rows).isEmpty() else df


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(cast(array() AS array<struct<{schema}>>)) LIMIT 0")


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a whole-file scan by ``key`` only if it has fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key)
    )


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses all cores and limits each partition to about ``ROWS_PER_TASK`` rows.

    Spark sizes shuffle partitions by compressed bytes, but feed data is many times larger in task memory.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them and return their results."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
