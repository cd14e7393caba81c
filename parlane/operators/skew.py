"""Scans, joins and rankings that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlane.execution import checkpoint

ROWS_PER_SALT = 1_000_000
MAX_SALTED_SECURITIES = 10_000


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides grow with the data.

    Spark estimates sizes from compressed bytes, and the feeds compress so well that it would broadcast millions
    of rows. A sort-merge join spills to disk instead of running out of memory.
    """
    return df.hint("merge")


def semi_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of ``left`` whose ``join_key`` appears in ``right``."""
    # Duplicate keys in ``right`` are combined map-side. The null-safe comparison then forces a new
    # shuffle on both sides, which Spark needs in order to split a skewed key in ``left``.
    right_keys = right.select(F.col(join_key).alias("other_key")).distinct()
    return left.join(
        right_keys, F.col(join_key).eqNullSafe(F.col("other_key")), "left_semi"
    )


def find_hot_securities(
    prices: DataFrame, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return CUSIPs with too many price rows for one task, and the number of salt buckets (``salts``) for each.

    The result is capped so that it is safe to broadcast. CUSIPs beyond the cap are joined without salting,
    which gives the same result.
    """
    return (
        prices.groupBy("cusip_id")
        .agg(F.ceil(F.count("*") / rows_per_salt).cast("int").alias("salts"))
        .filter("salts > 1")
        .orderBy(F.desc("salts"), "cusip_id")
        .limit(MAX_SALTED_SECURITIES)
    )


def salted_join_by_security(
    holdings: DataFrame,
    facts: DataFrame,
    on: Sequence[str],
    hot_securities: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join portfolio holdings to security facts, salting skewed CUSIPs. ``how`` must be inner or left.

    For each CUSIP in ``hot_securities``, holdings are hashed into salt buckets and facts are replicated to each.
    """

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(hot_securities), "cusip_id", "left")

    num_salts = F.coalesce("salts", F.lit(1))
    salted = (
        with_salt_count(holdings)
        .withColumn("salt", F.pmod(F.hash("portfolio_id"), num_salts))
        .drop("salts")
    )
    replicated = (
        with_salt_count(facts)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop("salts")
    )
    return salted.join(hint_shuffle_join(replicated), [*on, "salt"], how).drop("salt")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a ``row_number`` per key without shuffling all of a key's rows to one task.

    Rows are range-partitioned by ``keys`` and ``order_by`` and numbered within each partition. A key that spans
    partitions is then offset by its row count in preceding ones; there is at most one such offset per partition.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "range_no"]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(range_keys)
        .count()
        .select(*range_keys, F.sum("count").over(offset_window).alias("shift"))
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(range_keys).orderBy(*order_by)
    )
    return partitioned.join(
        F.broadcast(offsets.filter("shift > 0")), range_keys, "left"
    ).select(
        *df.columns,
        (local_row_number + F.coalesce("shift", F.lit(0))).alias(output_col),
    )
