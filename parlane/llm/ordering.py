"""Running totals over a global sort order, without moving all rows to a single partition."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from parlane.llm.corpus import hash_sample

MAX_RANGES = 100_000

_SAMPLES_PER_RANGE = 32


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    weight_column: str,
    output_column: str,
    weight_per_range: int = 1 << 26,
) -> DataFrame:
    """Range-partition and sort ``df``, adding ``output_column``: the sum of ``weight_column`` over all preceding rows.

    ``df`` should be materialized: ``order_by`` and ``weight_column`` are scanned three times to compute the range
    boundaries and totals, and all columns are then shuffled once. ``order_by`` must uniquely identify each row, which
    also lets rows that tie on its leading columns be split across ranges. Nulls sort first. Each output partition
    holds one range, in sort order.
    """
    spark = df.sparkSession
    row_count, total_weight = df.agg(F.count("*"), F.sum(weight_column)).first()
    min_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        1 + row_count // _SAMPLES_PER_RANGE,
    )
    num_ranges = min(
        MAX_RANGES,
        max(min_partitions, math.ceil((total_weight or 0) / weight_per_range)),
    )
    with_range_id = df.withColumn(
        "range_no", _range_partition_id(df.select(*order_by), num_ranges)
    )
    range_totals = dict(
        with_range_id.groupBy("range_no").agg(F.sum(weight_column)).collect()
    )
    offsets = [0]
    for range_no in range(num_ranges):
        offsets.append(offsets[-1] + range_totals.get(range_no, 0))
    range_offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[
        F.col("range_no")
    ]
    running_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_total = (
        range_offset + F.sum(weight_column).over(running_window) - F.col(weight_column)
    )
    return (
        with_range_id.repartitionById(num_ranges, "range_no")
        .withColumn(output_column, preceding_total)
        .drop("range_no")
    )


def _range_partition_id(keys: DataFrame, num_ranges: int) -> Column:
    """Find each row's range id by binary search for its key among the quantiles of a hash sample."""
    key = F.struct(*keys.columns)
    sample = hash_sample(keys, F.xxhash64(key), num_ranges * _SAMPLES_PER_RANGE)
    sorted_keys = json.loads(
        sample.agg(F.to_json(F.sort_array(F.collect_list(key)))).first()[0]
    )
    quantiles = sorted_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    bounds = F.from_json(F.lit(json.dumps(quantiles)), ArrayType(keys.schema))
    steps = F.lit([1 << bit for bit in reversed(range(num_ranges.bit_length()))])

    def advance(position: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, position + step - 1) <= key, position + step
        ).otherwise(position)

    return F.aggregate(steps, F.lit(0), advance)
