"""Group similar items into hash buckets and partition the buckets into bounded tiles for pairwise comparison."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlane.execution import checkpoint
from parlane.llm.arrays import Batches, group_batches

_TILE_KEYS = ("bucket", "low_block", "high_block")
_TILES_PER_BATCH = 256
# A tile's cost is quadratic in its member count, while smaller blocks replicate each member more often.
_FEWEST_PER_BLOCK, _MOST_PER_BLOCK = 32, 4096


def find_shared_buckets(items: DataFrame) -> DataFrame:
    """Explode each node's ``buckets`` and return ``bucket``, ``node``, ``hub`` and ``size`` for multi-node buckets.

    ``hub`` is the bucket's smallest node. It is aggregated first and joined back, so Spark can split a skewed bucket.
    """
    members = items.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("hub"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return checkpoint(members.join(checkpoint(bucket_stats), "bucket"))


def assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign members to tiles so that every cross-cluster pair within a bucket shares a tile.

    ``members`` has ``bucket``, ``node``, ``clan`` (the cluster id) and ``weight``. Each bucket is split into blocks of
    about ``block_weight``, and a tile covers one or two blocks: ``low_block`` and ``high_block``. The heaviest cluster
    of a large bucket gets dedicated blocks that are never paired with each other, which avoids comparing nodes that
    are already connected. Single-cluster buckets get no tiles.

    Regardless of weight, buckets are also split so that a tile holds at most about one task's even share of all tiled
    members. ``members`` is read twice, so it should already be materialised.
    """
    cluster_stats = members.groupBy("bucket", "clan").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("size")
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        *(
            F.max_by(name, "weight").alias(f"main_{name}")
            for name in ("clan", "weight", "size")
        ),
        *(F.sum(name).alias(f"bucket_{name}") for name in ("weight", "size")),
    )
    multi_cluster_buckets = checkpoint(bucket_stats.filter("main_size < bucket_size"))
    n_tiled = multi_cluster_buckets.agg(F.sum("bucket_size")).first()[0] or 0
    half_partition_size = n_tiled // (
        2 * int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    block_size = min(max(half_partition_size, _FEWEST_PER_BLOCK), _MOST_PER_BLOCK)

    def count_blocks(weight: Column, size: Column) -> Column:
        return F.ceil(F.greatest(weight / block_weight, size / block_size))

    weight, size, main_weight, main_size = map(
        F.col, ("bucket_weight", "bucket_size", "main_weight", "main_size")
    )
    is_large = count_blocks(weight, size) > 1
    n_main_blocks = F.when(is_large, count_blocks(main_weight, main_size)).otherwise(0)
    n_other_blocks = F.when(
        is_large, count_blocks(weight - main_weight, size - main_size)
    ).otherwise(1)
    in_main = (n_main_blocks > 0) & (F.col("clan") == F.col("main_clan"))
    node_hash = F.xxhash64("node")
    replicated = members.join(multi_cluster_buckets, "bucket").select(
        "bucket",
        "node",
        "clan",
        F.when(in_main, n_other_blocks + F.pmod(node_hash, n_main_blocks))
        .otherwise(F.pmod(node_hash, n_other_blocks))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(in_main, n_other_blocks).otherwise(
                    n_other_blocks + n_main_blocks
                )
                - 1,
            )
        ).alias("partner"),
    )
    block_columns = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return replicated.withColumns(block_columns).drop("partner")


def map_tiles(
    tiled: DataFrame,
    process_tile: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
) -> DataFrame:
    """Apply ``process_tile`` to each tile. Most tiles are tiny, so many are sent to Python at once."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for tile in group_batches(batches, _TILE_KEYS)
            if (result := process_tile(tile)) is not None
        )
        return map(pa.concat_batches, batched(results, _TILES_PER_BATCH))

    return (
        tiled.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(process_partition, schema)
    )
