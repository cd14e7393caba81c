"""Tests for array helpers, running totals, connected components and bucket tiling."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parlane.llm import arrays
from parlane.llm.buckets import assign_tiles
from parlane.llm.components import connected_components
from parlane.llm.corpus import written
from parlane.llm.ordering import with_running_total
from tests.llm.corpora import physical_plan, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \t\n\x0b\x1c\x00é "), min_size=2))
def test_word_splitting_and_hashing_match_python_reference(texts):
    words, offsets = arrays.split_words(pa.array(texts)[1:])
    word_list = words.to_pylist()
    assert [word_list[start:end] for start, end in pairwise(offsets)] == [
        split_words(text) for text in texts[1:]
    ]
    hashes = arrays.hash_strings(words).tolist()
    assert len(set(word_list)) == len(set(hashes)) == len(set(zip(word_list, hashes)))


def test_memoizer_returns_correct_results_after_eviction():
    memoizer = arrays.StringMemoizer(pc.utf8_length, pa.int32(), max_bytes=64)
    for start in range(20):
        strings = ["x" * length for length in range(start, start + 9)]
        assert memoizer(pa.array(strings)).to_pylist() == list(map(len, strings))


def test_groups_span_batch_boundaries():
    batches = [
        pa.record_batch({"key": np.array(keys, np.int64)})
        for keys in ([1, 1, 2], [], [2], [2, 3])
    ]
    assert [
        group["key"].to_pylist() for group in arrays.group_batches(batches, ["key"])
    ] == [[1, 1], [2, 2, 2], [3]]


def test_running_total_splits_hot_key_across_partitions_with_one_shuffle(spark):
    rows = [(None if i < 50 else 7 if i % 2 else i, i, i % 5) for i in range(4000)]
    input_df = written(
        spark.createDataFrame(rows, "key bigint, number bigint, weight bigint")
    )
    result_df = with_running_total(
        input_df, ["key", "number"], "weight", "before", weight_per_range=400
    )
    assert physical_plan(result_df).count("Exchange") == 1
    actual = result_df.withColumn("part", F.spark_partition_id()).collect()
    sorted_rows = sorted(rows, key=lambda row: (row[0] or 0, row[1]))
    offsets = accumulate((weight for *_, weight in sorted_rows), initial=0)
    assert [(row.number, row.before) for row in actual] == [
        (row[1], offset) for row, offset in zip(sorted_rows, offsets)
    ]
    assert max(Counter(row.part for row in actual).values()) < 500


def test_connected_components_of_long_path_and_large_star_with_limited_memory(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(path),
        *((2000, leaf) for leaf in range(1000, 1400)),
        (5000, 5000),
        (-2, -1),
        (-1, -2),
    ]
    random.Random(1).shuffle(edges)
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_in_memory=32
    ).collect()
    expected = (
        dict.fromkeys(range(1, 300), 0)
        | dict.fromkeys([*range(1001, 1400), 2000], 1000)
        | {-1: -2}
    )
    assert sorted(map(tuple, actual)) == sorted(expected.items())


def test_each_cross_group_pair_is_compared_in_exactly_one_small_tile(spark):
    group_ids = {node: 0 if node < 300 else node for node in range(340)}
    rows = [(1, node, group_ids[node], 1) for node in group_ids] + [
        (2, node, 0, 1) for node in range(300)
    ]
    members_df = spark.createDataFrame(
        rows, "bucket bigint, node bigint, clan bigint, weight bigint"
    )
    tiles = defaultdict(list)
    for row in assign_tiles(members_df, 20).collect():
        tiles[row.bucket, row.low_block, row.high_block].append((row.node, row.block))
    pair_counts = Counter(
        (left, right)
        for (_, low, high), tile in tiles.items()
        for (left, left_block), (right, right_block) in combinations(sorted(tile), 2)
        if group_ids[left] != group_ids[right]
        and (low == high or left_block != right_block)
    )
    assert pair_counts == Counter(
        (left, right)
        for left, right in combinations(group_ids, 2)
        if group_ids[left] != group_ids[right]
    )
    assert max(map(len, tiles.values())) < 70 and len(tiles) == 3 + 2 * 15


def test_hot_bucket_is_split_even_with_low_weight_members(spark):
    rows = [(0, node, max(node, 1590), 1) for node in range(1600)] + [
        (1, node, node, 1) for node in range(8)
    ]
    members_df = spark.createDataFrame(
        rows, "bucket bigint, node bigint, clan bigint, weight bigint"
    )
    tile_sizes = Counter(
        (row.bucket, row.low_block, row.high_block)
        for row in assign_tiles(members_df, 1 << 20).collect()
    )
    assert max(tile_sizes.values()) <= len(rows) / 8 and tile_sizes.total() < 1.2 * len(
        rows
    )
    assert tile_sizes[1, 0, 0] == 8


def test_single_group_buckets_do_not_enlarge_other_tiles(spark):
    multi_group_rows = [(0, node, max(node, 795), 1) for node in range(800)]
    single_group_rows = [(1 + node % 5, node, 0, 1) for node in range(20_000)]
    members_df = spark.createDataFrame(
        multi_group_rows + single_group_rows,
        "bucket bigint, node bigint, clan bigint, weight bigint",
    )
    tile_sizes = Counter(
        (row.bucket, row.low_block, row.high_block)
        for row in assign_tiles(members_df, 1 << 20).collect()
    )
    assert {bucket for bucket, *_ in tile_sizes} == {0} and max(
        tile_sizes.values()
    ) <= len(multi_group_rows) / 8
