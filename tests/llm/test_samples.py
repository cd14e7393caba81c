"""Tests for selecting a bounded number of rows without collecting the full dataset."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parlane.llm.corpus import hash_sample
from parlane.llm.subword_lattice import select_frequent_words
from tests.llm.corpora import physical_plan


@pytest.mark.parametrize(
    ("count", "size"), [(0, 5), (3, 5), (50_000, 1), (50_000, 400)]
)
def test_hash_sample_matches_full_sort(spark, count, size):
    df = spark.range(count, numPartitions=4)
    hash_col = F.xxhash64("id")
    assert (
        hash_sample(df, hash_col, size).collect()
        == df.orderBy(hash_col).limit(size).collect()
    )


def test_hash_sample_filters_before_sorting(spark):
    plan = physical_plan(hash_sample(spark.range(50_000), F.xxhash64("id"), 400))
    assert plan.index("TakeOrderedAndProject") < plan.index("Filter")


@pytest.mark.parametrize(
    ("limit", "expected"), [(0, ""), (1, "a"), (2, "a"), (3, "abc"), (9, "abcd")]
)
def test_frequent_words_respect_limit_without_splitting_ties(spark, limit, expected):
    counts_df = spark.createDataFrame(
        [("a", 10**12), ("b", 7), ("c", 7), ("d", 1), ("x" * 99, 50)],
        "word string, n long",
    )
    assert (
        "".join(
            sorted(
                row.word for row in select_frequent_words(counts_df, limit).collect()
            )
        )
        == expected
    )
