"""Tests for MinHash near-duplicate detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from parlane.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    split_lowercase_words,
    generate_text,
)


def shingles(text):
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_duplicates(rows, threshold_percent):
    shingle_sets = [shingles(text) for _, text in rows]
    components = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        ):
            components = [
                components[i] if label == components[j] else label
                for label in components
            ]
    result = Counter()
    for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, components):
        member_ids = [
            row[0]
            for row, row_label in zip(rows, components)
            if row_label == label and row[0] is not None
        ]
        result[
            doc_id,
            len(doc_shingles),
            min(member_ids, default=None),
            doc_id == min(member_ids, default=None),
        ] += 1
    return result


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_duplicate_groups():
    """Build variants of an omitted original, a chain of incremental edits, exact duplicates and texts sharing a passage."""
    rows = [
        (doc_id, apply_random_edits(generate_text(0, 200), doc_id, 1 + doc_id % 5))
        for doc_id in range(150)
    ]
    text = generate_text(1, 200)
    for doc_id in range(200, 230):
        rows.append((doc_id, text := apply_random_edits(text, doc_id, 2)))
    rows += [
        (doc_id, generate_text(2).upper() if doc_id % 2 else generate_text(2))
        for doc_id in range(300, 400)
    ]
    return rows + [
        (doc_id, f"{generate_text(3, 100)} {generate_text(doc_id, doc_id % 40)}")
        for doc_id in range(400, 480)
    ]


@pytest.mark.parametrize(
    "method", [MinHash(percent=85), MinHash(percent=80, block_shingles=3000)]
)
def test_components_match_brute_force(spark, method):
    rows = [*make_duplicate_groups(), *EDGE_CASE_ROWS, (None, generate_text(2))]
    actual = (
        find_near_duplicates(create_documents_df(spark, rows), method)
        .drop("text_hash")
        .collect()
    )
    assert Counter(map(tuple, actual)) == brute_force_duplicates(rows, method.percent)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    actual = find_near_duplicates(
        create_documents_df(spark, rows), MinHash(percent=85)
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == {1: 1, 2: 1, 3: 3, 4: 4}


def test_densified_signatures_estimate_jaccard_similarity_of_short_texts():
    method, texts = MinHash(), []
    for pair in range(300):
        words = [f"w{pair}_{i}" for i in range(16)]
        texts += [" ".join(words[:13]), " ".join(words[3:])]
    signatures = method.signatures(*method.shingle_sets(pa.array(texts)))
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        6 / 12, abs=0.02
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, generate_text(0)),
        (3, apply_random_edits(generate_text(0), 0, 1)),
        (7, generate_text(1)),
        (7, generate_text(1), "books"),
        (8, None),
        (None, ""),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.source) for row in deduplicated_df.collect()
    ) == Counter([(3, "web"), (7, "books"), (8, "web"), (None, "web")])
