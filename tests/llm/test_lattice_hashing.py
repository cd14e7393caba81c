"""Tests for near-duplicate embedding detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from parlane.llm.lattice_hashing import (
    NEIGHBOURS,
    LatticeHash,
    find_near_duplicate_vectors,
    nearest_lattice_points,
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def collect_near_duplicates(spark, rows, method=LatticeHash()):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    )
    return find_near_duplicate_vectors(
        embeddings_df.withColumns({"node": F.lit("extra"), "unit": F.lit(0)}), method
    ).collect()


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (500, 8))
    nearest = nearest_lattice_points(points)
    assert NEIGHBOURS.shape == (240, 8) and (nearest.sum(axis=1) % 2 == 0).all()
    assert (nearest % 1 == nearest[:, :1] % 1).all()
    min_neighbour_sq_dist = (
        np.square(points[:, None] - nearest[:, None] - NEIGHBOURS)
        .sum(axis=2)
        .min(axis=1)
    )
    assert (np.square(points - nearest).sum(axis=1) <= min_neighbour_sq_dist).all()


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    base, orthogonal = l2_normalize(rng.normal(size=(2, 800, 64)))
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    cosine = np.where(np.arange(800) < 600, 0.9001, 0.8999)[:, None]
    vectors = np.vstack(
        [base, 5 * (cosine * base + np.sqrt(1 - cosine**2) * orthogonal)]
    )
    link_counts = np.array(
        [
            row.n_links
            for row in sorted(
                collect_near_duplicates(spark, list(enumerate(vectors.tolist())))
            )
        ]
    )
    assert (link_counts[:800] == link_counts[800:]).all() and link_counts.max() == 1
    assert link_counts[:600].mean() >= 0.95 and not link_counts[600:800].any()


def test_links_are_counted_once_across_hash_tables_cliques_and_tiles(spark):
    rng = np.random.default_rng(2)
    method = LatticeHash(block_vectors=24)
    centres = l2_normalize(rng.normal(size=(3, 64)))
    clusters = [
        centre + spread * rng.normal(size=(90, 64))
        for centre, spread in zip(centres, (0.005, 0.021, 0.04))
    ]
    vectors = np.vstack(
        [*clusters, np.repeat(clusters[2][:2], 20, axis=0), rng.normal(size=(50, 64))]
    )
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    cell_sets = [set(cells) for cells in method.cells(l2_normalize(vectors)).tolist()]
    adjacency = is_similar & np.array(
        [[not left.isdisjoint(right) for right in cell_sets] for left in cell_sets]
    )
    assert adjacency.sum() >= 0.99 * is_similar.sum()
    component_ids = (np.linalg.matrix_power(adjacency.astype(float), 32) > 0).argmax(
        axis=1
    )
    actual = sorted(
        collect_near_duplicates(spark, list(enumerate(vectors.tolist())), method)
    )
    assert [row.n_links for row in actual] == (adjacency.sum(axis=1) - 1).tolist()
    assert [row.component_id for row in actual] == component_ids.tolist()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors + invalid_vectors))
    rows += [(20, [1e300, 2e300]), (21, [1e-300, 2e-300]), (None, [1.0, 2.0])]
    rows += [(22, [1.0, 2.0, 0.0]), (23, [-1.0, -2.0]), (30, [5.0]), (30, [5.0])]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23)]
    duplicates = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (30, 1, 30, True),
        (30, 1, 30, True),
    ]
    assert Counter(map(tuple, collect_near_duplicates(spark, rows))) == Counter(
        singletons + duplicates
    )
