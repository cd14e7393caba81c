"""Near-duplicate detection for embeddings using locality-sensitive hashing (LSH) on the E8 lattice.

Each hash table applies a random projection to a unit vector and quantizes the result, eight coordinates at a time, to
the nearest point of E8, the best known lattice quantizer in eight dimensions. Each vector is assigned to its own cell
and its closest neighbouring cells (multi-probe LSH). Vectors that share a cell are compared by cosine similarity.

Pairs are counted within tiles and never materialized as rows. Dense clusters skip pairwise comparison: vectors within
half the threshold angle of the same hub form a clique, whose members all match by the triangle inequality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlane.execution import checkpoint
from parlane.llm import arrays
from parlane.llm.arrays import Batches
from parlane.llm.buckets import map_tiles, find_shared_buckets, assign_tiles
from parlane.llm.components import (
    connected_components,
    label_local_components,
    with_component_id,
    with_root,
)
from parlane.llm.corpus import written

# The 240 shortest vectors of E8: the offsets from a lattice point to its adjacent cells.
NEIGHBOURS = np.array(
    [
        offset
        for offset in product((-1, 0, 1), repeat=8)
        if np.count_nonzero(offset) == 2
    ]
    + [offset for offset in product((-0.5, 0.5), repeat=8) if sum(offset) % 2 == 0]
)

# Vectors and projections are rounded to fixed point at this scale. This makes their products exact, so cell
# assignment is deterministic across machines and batch sizes.
_QUANTIZATION_SCALE = 2.0**20
_VECTOR_BATCH_SIZE = 256


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Quantize the last axis to E8: all integers or all half-integers with an even sum (Conway and Sloane, 1982)."""
    integers = _nearest_even_sum(points)
    half_integers = _nearest_even_sum(points - 0.5) + 0.5
    integer_is_nearer = np.square(points - integers).sum(axis=-1) <= np.square(
        points - half_integers
    ).sum(axis=-1)
    return np.where(integer_is_nearer[..., None], integers, half_integers)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
    return rounded + is_max_error * (
        rounded.sum(axis=-1, keepdims=True) % 2
    ) * np.where(error < 0, -1, 1)


@dataclass(frozen=True)
class LatticeHash:
    """E8 lattice LSH for matching vectors with a cosine similarity of at least ``cosine``.

    A cell consists of one point in each of ``lattices`` copies of E8, and projections have standard deviation
    ``scale``. The defaults give 97 percent recall at a similarity of exactly 0.9 and more for closer pairs, while 4 in
    100,000 unrelated pairs collide. For billions of vectors, increase ``lattices`` and ``tables`` together.
    ``block_vectors`` bounds per-task memory and does not affect the result.
    """

    cosine: float = 0.9
    tables: int = 16
    probes: int = 3
    lattices: int = 4
    scale: float = 0.35
    block_vectors: int = 1024
    seed: int = 0
    _drawn: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the keys of each unit vector's own and probed cells across all hash tables."""
        chunks = np.split(
            unit_vectors,
            range(_VECTOR_BATCH_SIZE, len(unit_vectors), _VECTOR_BATCH_SIZE),
        )
        return np.concatenate([self._cells(chunk) for chunk in chunks])

    def _cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        projection, shift, coefficients, key_deltas = self._draw(unit_vectors.shape[1])
        points = (
            np.rint(unit_vectors * _QUANTIZATION_SCALE)
            @ projection
            / _QUANTIZATION_SCALE**2
            + shift
        ).reshape(-1, self.tables, self.lattices, 8)
        centres = nearest_lattice_points(points)
        # Keys are linear in the coordinates, so computing a neighbour's key takes a single addition.
        base_keys = ((2 * centres + 1).astype(np.int64) * coefficients).sum(axis=(2, 3))
        residuals = np.rint((points - centres) * _QUANTIZATION_SCALE).reshape(-1, 8)
        probe_scores = (residuals @ NEIGHBOURS.T).reshape(
            len(unit_vectors), self.tables, -1
        )
        keys = [base_keys]
        for _ in range(self.probes):
            closest = probe_scores.argmax(axis=2)
            np.put_along_axis(probe_scores, closest[..., None], -np.inf, axis=2)
            keys.append(base_keys + key_deltas[np.arange(self.tables), closest])
        return np.concatenate(keys, axis=1)

    def _draw(self, dimensions: int) -> tuple[np.ndarray, ...]:
        if dimensions not in self._drawn:
            rng = np.random.default_rng([self.seed, dimensions])
            table_dim = 8 * self.lattices
            rotation_dim = max(dimensions, table_dim)
            # Tables use orthogonal subspaces of one rotation, so a pair that is far apart in one is closer in another.
            tables_per_rotation = min(self.tables, rotation_dim // table_dim)
            gaussians = [
                rng.normal(size=(rotation_dim, tables_per_rotation * table_dim))
                for _ in range(0, self.tables, tables_per_rotation)
            ]
            axes = np.hstack([np.linalg.qr(matrix)[0] for matrix in gaussians])[
                :dimensions, : self.tables * table_dim
            ]
            projection = np.rint(
                axes * self.scale * np.sqrt(rotation_dim) * _QUANTIZATION_SCALE
            )
            coefficients = rng.integers(
                -(1 << 63), 1 << 63, (self.tables, self.lattices, 8)
            )
            key_deltas = (coefficients @ (2 * NEIGHBOURS.T).astype(np.int64)).reshape(
                self.tables, -1
            )
            self._drawn[dimensions] = (
                projection,
                rng.uniform(0, 2, self.tables * table_dim),
                coefficients,
                key_deltas,
            )
        return self._drawn[dimensions]


def find_near_duplicate_vectors(
    embeddings: DataFrame, method: LatticeHash = LatticeHash()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    ``n_links`` counts the other rows that match directly. Similarity is computed in double precision, and pairs below
    the threshold never match. ``component_id`` is the minimum id in the connected component, and ``kept`` flags the
    rows with that id.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, match nothing. Vectors of
    different lengths never match. Duplicate rows match each other. A null id is kept only if its component has no
    non-null id.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    normalised = vectors.mapInArrow(_normalise, "vec_id bigint, unit binary")
    normalised = written(
        normalised.withColumn("row_no", F.monotonically_increasing_id())
    )
    dedup_key = F.when(F.length("unit") > 0, F.sha2("unit", 256)).otherwise(
        F.col("row_no").cast("string")
    )
    normalised = normalised.withColumn("digest", dedup_key)
    representatives = checkpoint(
        normalised.groupBy("digest").agg(
            F.min("row_no").alias("node"), F.count("*").alias("copies")
        )
    )
    valid_vectors = normalised.filter(F.length("unit") > 0).select(
        F.col("row_no").alias("node"), "unit"
    )
    nodes = written(
        valid_vectors.join(representatives.drop("digest"), "node").mapInArrow(
            partial(_with_cells, method=method),
            "node bigint, unit binary, copies bigint, buckets array<bigint>",
        )
    )

    members = find_shared_buckets(nodes)
    cliques = _assign_cliques(members, nodes, method)
    clique_members = checkpoint(
        members.join(cliques, "node").select(
            "bucket", "node", "clan", F.lit(1).alias("weight")
        )
    )
    tiled = assign_tiles(clique_members, method.block_vectors).join(
        nodes.drop("buckets"), "node"
    )
    tile_matches = written(
        map_tiles(
            tiled,
            partial(_compare_tile_vectors, method=method),
            "node bigint, root bigint, links bigint",
        )
    )

    hub_edges = cliques.filter("clan < 0").select(
        "node", F.bitwise_not("clan").alias("root")
    )
    components = connected_components(
        tile_matches.select("node", "root").union(hub_edges).distinct()
    )
    node_cliques = representatives.join(cliques, "node", "left").withColumn(
        "clan", F.coalesce("clan", "node")
    )
    clique_links = checkpoint(
        node_cliques.groupBy("clan").agg((F.sum("copies") - 1).alias("clan_links"))
    )
    tile_links = tile_matches.groupBy("node").agg(F.sum("links").alias("tile_links"))
    node_stats = with_root(
        node_cliques.join(clique_links, "clan").join(tile_links, "node", "left"),
        components,
        "node",
        "root",
    )
    n_links = (F.col("clan_links") + F.coalesce("tile_links", F.lit(0))).alias(
        "n_links"
    )
    clustered = checkpoint(
        normalised.join(node_stats, "digest").select("vec_id", n_links, "root")
    )
    return with_component_id(clustered, "vec_id").select(
        "vec_id", "n_links", "component_id", "kept"
    )


def _normalise(batches: Batches) -> Iterator[pa.RecordBatch]:
    """L2-normalise embeddings and serialize them to bytes. Zero or invalid vectors become empty bytes."""
    for batch in batches:
        values, offsets = arrays.from_lists(batch["embedding"])
        max_abs = arrays.reduce_lists(np.maximum, np.abs(values), offsets)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        values = values[is_valid[arrays.parent_indices(offsets)]]
        offsets = arrays.lengths_to_offsets(np.diff(offsets) * is_valid)
        row_idx = arrays.parent_indices(offsets)
        values = values / max_abs[row_idx]
        unit_vectors = (
            values / np.sqrt(arrays.list_sums(values * values, offsets))[row_idx]
        )
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "unit": arrays.to_binary(unit_vectors, offsets)}
        )


def _with_cells(batches: Batches, method: LatticeHash) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.diff(arrays.from_binary(batch["unit"])[1])
        for length in np.unique(lengths):
            length_group = batch.filter(lengths == length)
            cells = method.cells(_to_matrix(length_group["unit"]))
            offsets = np.arange(len(length_group) + 1) * cells.shape[1]
            yield length_group.append_column(
                "buckets", arrays.to_lists(cells.ravel(), offsets)
            )


def _to_matrix(unit_vectors: pa.Array) -> np.ndarray:
    return arrays.from_binary(unit_vectors, np.float64)[0].reshape(
        len(unit_vectors), -1
    )


def _assign_cliques(
    members: DataFrame, nodes: DataFrame, method: LatticeHash
) -> DataFrame:
    """Map each ``node`` to a ``clan``: the bitwise NOT of its most frequent hub if similar enough, else its own id."""
    min_cosine = np.sqrt((1 + method.cosine) / 2) + 1e-12

    def assign_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (node_vectors, offsets), (hub_vectors, _) = (
                arrays.from_binary(batch[name], np.float64)
                for name in ("unit", "hub_unit")
            )
            is_near_hub = (
                arrays.list_sums(node_vectors * hub_vectors, offsets) >= min_cosine
            )
            clique_ids = np.where(
                is_near_hub, ~batch["hub"].to_numpy(), batch["node"].to_numpy()
            )
            yield pa.record_batch({"node": batch["node"], "clan": clique_ids})

    hub_counts = members.groupBy("node", "hub").count()
    top_hubs = hub_counts.groupBy("node").agg(
        F.min_by("hub", F.struct(-F.col("count"), "hub")).alias("hub")
    )
    unit_vectors = nodes.select("node", "unit")
    pairs = top_hubs.join(unit_vectors, "node").join(
        unit_vectors.toDF("hub", "hub_unit"), "hub"
    )
    return checkpoint(pairs.mapInArrow(assign_batches, "node bigint, clan bigint"))


def _compare_tile_vectors(
    tile: pa.RecordBatch, method: LatticeHash
) -> pa.RecordBatch | None:
    """Return the link count and local component root of each matched node in a tile."""
    unit_vectors = _to_matrix(tile["unit"])
    clique_ids = tile["clan"].to_numpy()
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= method.cosine) & (
        clique_ids[:, None] != clique_ids
    )
    if tile["low_block"][0] != tile["high_block"][0]:
        block = tile["block"].to_numpy()
        adjacency &= block[:, None] != block
    adjacency |= adjacency.T
    matched_idx = np.flatnonzero(adjacency.any(axis=1))
    if not len(matched_idx):
        return None
    # A pair may share several cells; count it only in the one with the smallest key.
    counted_elsewhere = _share_cell_below(
        method.cells(unit_vectors[matched_idx]), tile["bucket"][0].as_py()
    )
    adjacency = adjacency[np.ix_(matched_idx, matched_idx)] & ~counted_elsewhere
    node = tile["node"].to_numpy()[matched_idx]
    copies = tile["copies"].to_numpy()[matched_idx]
    root = node[label_local_components(len(node), *np.nonzero(adjacency))]
    link_counts = adjacency @ copies
    return pa.record_batch({"node": node, "root": root, "links": link_counts}).filter(
        link_counts > 0
    )


def _share_cell_below(cells: np.ndarray, key: int) -> np.ndarray:
    row_idx, col_idx = np.nonzero(cells < key)
    _, cell_idx, cell_counts = np.unique(
        cells[row_idx, col_idx], return_inverse=True, return_counts=True
    )
    is_shared = cell_counts > 1
    incidence = np.zeros((len(cells), is_shared.sum()), np.float32)
    incidence[
        row_idx[is_shared[cell_idx]],
        (np.cumsum(is_shared) - 1)[cell_idx[is_shared[cell_idx]]],
    ] = 1
    return incidence @ incidence.T > 0
