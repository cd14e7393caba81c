"""Near-duplicate detection for documents using one-permutation MinHash.

A single pass hashes each shingle once, keeps the minimum hash per bin, and fills empty bins by optimal
densification (Shrivastava, 2017). Bands of bins form the LSH buckets. Documents with identical shingle sets collapse
into one node, and each node is compared with the hub of each of its buckets, so the number of candidate edges is
linear in the number of nodes.

Two members of a bucket can be similar to each other without being similar to its hub. Buckets that still span several
components after the star (node-to-hub) comparisons are therefore resolved exactly, in tiles of bounded size, so the
result doesn't depend on the choice of hubs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlane.execution import broadcast_if_small, checkpoint
from parlane.llm import arrays
from parlane.llm.arrays import Batches
from parlane.llm.buckets import map_tiles, find_shared_buckets, assign_tiles
from parlane.llm.components import connected_components, with_component_id, with_root
from parlane.llm.corpus import (
    MAX_BROADCAST_KEYS,
    select_texts,
    sanitized_text,
    with_row_struct,
    written,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for matching documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    With 32 bands of 6 bins, the probability that a pair shares no bucket is 3e-7 at 85 percent and 6e-5 at 80.
    ``block_shingles`` bounds per-task memory and does not affect the result.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    bins_per_band: int = 6
    block_shingles: int = 1 << 19

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets."""
        words, offsets = arrays.split_words(pc.ascii_lower(texts))
        n_words = np.diff(offsets)
        pad_width = self.shingle_words - 1
        # Zero-pad each text so that a short one still forms a full shingle.
        starts = offsets[:-1] + pad_width * np.arange(len(n_words))
        padded = np.zeros(offsets[-1] + pad_width * len(n_words), np.uint64)
        padded[arrays.concat_ranges(starts, n_words)] = arrays.hash_strings(words)
        shingles = padded[: len(padded) - pad_width]
        for shift in range(1, pad_width + 1):
            shingles = arrays.combine_hashes(shingles, padded[shift:][: len(shingles)])
        counts = np.maximum(n_words - pad_width, n_words > 0)
        return arrays.sorted_unique_per_list(
            shingles[arrays.concat_ranges(starts, counts)],
            arrays.lengths_to_offsets(counts),
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's bin minima. Two sets agree in a bin with probability equal to their Jaccard similarity."""
        num_bins = self.bands * self.bins_per_band
        minima = np.full((len(offsets) - 1, num_bins), _EMPTY_BIN)
        np.minimum.at(
            minima.ravel(),
            arrays.parent_indices(offsets) * num_bins
            + (shingles % num_bins).astype(np.int64),
            shingles,
        )
        dense = minima.copy()
        row_idx, empty_bins = np.nonzero(
            (minima == _EMPTY_BIN) & (np.diff(offsets) > 0)[:, None]
        )
        # Each empty bin follows its own probe sequence, the same for every set, and copies the first non-empty bin.
        probe_hashes = np.arange(num_bins, dtype=np.uint64)
        while len(row_idx):
            probe_hashes = arrays.combine_hashes(
                probe_hashes, np.arange(num_bins, dtype=np.uint64)
            )
            dense[row_idx, empty_bins] = probed_values = minima[
                row_idx, (probe_hashes % num_bins).astype(np.int64)[empty_bins]
            ]
            row_idx = row_idx[probed_values == _EMPTY_BIN]
            empty_bins = empty_bins[probed_values == _EMPTY_BIN]
        return dense

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature and band."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for position in range(self.bins_per_band):
            keys = arrays.combine_hashes(
                keys, signatures[:, position :: self.bins_per_band]
            )
        return keys.view(np.int64)

    def similar(
        self, common: np.ndarray | Column, size_sum: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check whether Jaccard similarity reaches ``percent``, given the intersection size and summed set sizes."""
        return (100 + self.percent) * common >= self.percent * size_sum


def find_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for every row.

    Shingles are built from ASCII-lowercased words; a text shorter than the shingle size yields one shingle. Every
    match is verified on the full shingle sets. ``component_id`` is the minimum id in the connected component, and
    ``kept`` flags the rows with that id.

    Null or blank texts match nothing. Rows are compared by text only: duplicate rows get the same result, and
    ``text_hash`` distinguishes different texts with the same id. A null id is kept only if its component has no
    non-null id.
    """
    hashed_texts = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    raw_sketches = hashed_texts.mapInArrow(
        partial(_compute_sketches, method=method), schema
    )
    sketches = written(
        raw_sketches.withColumn("row_no", F.monotonically_increasing_id())
    )

    dedup_key = F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(
        F.col("row_no").cast("string").cast("binary")
    )
    keyed_sketches = sketches.withColumn("digest", dedup_key)
    representatives = checkpoint(
        keyed_sketches.groupBy("digest").agg(F.min("row_no").alias("node"))
    )
    nodes = sketches.withColumnRenamed("row_no", "node").join(
        representatives, "node", "left_semi"
    )
    members = find_shared_buckets(nodes.filter("n_shingles > 0"))

    doc_keys = sketches.select("doc_id", "text_hash", F.col("row_no").alias("node"))
    shingle_sets = _shingle_candidates(
        checkpoint(doc_keys.join(members.select("node").distinct(), "node")),
        hashed_texts,
        method,
    )
    star_components = connected_components(
        _verify_star_edges(members, shingle_sets, method)
    )
    # Without the checkpoint, tiles and components would share a stage and need two Python workers per task.
    merged_components = connected_components(
        checkpoint(
            _find_edges_between_stars(members, star_components, shingle_sets, method)
        )
    )

    clustered = with_root(
        keyed_sketches.join(representatives, "digest"), star_components, "node", "clan"
    )
    clustered = checkpoint(
        with_root(clustered, merged_components, "clan", "root").select(
            "doc_id", "text_hash", "n_shingles", "root"
        )
    )
    return with_component_id(clustered, "doc_id").select(
        "doc_id", "n_shingles", "component_id", "kept", "text_hash"
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` flags as ``kept``, with all their original columns.

    Rows with the same id and text are deduplicated to the one that sorts first.
    """
    dedup_results = (
        find_near_duplicates(docs, method)
        .groupBy("doc_id", "text_hash", "kept")
        .count()
    )
    duplicate_keys = checkpoint(
        dedup_results.filter("NOT kept OR count > 1").toDF(
            "listed_id", "listed_hash", "kept", "count"
        )
    )
    duplicate_keys = broadcast_if_small(duplicate_keys, MAX_BROADCAST_KEYS)
    keyed_docs = with_row_struct(
        docs, F.col("doc_id"), F.xxhash64(sanitized_text()).alias("text_hash")
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("listed_id")) & (
        F.col("text_hash") == F.col("listed_hash")
    )
    deduplicated = keyed_docs.join(duplicate_keys, join_condition, "left_anti").select(
        "row"
    )
    if not duplicate_keys.filter("kept").isEmpty():
        exact_duplicates = keyed_docs.join(
            duplicate_keys.filter("kept"), join_condition, "left_semi"
        )
        deduplicated = deduplicated.union(
            exact_duplicates.groupBy("doc_id", "text_hash")
            .agg(F.min("row").alias("row"))
            .select("row")
        )
    return deduplicated.select("row.*")


def _compute_sketches(batches: Batches, method: MinHash) -> Iterator[pa.RecordBatch]:
    for batch in arrays.limit_batch_bytes(batches, limit=_BATCH_BYTES):
        shingles, offsets = method.shingle_sets(batch["text"])
        buckets = method.buckets(method.signatures(shingles, offsets))
        digests = [
            hashlib.blake2b(shingles[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": np.diff(offsets),
                "digest": digests,
                "buckets": arrays.to_lists(
                    buckets.ravel(), np.arange(len(batch) + 1) * method.bands
                ),
            }
        )


def _shingle_candidates(
    candidate_keys: DataFrame, hashed_texts: DataFrame, method: MinHash
) -> DataFrame:
    """Return ``node``, ``n_shingles`` and ``shingles`` per candidate. Other texts are scanned but not re-shingled."""

    def shingle_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.limit_batch_bytes(batches, limit=_BATCH_BYTES):
            shingles, offsets = method.shingle_sets(batch["text"])
            shingle_lists = arrays.to_lists(shingles.view(np.int64), offsets)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "n_shingles": np.diff(offsets),
                    "shingles": shingle_lists,
                }
            )

    candidate_keys = candidate_keys.select(
        "node",
        F.col("doc_id").alias("wanted_id"),
        F.col("text_hash").alias("wanted_hash"),
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("wanted_id")) & (
        F.col("text_hash") == F.col("wanted_hash")
    )
    candidates = (
        hashed_texts.join(
            broadcast_if_small(candidate_keys, MAX_BROADCAST_KEYS), join_condition
        )
        .select("node", "text")
        .distinct()
    )
    return written(
        candidates.mapInArrow(
            shingle_batches, "node bigint, n_shingles bigint, shingles array<bigint>"
        )
    )


def _verify_star_edges(
    members: DataFrame, shingle_sets: DataFrame, method: MinHash
) -> DataFrame:
    edges = members.filter("node != hub").select("node", "hub").distinct()
    pairs = edges.join(
        shingle_sets.toDF("hub", "hub_size", "hub_shingles"), "hub"
    ).join(shingle_sets, "node")
    common = F.size(F.array_intersect("shingles", "hub_shingles")).cast("bigint")
    return pairs.filter(
        method.similar(common, F.col("n_shingles") + F.col("hub_size"))
    ).select("node", "hub")


def _find_edges_between_stars(
    members: DataFrame,
    star_components: DataFrame,
    shingle_sets: DataFrame,
    method: MinHash,
) -> DataFrame:
    """Return enough root-to-root edges to merge all star components that have a matching pair within a bucket."""
    clustered = checkpoint(
        with_root(
            members.filter("size > 2 AND node != hub"), star_components, "node", "clan"
        )
    )
    split_buckets = (
        clustered.groupBy("bucket")
        .agg((F.min("clan") < F.max("clan")).alias("divided"))
        .filter("divided")
    )
    unresolved = clustered.join(checkpoint(split_buckets), "bucket", "left_semi")

    # A shingle unique to one unresolved set can't be in any intersection. Counting these prunes documents that only
    # share boilerplate, without comparing them pairwise.
    unresolved_sets = shingle_sets.join(unresolved.select("node").distinct(), "node")
    by_shingle = unresolved_sets.select(
        "node", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    singleton_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    ).filter("holders = 1")
    shingle_counts = shingle_sets.select(
        "node", F.col("n_shingles").alias("weight")
    ).join(singleton_shingles.groupBy("node").count(), "node", "left")
    eligible_nodes = shingle_counts.filter(
        100 * F.coalesce("count", F.lit(0)) <= (100 - method.percent) * F.col("weight")
    )

    candidates = checkpoint(
        unresolved.join(eligible_nodes, "node").select(
            "bucket", "node", "clan", "weight"
        )
    )
    tiled = assign_tiles(candidates, method.block_shingles).join(shingle_sets, "node")
    return map_tiles(
        tiled,
        partial(_merge_tile_clusters, method=method),
        "clan bigint, other_clan bigint",
    )


def _merge_tile_clusters(
    tile: pa.RecordBatch, method: MinHash
) -> pa.RecordBatch | None:
    """Merge a tile's clusters by comparing each member with the later members of other clusters that could match."""
    shingles, offsets = arrays.from_lists(tile["shingles"])
    sizes = np.diff(offsets)
    _, shingle_ids, doc_freq = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    shared_ids = shingle_ids[is_shared]
    offsets = arrays.lengths_to_offsets(is_shared)[offsets]
    n_shared = np.diff(offsets)

    initial_clusters = tile["clan"].to_numpy()
    clusters = initial_clusters.copy()
    in_hub = np.zeros(len(doc_freq), bool)
    for hub in range(len(sizes) - 1):
        is_candidate = (clusters != clusters[hub]) & method.similar(
            np.minimum(n_shared, n_shared[hub]), sizes + sizes[hub]
        )
        candidates = hub + np.flatnonzero(is_candidate[hub:])
        if len(candidates):
            hub_shingles = shared_ids[offsets[hub] : offsets[hub + 1]]
            in_hub[hub_shingles] = True
            hits = in_hub[
                shared_ids[
                    arrays.concat_ranges(offsets[candidates], n_shared[candidates])
                ]
            ]
            in_hub[hub_shingles] = False
            common = arrays.list_sums(
                hits, arrays.lengths_to_offsets(n_shared[candidates])
            )
            matches = candidates[method.similar(common, sizes[candidates] + sizes[hub])]
            if len(matches):
                clusters[np.isin(clusters, clusters[matches])] = clusters[hub]
    edges = np.unique(
        np.column_stack([initial_clusters, clusters])[clusters != initial_clusters],
        axis=0,
    )
    return (
        pa.record_batch({"clan": edges[:, 0], "other_clan": edges[:, 1]})
        if len(edges)
        else None
    )
