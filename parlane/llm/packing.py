"""Pack documents into training sequences in Hilbert curve order, so that each sequence contains related text.

Each document's hashed bag of tokens is projected to a few dimensions. Documents are range-sorted by the Hilbert index
of that point, concatenated, and split at sequence boundaries. Only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlane.llm import arrays
from parlane.llm.arrays import Batches
from parlane.llm.ordering import with_running_total
from parlane.llm.tokens import DOC_SORT_KEYS, Vocabulary, tokenize_documents

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "curve_key bigint, ids binary"
)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates, which must be below ``2 ** bits`` (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level) & 1 == 1
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
            axis ^= swap_mask
    keys, parity = np.zeros((2, len(cells)), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= (axis >> level) & 1
            keys = keys << 1 | parity
    return keys


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve over token counts hashed into ``features`` buckets and randomly projected to ``dimensions``."""

    features: int = 1024
    dimensions: int = 6
    bits: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions * self.bits > 63:
            raise ValueError("A key holds 63 bits: lower dimensions or bits.")

    def keys(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each list of token ids. Lists must be non-empty."""
        feature_by_id = (
            arrays.mix64(np.arange(int(ids.max()) + 1, dtype=np.uint64)) % self.features
        ).astype(np.int64)
        flat_indices = (
            arrays.parent_indices(offsets) * self.features + feature_by_id[ids]
        )
        counts = np.bincount(
            flat_indices, minlength=(len(offsets) - 1) * self.features
        ).reshape(-1, self.features)
        # The square roots of the relative frequencies form a unit vector, so its projections are standard normal.
        projection = np.random.default_rng(self.seed).normal(
            size=(self.features, self.dimensions)
        )
        points = np.sqrt(counts / np.diff(offsets)[:, None]) @ projection
        quantiles = 1 / (1 + np.exp(-1.702 * points))
        return hilbert_keys(
            np.minimum(quantiles * (1 << self.bits), (1 << self.bits) - 1), self.bits
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = 2048,
    curve: HilbertCurve = HilbertCurve(),
) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens and return one row per piece.

    A piece is the span of a document's tokens that falls in one sequence, so every token is in exactly one piece. The
    columns are ``doc_id``, ``start`` (within the document), ``length``, ``doc_tokens`` (the document's token count),
    ``sequence_id``, ``offset`` (within the sequence), ``curve_key`` and ``ids`` (little-endian 32-bit integers).

    Null or empty text yields only the end token, and long documents span as many sequences as needed. Ties on the
    curve key are broken by document id, nulls first. Input rows are not deduplicated.
    """
    tokenized = tokenize_documents(docs, vocabulary, curve_key=curve.keys)
    with_positions = with_running_total(
        tokenized, ["curve_key", *DOC_SORT_KEYS], "n_tokens", "position"
    )
    return with_positions.mapInArrow(
        partial(_split_at_sequence_boundaries, dtype=vocabulary.dtype, length=length),
        _PIECES_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

    A short sequence is padded to ``length`` with ``pad_id``, unless its own length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(length - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.concat(ids, padding).alias("ids"),
    )


def _split_at_sequence_boundaries(
    batches: Batches, dtype: np.dtype, length: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.limit_batch_bytes(batches, "ids"):
        ids, offsets = arrays.from_binary(batch["ids"], dtype)
        doc_starts = batch["position"].to_numpy()
        doc_lengths = np.diff(offsets)
        piece_counts = (
            (doc_starts + doc_lengths - 1) // length - doc_starts // length + 1
        )
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        sequence_ids = arrays.concat_ranges(doc_starts // length, piece_counts)
        piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
        piece_lengths = (
            np.minimum(
                (doc_starts + doc_lengths)[doc_indices], (sequence_ids + 1) * length
            )
            - piece_starts
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_starts - doc_starts[doc_indices],
                "length": piece_lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": sequence_ids,
                "offset": piece_starts % length,
                "curve_key": batch["curve_key"].take(doc_indices),
                "ids": arrays.to_binary(
                    ids.astype("<u4"), arrays.lengths_to_offsets(piece_lengths)
                ),
            }
        )
