"""Compute the likelihood of a text under a unigram subword model, marginalized over all segmentations.

The pieces and their initial weights come from an existing SentencePiece vocabulary. The pieces are fixed, and their
weights are fitted to the corpus word counts by expectation maximization (EM). No piece crosses a word boundary, so a
document's lattice is the concatenation of its word lattices and each distinct word is evaluated once.

The forward algorithm is vectorized across words. A very long word, such as an encoded file or text in a script without
spaces, would be the only active word at most byte positions, so the same recursion runs over its own pieces instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from parlane.llm import arrays
from parlane.llm.arrays import Batches
from parlane.llm.corpus import select_texts, written

# End-of-document marker. It is counted as a word but can never occur as one in a text.
END = ""

_SMOOTHING = 0.5
_LATTICE_BYTES = 1 << 18
_COMMON_WORD_BYTES = 32
_LEVELS_PER_DOUBLING = 16
_LONG_WORD_BYTES = 1 << 12
_STRETCH_BYTES = 1 << 14


@dataclass(frozen=True)
class SubwordModel:
    """A byte trie with a natural log probability per node, plus a final entry for the end-of-document marker.

    Nodes 0 to 255 are the single bytes, so any text can be segmented. Node ``256 + i`` is reached by ``edges[i]``,
    encoded as ``parent * 256 + byte``. A node that is only a prefix of other pieces has probability zero.
    """

    edges: np.ndarray
    log_probs: np.ndarray

    @classmethod
    def from_weights(cls, weights: dict[bytes, float]) -> SubwordModel:
        """Build a model from pieces where a space starts a word. Missing bytes and ``END`` get the minimum weight."""
        min_weight = min(weights.values())
        node_ids = {bytes([byte]): byte for byte in range(256)}
        prefixes = {
            piece[:end] for piece in weights for end in range(2, len(piece) + 1)
        }
        edges = []
        for prefix in sorted(prefixes, key=lambda prefix: (len(prefix), prefix)):
            node_ids[prefix] = len(node_ids)
            edges.append(node_ids[prefix[:-1]] << 8 | prefix[-1])
        mass = np.array(
            [
                weights.get(prefix, min_weight * (len(prefix) == 1))
                for prefix in node_ids
            ]
            + [min_weight]
        )
        return cls(np.array(edges, np.int64), _to_log_probabilities(mass))

    @classmethod
    def load(cls, path: str) -> SubwordModel:
        """Load a SentencePiece model. If its scores are merge ranks rather than log probabilities, use Zipf weights."""
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            piece
            for piece in range(processor.vocab_size())
            if not any(check(piece) for check in special_checks)
        ]
        scores = np.array([processor.get_score(piece) for piece in ids])
        are_ranks = np.array_equal(scores, np.rint(scores))
        weights = (
            1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            if are_ranks
            else np.exp(scores)
        )
        pieces = (
            processor.id_to_piece(piece).replace("▁", " ").encode() for piece in ids
        )
        return cls.from_weights(dict(zip(pieces, weights)))

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's log likelihood, marginalized over its segmentations."""
        sizes = pc.binary_length(words).to_numpy()
        result = np.zeros(len(words))
        short_rows = np.flatnonzero(sizes <= _LONG_WORD_BYTES)
        for batch_slice in arrays.slice_by_size(sizes[short_rows] + 1, _LATTICE_BYTES):
            result[short_rows[batch_slice]] = self._forward(
                words.take(short_rows[batch_slice]), None
            )[0]
        for row in np.flatnonzero(sizes > _LONG_WORD_BYTES):
            result[row] = self._forward_alone(
                _encode_with_space_prefix(words[row : row + 1])[0]
            )[-1]
        return result

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return each node's expected piece count over all segmentations of ``words``, weighted by ``counts``."""
        steps: list[tuple[np.ndarray, ...]] = []
        is_short = pc.binary_length(words).to_numpy() <= _LONG_WORD_BYTES
        _, offsets = self._forward(words.filter(is_short), steps)
        boundary_counts = np.zeros(offsets[-1] + 1)
        expected_counts = np.zeros(len(self.log_probs))
        boundary_counts[offsets[1:] - 1] = counts[is_short]
        for end, origin, node, backward_prob in reversed(steps):
            piece_counts = boundary_counts[end] * backward_prob
            boundary_counts[origin] += piece_counts
            np.add.at(expected_counts, node, piece_counts)
        for row in np.flatnonzero(~is_short):
            for node, piece_counts in self._flows_alone(
                _encode_with_space_prefix(words[row : row + 1])[0]
            ):
                np.add.at(expected_counts, node, counts[row] * piece_counts)
        return expected_counts

    def _forward(
        self, words: pa.Array, steps: list | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward algorithm on all words, one byte position at a time. Return log likelihoods and offsets.

        ``alpha`` holds the log probability of each word prefix, with a final entry for the empty prefix. Each active
        match consists of a ``word_idx``, a trie ``node`` and the ``origin`` index in ``alpha`` that it extends.
        """
        data, offsets = _encode_with_space_prefix(words)
        lengths = np.diff(offsets)
        sorted_starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
        alpha = np.zeros(len(data) + 1)
        edges = np.append(self.edges, -1)
        word_idx = node = origin = np.zeros(0, np.int64)
        for position, n_active in enumerate(
            len(words) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            byte_idx = sorted_starts[:n_active] + position
            byte = data[byte_idx]
            active_matches = np.flatnonzero(word_idx < n_active)
            edge_keys = node[active_matches] << 8 | byte[word_idx[active_matches]]
            edge_idx = np.searchsorted(self.edges, edge_keys)
            has_edge = edges[edge_idx] == edge_keys
            active_matches = active_matches[has_edge]
            word_idx = np.concatenate([np.arange(n_active), word_idx[active_matches]])
            node = np.concatenate([byte, 256 + edge_idx[has_edge]])
            origin = np.concatenate(
                [
                    byte_idx - 1 if position else np.full(n_active, -1),
                    origin[active_matches],
                ]
            )

            path_scores = alpha[origin] + self.log_probs[node]
            max_scores = path_scores[:n_active].copy()
            np.maximum.at(max_scores, word_idx, path_scores)
            scaled_probs = np.exp(path_scores - max_scores[word_idx])
            total = np.bincount(word_idx, scaled_probs)
            alpha[byte_idx] = max_scores + np.log(total)
            if steps is not None:
                steps.append(
                    (byte_idx[word_idx], origin, node, scaled_probs / total[word_idx])
                )
        return alpha[offsets[1:] - 1], offsets

    def _forward_alone(self, word: np.ndarray) -> np.ndarray:
        """Return the log probability of every prefix of a single word, from the empty prefix to the full word."""
        alpha = memoryview(np.append(0.0, np.full(len(word), -np.inf)))
        for chunk_start in range(0, len(word), _STRETCH_BYTES):
            starts, ends, nodes = self._pieces(word, chunk_start)
            for start, end, log_prob in zip(
                starts.tolist(), ends.tolist(), self.log_probs[nodes].tolist()
            ):
                path_score = alpha[start] + log_prob
                acc = alpha[end]
                alpha[end] = max(path_score, acc) + math.log1p(
                    math.exp(-abs(path_score - acc))
                )
        return np.asarray(alpha)

    def _flows_alone(self, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the nodes and posterior probabilities of a single word's pieces, chunk by chunk in reverse order."""
        alpha = self._forward_alone(word)
        boundary_probs = memoryview(np.append(np.zeros(len(word)), 1.0))
        for chunk_start in reversed(range(0, len(word), _STRETCH_BYTES)):
            starts, ends, nodes = self._pieces(word, chunk_start)[:, ::-1]
            backward_probs = np.exp(alpha[starts] + self.log_probs[nodes] - alpha[ends])
            for start, end, backward_prob in zip(
                starts.tolist(), ends.tolist(), backward_probs.tolist()
            ):
                boundary_probs[start] += boundary_probs[end] * backward_prob
            yield nodes, np.asarray(boundary_probs)[ends] * backward_probs

    def _pieces(self, word: np.ndarray, chunk_start: int) -> np.ndarray:
        """Return the starts, ends and nodes of pieces that begin in one ``_STRETCH_BYTES`` chunk, sorted by start."""
        start = np.arange(chunk_start, min(chunk_start + _STRETCH_BYTES, len(word)))
        matches_by_length = [np.array([start, start + 1, word[start]])]
        while matches_by_length[-1].size:
            start, end, node = matches_by_length[-1][
                :, matches_by_length[-1][1] < len(word)
            ]
            edge_keys = node << 8 | word[end]
            edge_idx, upper_bound = np.searchsorted(
                self.edges, [edge_keys, edge_keys + 1]
            )
            matches_by_length.append(
                np.array([start, end + 1, 256 + edge_idx])[:, edge_idx < upper_bound]
            )
        matches = np.hstack(matches_by_length)
        pieces = matches[:, np.isfinite(self.log_probs[matches[2]])]
        return pieces[:, np.argsort(pieces[0], kind="stable")]


def count_words(docs: DataFrame) -> DataFrame:
    """Return each ASCII-lowercased ``word`` and its corpus count ``n``. Every row also counts as one ``END``."""

    def count_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.limit_batch_bytes(batches):
            words, counts = (
                arrays.split_words(pc.ascii_lower(batch["text"]))[0]
                .value_counts()
                .flatten()
            )
            yield pa.record_batch({"word": words, "n": counts})
            yield pa.record_batch({"word": [END], "n": [len(batch)]})

    return written(
        select_texts(docs)
        .mapInArrow(count_batches, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def select_frequent_words(word_counts: DataFrame, limit: int) -> DataFrame:
    """Return the short words from ``count_words`` above the lowest frequency cutoff that keeps at most ``limit``.

    The cutoff comes from a histogram of at most about a thousand rows, so the vocabulary is never sorted or collected.
    """
    short_words = word_counts.filter(F.octet_length("word") <= _COMMON_WORD_BYTES)
    bucket_col = F.floor(_LEVELS_PER_DOUBLING * F.log2("n"))
    for bucket, n_words in sorted(
        short_words.groupBy(bucket_col).count().collect(), reverse=True
    ):
        if (limit := limit - n_words) < 0:
            return short_words.filter(bucket_col > bucket)
    return short_words


def fit_subword_model(
    prior: SubwordModel,
    word_counts: DataFrame,
    passes: int = 2,
    prior_strength: float = 10_000,
) -> SubwordModel:
    """Fit weights to the full ``count_words`` output by EM. The prior adds ``prior_strength`` total pseudocounts."""
    model = prior
    for _ in range(passes):
        partial_counts = word_counts.mapInArrow(
            partial(_compute_expected_counts, model=model), "node bigint, uses double"
        )
        totals = (
            partial_counts.groupBy("node").agg(F.sum("uses").alias("uses")).toArrow()
        )
        mass = prior_strength * np.exp(prior.log_probs)
        mass[totals["node"].to_numpy()] += totals["uses"].to_numpy()
        model = replace(prior, log_probs=_to_log_probabilities(mass))
    return model


def score_documents(
    docs: DataFrame,
    model: SubwordModel,
    word_counts: DataFrame,
    common_words: int = 1 << 18,
) -> DataFrame:
    """Score every document under the subword model and a word-level baseline.

    ``score`` is the model's log10 probability of the document's words and ``END``. ``base_score`` is the log10
    probability under ``word_counts``, with additive smoothing of 0.5 and one out-of-vocabulary entry. ``n_tokens``
    counts the words and ``END``, ``n_known`` counts those in ``word_counts``, and ``train_tokens`` is the sum of
    ``word_counts``. Counts for up to ``common_words`` frequent words are sent in the task closure; the rest are joined.

    A text that is null or has no words is scored as just ``END``. Rows are scored independently, regardless of id.
    If ``word_counts`` is empty, the baseline is zero.
    """
    is_end = F.col("word") == END
    totals = word_counts.agg(
        F.sum("n"), F.count("*"), F.max(F.when(is_end, F.col("n")))
    ).first()
    n_train, n_distinct, n_ends = (value or 0 for value in totals)
    common = select_frequent_words(word_counts, common_words).toArrow().combine_chunks()
    score_batches = partial(_score, model=model, common=common, n_ends=n_ends)
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double, rare array<string>"
    scored_df = written(
        select_texts(docs)
        .mapInArrow(score_batches, schema)
        .withColumn("row_no", F.monotonically_increasing_id())
    )

    # Rare words were scored as out-of-vocabulary, so correct the baseline for those that have a count.
    rare_words = scored_df.select("row_no", F.explode("rare").alias("word")).join(
        word_counts, "word"
    )
    corrections = rare_words.groupBy("row_no").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(1 + F.col("n") / _SMOOTHING)).alias("gain"),
    )
    log_total = float(np.log10(n_train + _SMOOTHING * (n_distinct + 1)))
    return (
        scored_df.join(corrections, "row_no", "left")
        .fillna(0, ["n_rare", "gain"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("n_rare")).alias("n_known"),
            F.lit(n_train).cast("bigint").alias("train_tokens"),
            (F.col("log_counts") + F.col("gain") - F.col("n_tokens") * log_total).alias(
                "base_score"
            ),
            "score",
        )
    )


def _encode_with_space_prefix(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Prefix each word with a space as its word-start marker, and return the bytes and offsets."""
    return arrays.from_binary(pc.binary_replace_slice(words, 0, 0, " "))


def _to_log_probabilities(mass: np.ndarray) -> np.ndarray:
    return np.log(mass / mass.sum(), out=np.full(len(mass), -np.inf), where=mass > 0)


def _compute_expected_counts(
    batches: Batches, model: SubwordModel
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros(len(model.log_probs))
    for batch in arrays.limit_batch_bytes(batches, "word", _LATTICE_BYTES):
        is_word = pc.binary_length(batch["word"]).to_numpy() > 0
        counts = batch["n"].to_numpy()
        expected_counts += model.expected_uses(
            batch["word"].filter(is_word), counts[is_word]
        )
        expected_counts[-1] += counts[~is_word].sum()
    yield pa.record_batch(
        {
            "node": np.flatnonzero(expected_counts),
            "uses": expected_counts[expected_counts > 0],
        }
    )


def _score(
    batches: Batches, model: SubwordModel, common: pa.Table, n_ends: int
) -> Iterator[pa.RecordBatch]:
    score_words = arrays.StringMemoizer(
        lambda words: pa.array(model.log_likelihoods(words)), pa.float64()
    )
    common_counts = np.append(common["n"].to_numpy(), 0)
    for batch in arrays.limit_batch_bytes(batches):
        words, offsets = arrays.split_words(pc.ascii_lower(batch["text"]))
        encoded = words.dictionary_encode()
        word_idx = encoded.indices.to_numpy()
        counts = common_counts[
            pc.index_in(encoded.dictionary, common["word"]).fill_null(-1).to_numpy()
        ]
        is_rare = (counts == 0)[word_idx]
        log_counts = arrays.list_sums(
            np.log10(counts + _SMOOTHING)[word_idx], offsets
        ) + np.log10(n_ends + _SMOOTHING)
        log_likelihood = (
            arrays.list_sums(
                score_words(encoded.dictionary).to_numpy()[word_idx], offsets
            )
            + model.log_probs[-1]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets) + 1,
                "n_known": arrays.list_sums(~is_rare, offsets) + (n_ends > 0),
                "log_counts": log_counts,
                "score": log_likelihood / np.log(10),
                "rare": arrays.to_lists(
                    words.filter(is_rare), arrays.lengths_to_offsets(is_rare)[offsets]
                ),
            }
        )
