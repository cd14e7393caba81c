"""NB-SVM quality classifier: a support vector machine on Naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Features are scaled by their log-count ratio
between the two classes and L2-normalized, so text length doesn't determine the score. The ratios are computed from all
labelled texts. One SVM is trained per held-out fold, and the out-of-fold margins calibrate the ensemble's mean margin.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlane.llm import arrays
from parlane.llm.arrays import Batches
from parlane.llm.learning import (
    NUM_FOLDS,
    PlattCalibrator,
    join_labelled_texts,
    score_texts,
    get_consistent_labels,
    sample_training_texts,
)

_BATCH_BYTES = 1 << 20

# Byte classes for word shapes: lowercase and non-ASCII, uppercase, and digits. Every other byte is its own class.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[128:] = ord("a")
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("0")


def extract_ngram_features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets of each text's word 1-2-grams and shape 1-3-grams, with their list offsets.

    A word's shape encodes the classes of its first and last bytes, and whether it repeats the previous word.
    """
    words, offsets = arrays.split_words(texts)
    data, byte_offsets = arrays.from_binary(words)
    is_first_word = arrays.positions_in_list(offsets) == 0

    def lag(values: np.ndarray) -> np.ndarray:
        return np.where(is_first_word, 0, np.roll(values, 1))

    word_hashes = arrays.hash_strings(words)
    shapes = (
        _BYTE_CLASS[data[byte_offsets[:-1]]] << 9
        | _BYTE_CLASS[data[byte_offsets[1:] - 1]] << 1
        | (word_hashes == lag(word_hashes))
    )
    shape_bigrams = arrays.combine_hashes(lag(shapes), shapes)
    ngrams = [
        word_hashes,
        arrays.combine_hashes(lag(word_hashes), word_hashes),
        arrays.mix64(shapes),
        shape_bigrams,
    ]
    ngrams.append(arrays.combine_hashes(lag(shape_bigrams) + 1, shapes))
    buckets = (np.column_stack(ngrams) >> np.uint64(64 - bits)).astype(np.int32)
    return arrays.sorted_unique_per_list(buckets.ravel(), offsets * len(ngrams))


def log_count_ratios(
    negative_counts: np.ndarray, positive_counts: np.ndarray
) -> np.ndarray:
    """Return the log ratio of each bucket's relative frequencies, given its document frequency in each class.

    Both frequencies get the same additive smoothing, equivalent to one text of the smaller class, so a bucket unseen
    in both classes is neutral regardless of class imbalance.
    """
    totals = max(negative_counts.sum(), 1), max(positive_counts.sum(), 1)
    smoothing = 1 / min(totals)
    return np.log(
        (positive_counts / totals[1] + smoothing)
        / (negative_counts / totals[0] + smoothing)
    )


def dual_coordinate_descent(
    feature_sets: Sequence[np.ndarray],
    signs: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    passes: int = 100,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent and return its weights and bias (Hsieh et al., 2008).

    The objective is ``cost`` times the hinge loss plus half the squared L2 norm of the weights and bias. Each row's
    feature vector is ``ratios`` at its buckets, L2-normalized. Rows beyond the margin are dropped from the active set
    (shrinking) until the remaining rows converge, after which all rows are checked again.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(feature_sets))
    rng = np.random.default_rng(0)
    active = np.arange(len(feature_sets))
    for _ in range(passes):
        max_violation, next_active = 0.0, []
        for row in rng.permutation(active):
            values = ratios.take(feature_sets[row])
            values /= _clamped_norm(values @ values)
            gradient = (
                signs[row] * (weights.take(feature_sets[row]) @ values + bias) - 1
            )
            dual = min(max(duals[row] - gradient / (values @ values + 1), 0.0), cost)
            if step := (dual - duals[row]) * signs[row]:
                weights[feature_sets[row]] += step * values
                bias, duals[row], max_violation = (
                    bias + step,
                    dual,
                    max(max_violation, abs(gradient)),
                )
            if dual or gradient < tolerance:
                next_active.append(row)
        if max_violation < tolerance and len(active) == len(feature_sets):
            break
        active = (
            np.array(next_active, np.int64)
            if max_violation >= tolerance
            else np.arange(len(feature_sets))
        )
    return weights, bias


@dataclass(frozen=True)
class NbSvm:
    """A fitted NB-SVM that stores each bucket's squared log-count ratio and the product of its ratio and weight."""

    squares: np.ndarray
    products: np.ndarray
    bias: float

    def margins(self, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        dot_products, squared_norms = (
            arrays.list_sums(values.take(buckets), offsets)
            for values in (self.products, self.squares)
        )
        return dot_products / _clamped_norm(squared_norms) + self.bias


@dataclass(frozen=True)
class QualityModel:
    bits: int
    machines: Sequence[NbSvm]
    calibration: PlattCalibrator

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        buckets, offsets = extract_ngram_features(texts, self.bits)
        return self.calibration(
            np.mean([svm.margins(buckets, offsets) for svm in self.machines], axis=0)
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    bits: int = 18,
    cost: float = 4.0,
    max_rows: int = 10_000,
    max_bytes: int = 40 << 20,
) -> QualityModel:
    """Train the classifier on the ``quality`` column of ``labels``, hashing n-grams into ``2 ** bits`` buckets.

    The SVMs are fitted on a sample of at most ``max_rows`` labelled texts and ``max_bytes`` in total. Null labels and
    ids with conflicting labels are ignored. If there are no labels, every score is 0.5.
    """
    consistent_labels = get_consistent_labels(labels, "quality")
    counts = _count_by_class(join_labelled_texts(docs, consistent_labels), bits)

    def featurize(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.limit_batch_bytes(batches, limit=_BATCH_BYTES):
            buckets = arrays.to_binary(*extract_ngram_features(batch["text"], bits))
            yield batch.select(["draw", "fold", "label"]).append_column(
                "buckets", buckets
            )

    sample = sample_training_texts(docs, consistent_labels, max_rows, max_bytes)
    table = (
        sample.mapInArrow(
            featurize, "draw bigint, fold bigint, label int, buckets binary"
        )
        .toArrow()
        .sort_by("draw")
    )
    buckets, offsets = arrays.from_binary(table["buckets"].combine_chunks(), np.int32)
    folds = table["fold"].to_numpy()
    is_positive = table["label"].to_numpy()
    feature_sets = np.split(buckets, offsets[1:-1])

    svms, margins = [], np.zeros(len(table))
    for fold in range(NUM_FOLDS):
        ratios, train_rows = log_count_ratios(
            *(counts.sum(axis=0) - counts[fold])
        ), np.flatnonzero(folds != fold)
        weights, bias = dual_coordinate_descent(
            [feature_sets[row] for row in train_rows],
            2.0 * is_positive[train_rows] - 1,
            ratios,
            cost,
        )
        svms.append(
            NbSvm(
                np.square(ratios).astype(np.float32),
                (ratios * weights).astype(np.float32),
                bias,
            )
        )
        margins[folds == fold] = svms[-1].margins(buckets, offsets)[folds == fold]
    return QualityModel(bits, svms, PlattCalibrator.fit(margins, is_positive))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of being high quality, for every row.

    A score depends only on the row's full text. Null or blank text has no n-grams and is scored from the bias alone.
    """
    return score_texts(docs, model.probabilities, _BATCH_BYTES)


def _clamped_norm(squared_norms: np.ndarray) -> np.ndarray:
    """Return the L2 norm clamped to at least 1, so that short vectors, which carry little evidence, aren't scaled up."""
    return np.sqrt(np.maximum(squared_norms, 1))


def _count_by_class(labelled: DataFrame, bits: int) -> np.ndarray:
    """Count texts by fold, label and bucket. Each task emits at most one row per bucket, regardless of input size."""
    count_columns = [f"class_{i}" for i in range(2 * NUM_FOLDS)]

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(count_columns) << bits, np.int64)
        for batch in arrays.limit_batch_bytes(batches, limit=_BATCH_BYTES):
            buckets, offsets = extract_ngram_features(batch["text"], bits)
            class_offsets = (
                2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
            ) << bits
            np.add.at(
                counts, class_offsets[arrays.parent_indices(offsets)] + buckets, 1
            )
        by_class = counts.reshape(2 * NUM_FOLDS, -1)
        seen_buckets = np.flatnonzero(by_class.any(axis=0))
        yield pa.record_batch(
            [seen_buckets, *np.ascontiguousarray(by_class[:, seen_buckets])],
            ["bucket", *count_columns],
        )

    partial_counts = labelled.mapInArrow(
        count_partition,
        ", ".join(f"{name} bigint" for name in ("bucket", *count_columns)),
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .toArrow()
    )
    counts = np.zeros((2 * NUM_FOLDS, 1 << bits))
    counts[:, totals["bucket"].to_numpy()] = [
        totals[name].to_numpy() for name in count_columns
    ]
    return counts.reshape(NUM_FOLDS, 2, -1)
