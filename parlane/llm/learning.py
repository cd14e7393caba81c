"""Shared classifier utilities: label joins, bounded training samples and probability calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlane.execution import broadcast_if_small, checkpoint
from parlane.llm import arrays
from parlane.llm.arrays import Batches
from parlane.llm.corpus import MAX_BROADCAST_KEYS, hash_sample, select_texts, written

NUM_FOLDS = 4


def get_consistent_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for ids whose 0/1 labels all agree. Null ids and other labels are ignored."""
    raw_labels = labels.select("doc_id", F.col(label_column).cast("int").alias("label"))
    valid_labels = raw_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return checkpoint(label_ranges.filter("label = highest").drop("highest"))


def join_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, ``label`` and ``fold`` for all labelled rows. Identical texts share a fold."""
    labelled = select_texts(docs).join(
        broadcast_if_small(labels, MAX_BROADCAST_KEYS), "doc_id"
    )
    return labelled.withColumn("fold", F.pmod(F.xxhash64("text"), NUM_FOLDS))


def sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample one untruncated labelled text per id, lowest id hash first, within ``max_rows`` and ``max_bytes``."""
    sample_hash = F.xxhash64("doc_id")
    sampled_labels = checkpoint(
        hash_sample(
            labels.join(docs.select("doc_id").distinct(), "doc_id"),
            sample_hash,
            max_rows,
        )
    )
    labelled = join_labelled_texts(docs, sampled_labels).filter(
        F.octet_length("text") <= max_bytes
    )
    deduplicated = labelled.groupBy("doc_id", "label").agg(
        F.min(F.struct("text", "fold")).alias("first")
    )
    sample = written(
        deduplicated.select(sample_hash.alias("draw"), "label", "first.*").withColumn(
            "size", F.octet_length("text")
        )
    )
    sizes = sample.select("draw", "size").toArrow().sort_by("draw")
    over_budget_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_bytes
    ]
    return (
        sample.filter(F.col("draw") < int(over_budget_hashes[0]))
        if len(over_budget_hashes)
        else sample
    )


def score_texts(
    docs: DataFrame, predict_proba: Callable[[pa.Array], np.ndarray], batch_bytes: int
) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, computed in a single pass without a shuffle."""

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.limit_batch_bytes(batches, limit=batch_bytes):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": predict_proba(batch["text"])}
            )

    return select_texts(docs).mapInArrow(score_batches, "doc_id bigint, score double")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _smooth_labels(labels: np.ndarray, counts: np.ndarray | int = 1) -> np.ndarray:
    """Return Platt's smoothed targets, which stay further from 0 and 1 when a class has fewer examples."""
    positives = (counts * labels).sum()
    negatives = (counts * (1 - labels)).sum()
    return np.where(labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2))


@dataclass(frozen=True)
class PlattCalibrator:
    """Platt scaling: a sigmoid of the margin, fitted on held-out examples."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, counts: np.ndarray | int = 1
    ) -> PlattCalibrator:
        """Fit the slope and intercept with Newton's method, using ``counts`` as frequency weights."""
        inputs = np.column_stack([margins, np.ones(len(margins))])
        targets = _smooth_labels(labels, counts)

        def log_loss(params: np.ndarray) -> float:
            return (
                counts
                * (np.logaddexp(0, inputs @ params) - targets * (inputs @ params))
            ).sum()

        params = np.zeros(2)
        for _ in range(50):
            predictions = sigmoid(inputs @ params)
            hessian = (
                inputs.T * predictions * (1 - predictions) * counts
            ) @ inputs + 1e-9 * np.eye(2)
            step = np.linalg.solve(
                hessian, inputs.T @ (counts * (targets - predictions))
            )
            while log_loss(params + step) > log_loss(params):
                step /= 2
            params += step
            if np.abs(step).max() < 1e-8:
                break
        return cls(*params.tolist())

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins.astype(np.float64) + self.intercept)


@dataclass(frozen=True)
class IsotonicCalibrator:
    """Isotonic regression from margin to probability, fitted on held-out examples by pooling adjacent violators."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        if not len(margins):
            return cls(np.zeros(1), np.zeros(1))
        unique_margins, margin_idx, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float, int]] = []
        for high, total, count in zip(
            unique_margins, np.bincount(margin_idx, _smooth_labels(labels)), counts
        ):
            low = high
            while pools and pools[-1][2] / pools[-1][3] >= total / count:
                low, _, prev_total, prev_count = pools.pop()
                total = total + prev_total
                count = count + prev_count
            pools.append((low, high, total, count))
        pool_stats = np.array(pools)
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)
