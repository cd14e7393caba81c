"""Toxicity scoring with boosted trees over a small set of dense, document-level features.

The lexicon is learned from the words and prefixes that are overrepresented in texts labelled toxic, so it adapts to
the corpus's languages. Training features use out-of-fold lexicons, which avoids target leakage and keeps them
representative of unseen texts. The isotonic calibrator is fitted on the trees' out-of-fold margins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlane.llm import arrays
from parlane.llm.arrays import Batches
from parlane.llm.boosting import BoostedTrees
from parlane.llm.learning import (
    NUM_FOLDS,
    IsotonicCalibrator,
    score_texts,
    get_consistent_labels,
    sample_training_texts,
)

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself youre u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros"
).split()
# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

_EDGE_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»“”„‘’…"
_STEM_LENGTHS = (4, 5, 6, 7)
_STRENGTH_THRESHOLDS = (0.1, 0.25, 0.5, 0.75)
_CONTEXT_WINDOW_WORDS = 5
_CONFIDENCE = 2.5

FEATURES = (
    "n_words",
    *(
        f"lexicon_{measure}_from_{threshold}"
        for threshold in _STRENGTH_THRESHOLDS
        for measure in ("words", "density")
    ),
    "strongest_entry",
    "mean_strength",
    "second_person_rate",
    "entries_near_second_person",
    "second_person_closeness",
    "capital_word_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_entry_rate",
)


class _EncodedWords:
    """Dictionary-encoded words of a batch, so that string operations run once per distinct word."""

    def __init__(self, texts: pa.Array):
        words, self.offsets = arrays.split_words(texts)
        encoded = words.dictionary_encode()
        self.number = encoded.indices.to_numpy()
        self.written = encoded.dictionary
        self.bare = pc.utf8_trim(self.written, _EDGE_PUNCTUATION)
        lower = pc.utf8_lower(self.bare)
        non_alpha = pc.invert(pc.utf8_is_alpha(lower))
        is_obfuscated = pc.match_substring_regex(
            lower.filter(non_alpha), r"\pL[0-9@$!*._]+\pL|^[0-9@]\pL{3}|\pL{3}[0-9]$"
        )
        self.obfuscated = pc.replace_with_mask(non_alpha, non_alpha, is_obfuscated)
        normalized = lower.filter(non_alpha)
        for symbol, letter in LEETSPEAK_MAP.items():
            normalized = pc.if_else(
                is_obfuscated,
                pc.replace_substring(normalized, symbol, letter),
                normalized,
            )
        self.plain = pc.replace_with_mask(
            lower, non_alpha, pc.replace_substring_regex(normalized, r"[-.*_'’]", "")
        )

    def terms(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the distinct words, then the hashes of their prefixes for each stem length."""
        yield arrays.hash_strings(self.plain).view(np.int64)
        for length in _STEM_LENGTHS:
            yield arrays.hash_strings(
                pc.utf8_slice_codeunits(self.plain, 0, length)
            ).view(np.int64) + length

    def each(self, vocab_values: pa.Array) -> np.ndarray:
        return vocab_values.to_numpy(zero_copy_only=False)[self.number]


@dataclass(frozen=True)
class Lexicon:
    """Term hashes and their strengths, from 0 (no evidence of toxicity) to 1 (certainly toxic)."""

    terms: np.ndarray
    strengths: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
        words = _EncodedWords(texts)
        offsets = words.offsets
        text_idx = arrays.parent_indices(words.offsets)
        lexicon_indices = (
            pc.index_in(terms, pa.array(self.terms)).fill_null(-1).to_numpy()
            for terms in words.terms()
        )
        strength = np.max(
            [np.append(self.strengths, 0)[idx] for idx in lexicon_indices], axis=0
        )[words.number]

        def mean_per_text(values: np.ndarray) -> np.ndarray:
            return arrays.list_sums(values, offsets) / np.maximum(np.diff(offsets), 1)

        columns = [np.diff(offsets)]
        for threshold in _STRENGTH_THRESHOLDS:
            hits = strength >= threshold
            _, unique_offsets = arrays.sorted_unique_per_list(
                words.number[hits], arrays.lengths_to_offsets(hits)[offsets]
            )
            columns += [np.diff(unique_offsets), mean_per_text(hits)]

        # Offset each text's word positions by 2**32 so that pronoun proximity never crosses text boundaries.
        is_second_person = words.each(
            pc.is_in(words.plain, pa.array(SECOND_PERSON_PRONOUNS))
        )
        word_pos = np.arange(len(text_idx)) + text_idx * float(1 << 32)
        pronoun_pos = np.concatenate([[-np.inf], word_pos[is_second_person], [np.inf]])
        hits = np.flatnonzero(strength)
        next_idx = np.searchsorted(pronoun_pos, word_pos[hits])
        distance = np.minimum(
            pronoun_pos[next_idx] - word_pos[hits],
            word_pos[hits] - pronoun_pos[next_idx - 1],
        )
        closeness = np.zeros(len(texts))
        np.maximum.at(
            closeness,
            text_idx[hits],
            np.where(distance < 1 << 32, strength[hits] / (1 + distance), 0),
        )

        is_obfuscated = words.each(words.obfuscated)
        columns += [
            arrays.reduce_lists(np.maximum, strength, offsets),
            mean_per_text(strength),
            mean_per_text(is_second_person),
            np.bincount(
                text_idx[hits],
                strength[hits] * (distance <= _CONTEXT_WINDOW_WORDS),
                len(texts),
            ),
            closeness,
            mean_per_text(
                words.each(
                    pc.and_(
                        pc.utf8_is_upper(words.bare),
                        pc.greater(pc.utf8_length(words.bare), 1),
                    )
                )
            ),
            mean_per_text(
                words.each(
                    pc.or_(
                        pc.ends_with(words.written, "!"),
                        pc.ends_with(words.written, "?"),
                    )
                )
            ),
            mean_per_text(
                words.each(
                    pc.subtract(
                        pc.utf8_length(words.written), pc.utf8_length(words.bare)
                    )
                )
            ),
            mean_per_text(is_obfuscated),
            mean_per_text(is_obfuscated * strength),
        ]
        return np.column_stack(columns).astype(np.float64)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCalibrator

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(self.trees.margins(self.lexicon.features(texts)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    max_bytes: int = 1 << 30,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on the ``toxic`` column of ``labels``.

    Training uses at most ``max_rows`` labelled texts and ``max_bytes`` in total; only their features are collected
    to the driver. The lexicon keeps the ``max_terms`` strongest terms. Null labels and ids with conflicting labels
    are ignored, and ids are deduplicated. If there are no labels, every score is zero.
    """
    sample = sample_training_texts(
        docs, get_consistent_labels(labels, "toxic"), max_rows, max_bytes
    )
    *out_of_fold_lexicons, lexicon = _fit_lexicons(sample, max_terms)

    def extract_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.limit_batch_bytes(batches):
            for fold in batch["fold"].unique():
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                fold_matrix = out_of_fold_lexicons[fold.as_py()].features(
                    fold_batch["text"]
                )
                feature_lists = arrays.to_lists(
                    fold_matrix.ravel(), np.arange(len(fold_batch) + 1) * len(FEATURES)
                )
                yield fold_batch.select(["draw", "fold", "label"]).append_column(
                    "features", feature_lists
                )

    schema = "draw bigint, fold bigint, label int, features array<double>"
    table = sample.mapInArrow(extract_features, schema).toArrow().sort_by("draw")
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
    folds = table["fold"].to_numpy()
    is_toxic = table["label"].to_numpy()
    margins = np.zeros(len(features))
    for is_holdout in (folds == fold for fold in range(NUM_FOLDS)):
        margins[is_holdout] = BoostedTrees.fit(
            features[~is_holdout], is_toxic[~is_holdout]
        ).margins(features[is_holdout])
    return ToxicityModel(
        lexicon,
        BoostedTrees.fit(features, is_toxic),
        IsotonicCalibrator.fit(margins, is_toxic),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of toxicity, for every row.

    Each score depends only on the document's full text. Null texts and texts with no words have all-zero features.
    """
    return score_texts(docs, model.probabilities, arrays.BATCH_BYTES)


def _fit_lexicons(sample: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by the lexicon fitted on all folds."""
    n_toxic, n_texts = sample.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
    base_rate = (n_toxic + 1) / (n_texts + 2)
    count_cols = [
        f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
    ]

    def count_doc_frequencies(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.limit_batch_bytes(batches):
            words = _EncodedWords(batch["text"])
            col_idx = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
            for hashes in words.terms():
                terms, term_ids = np.unique(hashes, return_inverse=True)
                doc_term_ids, offsets = arrays.sorted_unique_per_list(
                    term_ids[words.number], words.offsets
                )
                flat_idx = (
                    col_idx[arrays.parent_indices(offsets)] * len(terms) + doc_term_ids
                )
                counts = np.bincount(flat_idx, minlength=len(count_cols) * len(terms))
                yield pa.record_batch(
                    [terms, *counts.reshape(len(count_cols), -1)], ["term", *count_cols]
                )

    def compute_strength(holdout_fold: int) -> Column:
        """Return how far the Wilson lower bound of a term's toxic rate exceeds the base rate, scaled to [0, 1]."""
        toxic, clean = (
            sum(
                F.col(f"{label}_{fold}")
                for fold in range(NUM_FOLDS)
                if fold != holdout_fold
            )
            for label in ("toxic", "clean")
        )
        error_margin = _CONFIDENCE * F.sqrt(
            F.try_divide(toxic * clean, toxic + clean) + _CONFIDENCE**2 / 4
        )
        lower_bound = (toxic + _CONFIDENCE**2 / 2 - error_margin) / (
            toxic + clean + _CONFIDENCE**2
        )
        return F.when(
            toxic > 1,
            F.greatest((lower_bound - base_rate) / (1 - base_rate), F.lit(0.0)),
        ).otherwise(0.0)

    counts = sample.mapInArrow(
        count_doc_frequencies,
        ", ".join(f"{name} bigint" for name in ("term", *count_cols)),
    )
    totals = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    scored = totals.select(
        "term", F.array(*map(compute_strength, range(NUM_FOLDS + 1))).alias("strengths")
    )
    max_strength = F.array_max("strengths")
    table = (
        scored.filter(max_strength >= _STRENGTH_THRESHOLDS[0])
        .orderBy(max_strength.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    strengths = (
        pc.list_flatten(table["strengths"]).to_numpy().reshape(-1, NUM_FOLDS + 1)
    )
    return [
        Lexicon(table["term"].to_numpy(), term_strengths.copy())
        for term_strengths in strengths.T
    ]
