"""Tests for subword lattice likelihoods against brute-force enumeration of all segmentations."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from parlane.llm import subword_lattice
from parlane.llm.subword_lattice import (
    END,
    SubwordModel,
    fit_subword_model,
    count_words,
    score_documents,
)
from parlane.llm.tokens import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    split_lowercase_words,
    generate_text,
)

PIECES = {bytes([byte]): 1.0 for byte in range(256)} | {
    b" a": 9,
    b"ab": 30,
    b"ba": 5,
    b" abab": 70,
    "é".encode(): 4,
}
TOTAL = sum(PIECES.values()) + 1
WORDS = ["a", "abab", "ababab", "babé", "z", "aba"]


def segmentations(suffix):
    if not suffix:
        yield (), 1.0
    for piece in (
        suffix[:end] for end in range(1, len(suffix) + 1) if suffix[:end] in PIECES
    ):
        for remaining_pieces, probability in segmentations(suffix[len(piece) :]):
            yield (piece, *remaining_pieces), PIECES[piece] / TOTAL * probability


@pytest.fixture(scope="module")
def prior():
    return SubwordModel.load(tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(
    params=[100, 3, 0], ids=["no_word_is_long", "some_are_long", "all_are_long"]
)
def long_words(request, monkeypatch):
    """Lower the long-word threshold and use chunks small enough that pieces cross chunk boundaries."""
    monkeypatch.setattr(subword_lattice, "_LONG_WORD_BYTES", request.param)
    monkeypatch.setattr(subword_lattice, "_STRETCH_BYTES", 2)


@pytest.mark.usefixtures("long_words")
def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        math.log(sum(path_prob for _, path_prob in segmentations(f" {word}".encode())))
        for word in WORDS
    ]
    assert SubwordModel.from_weights(PIECES).log_likelihoods(
        pa.array(WORDS)
    ) == pytest.approx(expected)


@pytest.mark.usefixtures("long_words")
def test_expected_piece_counts_are_weighted_over_all_segmentations():
    expected = Counter()
    for count, word in enumerate(WORDS, 1):
        paths = list(segmentations(f" {word}".encode()))
        for pieces, probability in paths:
            for piece in pieces:
                expected[piece] += (
                    count * probability / sum(path_prob for _, path_prob in paths)
                )
    piece_counts = SubwordModel.from_weights(PIECES).expected_uses(
        pa.array(WORDS), np.arange(1, len(WORDS) + 1)
    )
    assert sorted(piece_counts[piece_counts > 0]) == pytest.approx(
        sorted(expected.values())
    )
    assert piece_counts[ord("b")] == pytest.approx(expected[b"b"])


def test_text_without_spaces_is_scored_in_full():
    model = SubwordModel.from_weights(PIECES)
    word = pa.array(["zab" * 100_000])
    byte_prob = 1 / TOTAL
    ab_prob = PIECES[b"ab"] / TOTAL + 1 / TOTAL**2
    assert model.log_likelihoods(word) == pytest.approx(
        [math.log(byte_prob) + 100_000 * math.log(byte_prob * ab_prob)]
    )
    assert model.expected_uses(word, np.array([2]))[ord("z")] == pytest.approx(
        200_000, rel=1e-4
    )


def test_fitting_increases_likelihood_of_unseen_in_domain_text(spark, prior):
    model = fit_subword_model(
        prior,
        count_words(
            create_documents_df(
                spark, [(doc_id, generate_text(doc_id)) for doc_id in range(200)]
            )
        ),
    )
    unseen = pa.array(generate_text(999).split())
    assert np.exp(model.log_probs).sum() == pytest.approx(1)
    assert (
        model.log_likelihoods(unseen).sum() > 0.7 * prior.log_likelihoods(unseen).sum()
    )
    assert (
        model.log_likelihoods(unseen).sum()
        > 0.7 * model.log_likelihoods(pa.array(generate_text(999)[::-1].split())).sum()
    )


@pytest.mark.parametrize("n_training", [0, 9])
def test_scores_edge_case_rows_when_most_word_counts_require_join(
    spark, prior, n_training
):
    counts = Counter(
        word
        for _, text in EDGE_CASE_ROWS[:n_training]
        for word in [*split_lowercase_words(text), END]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        tokens = [*split_lowercase_words(text), END]
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        score = prior.log_probs[-1] + (
            prior.log_likelihoods(pa.array(tokens[:-1])).sum() if tokens[1:] else 0
        )
        n_in_vocab = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id or 0,
                len(tokens),
                n_in_vocab,
                counts.total(),
                score / math.log(10),
                base_score,
            )
        )
    counts_df = count_words(create_documents_df(spark, EDGE_CASE_ROWS[:n_training]))
    actual = (
        score_documents(
            create_documents_df(spark, EDGE_CASE_ROWS),
            prior,
            counts_df,
            common_words=20,
        )
        .fillna(0, "doc_id")
        .collect()
    )
    assert np.array(
        sorted((*row[:4], row.score, row.base_score) for row in actual)
    ) == pytest.approx(np.array(sorted(expected)), rel=1e-9, abs=1e-6)
