"""Tests for the likelihood ratio filter and its quality metrics."""

from __future__ import annotations

import math
from collections import Counter
from itertools import zip_longest

import pytest

from parlane.llm.corpus import read_table
from parlane.llm.quality_rules import (
    fit_likelihood_ratio,
    evaluate_quality,
    filter_by_quality,
)
from parlane.llm.queries import likelihood_ratio_filter
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    physical_plan,
    generate_text,
    split_words,
)


def expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_for_edge_case_rows_without_trusted_corpus(spark):
    unique_words = [f"w{i}" for i in range(75)]
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a a a"),
        (2, "a a a a"),
        (3, "a b c x a b c <b> #|"),
        (4, "spam " * 70_000),
    ]
    rows += [
        (5, " ".join(unique_words + unique_words[:25])),
        (6, " ".join(unique_words + unique_words[:26])),
        (7, "ab c d a bc d"),
    ]
    docs_df = create_documents_df(spark, rows)
    actual = evaluate_quality(
        docs_df, fit_likelihood_ratio(create_documents_df(spark, []), docs_df)
    ).collect()
    assert Counter(
        (row.row.doc_id, *row[1:6], row.base_failed) for row in actual
    ) == Counter((doc_id, *expected_metrics(text)) for doc_id, text in rows)
    assert all(row.log_ratio == 0 and row.kept != row.base_failed for row in actual)


def test_log_ratio_matches_multinomial_reference(spark):
    def extract_ngrams(text):
        words = text.split()
        return [
            ngram
            for word, next_word in zip_longest(words, words[1:])
            for ngram in (word, (word, next_word), (word[-2:],))
        ]

    trusted = ["good plain text", "plain text"]
    raw = ["good plain text", "buy!! now!! buy!!", "text"]
    target, source = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (trusted, raw)
    )
    log_ratios = {
        key: math.log(
            (target[key] + 1) / (source[key] * target.total() / source.total() + 1)
        )
        for key in source
    }
    docs_df = create_documents_df(spark, list(enumerate(raw)))
    model = fit_likelihood_ratio(
        create_documents_df(spark, list(enumerate(trusted))), docs_df, smoothing=1
    )
    actual = [
        row.log_ratio
        for row in evaluate_quality(docs_df, model).sort("row.doc_id").collect()
    ]
    assert actual == pytest.approx(
        [
            sum(map(log_ratios.get, extract_ngrams(text))) / len(extract_ngrams(text))
            for text in raw
        ],
        abs=1e-4,
    )


def test_filter_preserves_clean_rows_without_shuffle_or_python_udfs(spark):
    # Inject symbols into every fifth document to create synthetic low-quality text.
    rows = [
        (doc_id, generate_text(doc_id).replace(" ", "$$$ " if doc_id % 5 == 0 else " "))
        for doc_id in range(100)
    ]
    docs_df = create_documents_df(spark, rows).checkpoint()
    filtered_df = filter_by_quality(
        docs_df,
        fit_likelihood_ratio(
            create_documents_df(spark, [(0, generate_text(-1, 5000))]), docs_df
        ),
    )
    assert sorted(filtered_df.collect()) == sorted(
        docs_df.filter("doc_id % 5 != 0").collect()
    )
    assert not any(
        operator in physical_plan(filtered_df)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_filter_keeps_only_high_quality_sample_documents(spark, sample_dir):
    evaluated_df = likelihood_ratio_filter(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert evaluated_df.filter("kept != (quality = 1 AND NOT base_failed)").count() == 0
