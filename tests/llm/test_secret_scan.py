"""Tests for secret detection rules, the character network and redaction. All credentials here are fake."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from parlane.llm import char_network, secret_scan
from parlane.llm.char_network import CharNetwork
from parlane.llm.learning import PlattCalibrator
from parlane.llm.queries import secret_findings
from parlane.llm.secret_examples import generate_synthetic_examples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    write_tables,
)

HEX_TOKEN = "0123456789abcdef01234567"
UNKNOWN_FORMAT_SECRET = "Zk3Qw9LmT7xVb2Rn8YpC4sHd6JfA1uGe"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 9)} 10.0.{n}.25 {generate_text(-n, 9)} token={HEX_TOKEN}{n}",
        )
        for n in range(50)
    ]
    return secret_scan.fit_secret_model(
        secret_scan.label_findings(create_documents_df(spark, rows + EDGE_CASE_ROWS))
    )


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("é🙂 API_Key\" = 'abc.de'", [("assign", 15, 21)]),
        ("passwd: short", []),
        ("token=token = abcdefg", []),
        ("ſecret=abcdefg toKen=abcdefg password\t=abcdefg", []),
        ("xAKIA" + "A" * 16 + " AKIA" + "A" * 15, [("access", 1, 21)]),
        (f"secret:{HEX_TOKEN} {HEX_TOKEN[1:]}", [("assign", 7, 31), ("hex", 7, 31)]),
    ],
)
def test_rules_match_expected_spans(text, spans):
    assert [
        span[:3] for span in secret_scan.find_rule_spans(pa.array([text]))[0]
    ] == spans


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharNetwork(
        *(param.astype(float) + 0.01 for param in CharNetwork.untrained(rng).parameters)
    )
    snippets = [("key: ", "aB3dE5", " x"), ("", "12.5", "é")]
    labels = np.array([1, 0])

    def compute_loss():
        margins = network.margins(snippets)
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    for param, gradient in zip(network.parameters, network.gradients(snippets, labels)):
        step = rng.normal(0, 1e-7, param.shape)
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_high_recall_and_low_false_positive_rate_on_unseen_examples(model):
    snippets, labels = zip(
        *generate_synthetic_examples(4000, [], secret_scan.CONTEXT_CHARS, seed=5)
    )
    flagged = model.calibration(model.network.margins(snippets)) >= model.threshold
    labels = np.array(labels)
    assert flagged[labels == 1].mean() >= 0.98 and flagged[labels == 0].mean() <= 0.03


def test_threshold_decreases_as_target_recall_increases():
    scores = np.arange(1, 200) / 200
    assert [
        secret_scan.compute_recall_threshold(scores, recall)
        for recall in (0.75, 0.99, 0.999)
    ] == [0.25, 0.01, 0]


def test_long_texts_and_candidates_are_scanned_without_truncation(spark, model):
    start = len(generate_text(0, 50_000)) + 1
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_text(0, 50_000)} {UNKNOWN_FORMAT_SECRET}."),
        (2, UNKNOWN_FORMAT_SECRET * 5000),
    ]
    rows.append((3, "on 2024-01-09 from 192.168.10.12"))
    actual = secret_scan.find_secrets(create_documents_df(spark, rows), model).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {
        row.doc_id: [span[:3] for span in row.spans] for row in actual if row.spans
    } == {
        1: [("learned", start, start + 32)],
        2: [("learned", 0, 160_000)],
    }


def test_redaction_changes_only_secrets(spark, model):
    docs_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, f'{HEX_TOKEN} é token = "x-{HEX_TOKEN}" and {UNKNOWN_FORMAT_SECRET}'),
        ],
    )
    redacted_df = secret_scan.redact_secrets(docs_df, model)
    assert (
        redacted_df.columns == docs_df.columns
        and redacted_df.count() == len(EDGE_CASE_ROWS) + 1
    )
    changed_texts = [row.text for row in redacted_df.exceptAll(docs_df).collect()]
    assert changed_texts == ['[REDACTED] é token = "[REDACTED]" and [REDACTED]']


def test_report_includes_sha256_of_rule_matches(spark, tmp_path):
    actual = secret_findings(
        spark,
        write_tables(
            tmp_path, [(1, f"{UNKNOWN_FORMAT_SECRET} secret:{HEX_TOKEN}"), (2, None)]
        ),
    ).collect()
    rule_matches = "assign:33:64,hex:40:64"
    assert sorted(map(tuple, actual)) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(rule_matches.encode()).hexdigest(),
            f"learned:0:32,{rule_matches}",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_reported_assignment_spans_start_at_key_name(spark, tmp_path):
    text = f"é🙂 API_Key = '{HEX_TOKEN}' {HEX_TOKEN}apikey:abcdef"
    (actual,) = secret_findings(spark, write_tables(tmp_path, [(1, text)])).collect()
    rule_matches = "assign:3:38,hex:14:38,hex:40:65,assign:64:77"
    assert actual[:5] == (1, 2, 0, 2, hashlib.sha256(rule_matches.encode()).hexdigest())
    assert [
        span for span in actual.spans.split(",") if not span.startswith("learned")
    ] == rule_matches.split(",")


def test_single_long_finding_among_thousands_affects_model(spark):
    schema = "before string, value string, after string, label int"
    rows = [("from ", f"10.{n}.0.25", " on", 0) for n in range(2500)]

    def fit_parameters(rows):
        model = secret_scan.fit_secret_model(
            spark.createDataFrame(rows, schema), shard_findings=1000, generated=200
        )
        return model.network.weights.tolist(), model.calibration

    assert (
        fit_parameters(rows[::-1])
        == fit_parameters(rows)
        != fit_parameters([*rows, ("token=", UNKNOWN_FORMAT_SECRET * 40, "", 1)])
    )


def test_chunked_gradients_match_unchunked(monkeypatch):
    network = CharNetwork(
        *(
            param.astype(float)
            for param in CharNetwork.untrained(np.random.default_rng(0)).parameters
        )
    )
    examples = [
        ("key: ", UNKNOWN_FORMAT_SECRET * 3, " x"),
        ("", "12.5", "é"),
    ], np.array([1, 0])
    unchunked_gradients = network.gradients(*examples)
    monkeypatch.setattr(char_network, "_POSITIONS_AT_ONCE", 16)
    for expected, actual in zip(
        unchunked_gradients, network.gradients(*examples), strict=True
    ):
        assert actual == pytest.approx(expected)


def test_count_weighted_calibration_matches_repeated_samples():
    scores = np.array([0.9, 0.1, 0.4, 0.6])
    labels = np.array([1, 0, 1, 0])
    counts = np.array([150, 2, 30, 17])
    weighted = PlattCalibrator.fit(scores, labels, counts)
    repeated = PlattCalibrator.fit(scores.repeat(counts), labels.repeat(counts))
    assert weighted(scores) == pytest.approx(repeated(scores))
    assert [
        secret_scan.compute_recall_threshold(scores, recall, counts)
        for recall in (0.8, 0.98, 0.99)
    ] == [0.6, 0.4, 0.1]
