"""Tests for the toxicity and quality classifiers, including features, training and calibration."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parlane.llm import arrays
from parlane.llm.boosting import BoostedTrees
from parlane.llm.corpus import read_table
from parlane.llm.learning import (
    IsotonicCalibrator,
    PlattCalibrator,
    get_consistent_labels,
    sigmoid,
    sample_training_texts,
)
from parlane.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_quality,
    score_quality,
)
from parlane.llm.queries import quality_scores, toxicity_scores
from parlane.llm.toxicity import FEATURES, Lexicon, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    write_tables,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 2] > -0.3)).astype(int)
    assert (
        np.mean(
            (
                BoostedTrees.fit(features[:2000], labels[:2000]).margins(
                    features[2000:]
                )
                > 0
            )
            == labels[2000:]
        )
        > 0.96
    )


@pytest.mark.parametrize("calibration", [IsotonicCalibrator, PlattCalibrator])
def test_calibration_recovers_true_probabilities(calibration):
    rng = np.random.default_rng(1)
    grid = np.linspace(-1.5, 1.5, 30)
    margins = rng.normal(size=40_000)
    calibrated = calibration.fit(
        margins, (rng.random(len(margins)) < sigmoid(3 * margins - 1)).astype(int)
    )(grid)
    assert (
        calibrated == pytest.approx(sigmoid(3 * grid - 1), abs=0.05)
        and (np.diff(calibrated) >= 0).all()
    )


def test_dual_coordinate_descent_minimizes_objective():
    rng = np.random.default_rng(2)
    feature_sets = [np.sort(rng.choice(12, 4, replace=False)) for _ in range(80)]
    ratios = rng.uniform(1, 2, 12)
    signs = np.array(
        [
            1.0 if indices.sum() + rng.normal(0, 3) > 22 else -1.0
            for indices in feature_sets
        ]
    )
    weights, bias = dual_coordinate_descent(
        feature_sets, signs, ratios, cost=1, tolerance=1e-7, passes=20_000
    )

    def objective(params):
        margins = (
            np.array(
                [
                    params[indices] @ ratios[indices] / np.linalg.norm(ratios[indices])
                    for indices in feature_sets
                ]
            )
            + params[-1]
        )
        return params @ params / 2 + np.maximum(1 - signs * margins, 0).sum()

    solution = np.append(weights, bias)
    assert all(
        objective(solution) <= objective(solution + step) + 1e-5
        for step in rng.normal(0, 0.01, (200, 13))
    )


def test_features_capture_obfuscated_terms_and_second_person_proximity():
    lexicon = Lexicon(
        arrays.hash_strings(pa.array(["idiot"])).view(np.int64), np.array([0.9])
    )
    # These insults are synthetic test data.
    texts = pa.array(
        ["YOU utter 1d1ot!", "thank you", "i.d.i.o.t means fool, here", ""]
    )
    targeted, polite, mention, empty = (
        dict(zip(FEATURES, row)) for row in lexicon.features(texts)
    )
    assert (
        targeted["second_person_closeness"] == pytest.approx(0.3)
        and targeted["entries_near_second_person"] == 0.9
    )
    assert (
        targeted["capital_word_rate"]
        == targeted["obfuscation_rate"]
        == targeted["exclamation_rate"]
        == 1 / 3
    )
    assert (polite["second_person_rate"], polite["strongest_entry"]) == (0.5, 0)
    assert (
        mention["lexicon_density_from_0.75"],
        mention["second_person_closeness"],
    ) == (0.25, 0)
    assert not any(empty.values())


def test_training_sample_is_bounded_and_uses_only_consistent_labels(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, "x" * 100) for doc_id in [*range(50), *[7] * 30]]
    )
    labels = [(doc_id, 1, 0) for doc_id in range(200)] + [
        (1, 0, 0),
        (2, None, 0),
        (3, 5, 0),
        (None, 1, 0),
    ]
    consistent_df = get_consistent_labels(
        spark.createDataFrame(labels, LABELS_SCHEMA), "quality"
    )
    sizes = [
        sample_training_texts(docs_df, consistent_df, *limits).count()
        for limits in ((100, 10**6), (20, 10**6), (20, 1050))
    ]
    assert sizes == [49, 20, 10]


@pytest.mark.parametrize(
    ("fit", "score", "unlearned"),
    [(fit_toxicity, score_toxicity, 0), (fit_quality, score_quality, 0.5)],
)
def test_edge_case_rows_are_scored_with_few_or_no_labels(spark, fit, score, unlearned):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    labels_df = spark.createDataFrame(
        [(row[0], i % 2, i % 2) for i, row in enumerate(EDGE_CASE_ROWS)], LABELS_SCHEMA
    )
    scores = score(docs_df, fit(docs_df, labels_df)).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (-1, -2, -3)}) == 1
    assert {
        row.score for row in score(docs_df, fit(docs_df, labels_df.limit(0))).collect()
    } == {unlearned}


@pytest.mark.parametrize(
    ("query", "label", "rare"),
    [(toxicity_scores, "toxic", 1), (quality_scores, "quality", 0)],
)
def test_held_out_predictions_have_high_precision_and_recall(
    spark, large_sample_dir, query, label, rare
):
    labels_df = read_table(spark, large_sample_dir, "labels")
    scored_df = (
        query(spark, large_sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(
        map(
            tuple,
            scored_df.select(
                F.col(label) == rare, F.col("predicted") == rare
            ).collect(),
        )
    )
    assert confusion_matrix[True, True] >= 9 * max(
        confusion_matrix[True, False], confusion_matrix[False, True], 1
    )


@pytest.mark.parametrize("query", [toxicity_scores, quality_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory, query):
    rows = [
        (doc_id, generate_text(doc_id) + " zounds" * (doc_id % 2))
        for doc_id in range(60)
    ]

    def collect_scores(flipped_ids):
        labels = [
            (doc_id, *[(doc_id + (doc_id in flipped_ids)) % 2] * 2)
            for doc_id in range(60)
        ]
        return sorted(
            query(
                spark, write_tables(tmp_path_factory.mktemp("corpus"), rows, labels)
            ).collect()
        )

    baseline = collect_scores(set())
    assert collect_scores({row.doc_id for row in baseline if row.held_out}) == baseline
