"""End-to-end pipeline tests and empty-input tests for every query."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from parlane.llm import queries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    write_tables,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(1000 + doc_id), ["a", "b", "b", None][doc_id % 4])
        for doc_id in range(120)
    ]
    # Synthetic test data: low-quality documents, duplicates and a fake credential.
    low_quality_rows = [
        (doc_id, generate_text(doc_id).replace(" ", "### "), "a")
        for doc_id in range(200, 220)
    ]
    duplicate_rows = [
        (300, clean_rows[0][1], "b"),
        (301, clean_rows[1][1] + " more", "a"),
        clean_rows[2],
    ]
    secret_row = (400, f"{generate_text(400)} password=hunter2hunter2", "a")
    labels = [(doc_id, 1, 0) for doc_id in range(0, 120, 2)] + [(200, 0, 0)]
    data_dir = write_tables(
        tmp_path,
        [
            *clean_rows,
            *low_quality_rows,
            *duplicate_rows,
            secret_row,
            *EDGE_CASE_ROWS[:7],
            (None, generate_text(500)),
        ],
        labels,
    )
    segments = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()
    filtered, deduplicated, redacted, mixed = (
        spark.read.parquet(str(tmp_path / "out" / name)).collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )

    assert {row.doc_id for row in filtered} == {*range(120), 300, 301, 400, None}
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(120), 400, None]
    )
    expected_text = f"{generate_text(400)} password=[REDACTED]"
    assert len(redacted) == len(deduplicated) and set(redacted) - set(deduplicated) == {
        (400, expected_text, "en", "a", len(expected_text))
    }
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"a": 50, "b": 20, "web": 3, None: 50}, abs=1
    )
    assert Counter(
        segment.doc_id for segment in segments if segment.start == 0
    ) == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_columns_of_edge_case_rows(spark, tmp_path, stage):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, docs_df, write_tables(tmp_path, []))
    assert result_df.dtypes == docs_df.dtypes and {
        row.words for row in result_df.collect()
    } == {"extra"}


@pytest.mark.parametrize(
    "query",
    [
        queries.lattice_likelihood,
        queries.likelihood_ratio_filter,
        queries.hilbert_packing,
        queries.minhash_duplicates,
        queries.ranked_token_files,
        queries.source_mix,
        queries.toxicity_scores,
        queries.embedding_duplicates,
        queries.quality_scores,
        queries.secret_findings,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, [])).collect() == []
