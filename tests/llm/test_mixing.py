"""Tests for source mixing, comparing hash thresholds with a full sort of each source by sampling hash."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest

from parlane.llm import mixing
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    physical_plan,
    split_words,
)


def test_excess_from_capped_targets_is_redistributed(spark):
    sizes = {"B": 10, "a": 90, "b": 600, "é": 0, None: 300}
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, "w " * size, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    weights_df = mixing.assign_cyclic_weights(docs_df, (5, 2, 1))
    assert dict(weights_df.collect()) == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}
    plan_rows = mixing.plan_mix(
        mixing.measure_documents(docs_df), weights_df, budgets=(1, 10)
    ).collect()
    expected = {"B": 30, "a": 270, "b": 700 / 3, "é": 0, None: 1400 / 3}
    assert {
        row.source: row.target for row in plan_rows if row.budget == 1
    } == pytest.approx(expected)
    assert all(
        (row.target, row.threshold) == (3 * sizes[row.source], 0)
        for row in plan_rows
        if row.budget == 10
    )


def test_thresholds_match_full_sort_and_samples_are_nested_across_budgets(spark):
    sources = ["hot"] * 8 + ["small", None]
    rows = [
        (doc_id, "w " * (1 + doc_id % 23), sources[doc_id % 10])
        for doc_id in range(30_000)
    ]
    measured_df = mixing.measure_documents(create_documents_df(spark, rows))
    plan_df = mixing.plan_mix(
        measured_df,
        mixing.assign_cyclic_weights(measured_df, (5, 2, 1)),
        budgets=(0.3, 1),
    )
    sorted_rows = measured_df.sort("draw").collect()
    previous_copies = Counter()
    for budget in (0.3, 1):
        report = {
            row.doc_id: row
            for row in mixing.build_mix_report(measured_df, plan_df, budget).collect()
        }
        for source in set(sources):
            source_rows = [
                report[row.doc_id] for row in sorted_rows if row.source == source
            ]
            full_epochs, remainder = divmod(
                source_rows[0].target, source_rows[0].source_size
            )
            cutoff_errors = [
                abs(total - remainder)
                for total in accumulate((row.size for row in source_rows), initial=0)
            ]
            assert abs(
                sum(row.taken for row in source_rows) - source_rows[0].target
            ) == pytest.approx(min(cutoff_errors))
            copies = [row.copies for row in source_rows]
            assert copies == sorted(copies, reverse=True) and set(copies) <= {
                full_epochs,
                full_epochs + 1,
            }
        assert previous_copies <= (
            previous_copies := Counter(
                {doc_id: row.copies for doc_id, row in report.items()}
            )
        )
    with pytest.raises(ValueError, match="no budget"):
        mixing.build_mix_report(measured_df, plan_df, 0.5)


def test_edge_case_rows_are_replicated_as_reported_without_shuffle(spark):
    rows = [
        (doc_id, text, [None, "a", "unweighted"][i % 3])
        for i, (doc_id, text) in enumerate(EDGE_CASE_ROWS)
    ]
    docs_df = create_documents_df(spark, rows).checkpoint()
    measured_df = mixing.measure_documents(docs_df)
    plan_df = mixing.plan_mix(
        measured_df,
        spark.createDataFrame(
            [(None, 1.0), ("a", 2.0)], "source string, weight double"
        ),
    )
    report = mixing.build_mix_report(measured_df, plan_df).collect()
    mixed_df = mixing.mix_documents(docs_df, plan_df)
    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    reported_copies = Counter(row.doc_id for row in report for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == reported_copies
    assert (
        mixed_df.columns == docs_df.columns
        and mixed_df.filter("source = 'unweighted'").isEmpty()
    )
    assert "hashpartitioning" not in physical_plan(
        mixed_df
    ) and "Sort" not in physical_plan(mixed_df)
