"""Tests comparing the exact columns of the corpus queries with DuckDB results on the sample tables."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from parlane.llm import queries, queries_sql
from parlane.llm.corpus import SCHEMAS
from tests.comparison import assert_same_tables

SQL_BY_QUERY = {
    queries.lattice_likelihood: queries_sql.WORD_BASELINE,
    queries.likelihood_ratio_filter: queries_sql.QUALITY_MEASURES,
    queries.minhash_duplicates: queries_sql.NEAR_DUPLICATE_DOCUMENTS,
    queries.source_mix: queries_sql.SOURCE_SIZES,
    queries.embedding_duplicates: queries_sql.NEAR_DUPLICATE_VECTORS,
    queries.secret_findings: queries_sql.SECRET_RULE_COUNTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    assert len(expected)
    assert_same_tables(
        query(spark, sample_dir).select(expected.column_names).toArrow(), expected
    )
