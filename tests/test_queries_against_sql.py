"""Compare every named query that has an exact result with its DuckDB reference SQL, on typical and edge-case data."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial

import pytest

from parlane.cli import discover_queries
from parlane.plans import (
    analytics_sql,
    exports_sql,
    feed_health_sql,
    landing_sql,
    loads_sql,
    views_sql,
)
from tests.comparison import (
    assert_matches_sql,
    assert_same_tables,
    physical_plan,
    sql_table,
)

MAX_CONCURRENT_QUERIES = 4
QUERIES = discover_queries()
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        landing_sql,
        loads_sql,
        views_sql,
        exports_sql,
        feed_health_sql,
        analytics_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
} | {"adhoc_sql_on_views": views_sql.DELIVERY_OVERVIEW}

# These columns vary between runs, so they are covered by the job tests instead.
NONDETERMINISTIC_COLUMNS = {
    "headed_bond_load": ["load_ts"],
    "headed_price_load": ["load_ts"],
    "combined_load_and_export": ["load_ts"],
    "export_audit_log": ["output_process_ts", "output_file_path"],
    "check_results_log": ["message"],
}


@pytest.fixture(scope="module")
def result_of(spark):
    """Yield a function that returns a query's result as a DataFrame and an Arrow table.

    Small Spark jobs leave most cores idle, so upcoming queries are prefetched concurrently.
    """

    def run_query(name, data_dir):
        result = QUERIES[name](spark, data_dir).drop(
            *NONDETERMINISTIC_COLUMNS.get(name, [])
        )
        return result, result.toArrow()

    def get_result(name, data_dir):
        names = list(STATEMENTS)
        return [
            submit(query, data_dir)
            for query in names[names.index(name) :][:MAX_CONCURRENT_QUERIES]
        ][0].result()

    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        submit = cache(partial(pool.submit, run_query))
        yield get_result


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(result_of, data_dir, name):
    result, arrow_table = result_of(name, data_dir)
    assert_same_tables(arrow_table, sql_table(data_dir, STATEMENTS[name]))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", physical_plan(result)
    )


@pytest.mark.parametrize(
    "name",
    [
        "faulty_line_quarantine",
        "publish_feed_tables",
        "check_results_log",
        "landing_to_delivery",
    ],
)
def test_rerun_into_same_folder_is_idempotent(spark, awkward_dir, tmp_path, name):
    QUERIES[name](spark, awkward_dir, str(tmp_path))
    result = QUERIES[name](spark, awkward_dir, str(tmp_path)).drop(
        *NONDETERMINISTIC_COLUMNS.get(name, [])
    )
    assert_matches_sql(result, awkward_dir, STATEMENTS[name])
