"""Reference DuckDB SQL for validating ``loads``. Run timestamp columns are excluded."""

from __future__ import annotations

from collections.abc import Callable

from parlane.layouts import BOND, PRICE, Feed, Field
from parlane.plans.landing_sql import (
    BOND_HEADINGS,
    PARSED,
    split_cells_sql,
    split_lines_sql,
    missing,
    number,
    parse_row_date_sql,
)
from parlane.plans.views_sql import strict_date_sql

_WHITE_SPACE = " || ".join(
    f"chr({code})" for code in range(0x3001) if chr(code).isspace()
)


def _parse_number_sql(feed: Feed, cell: str) -> str:
    return number(f"replace({cell}, ',', '')" if feed is BOND else cell)


def _clean_cell_sql(feed: Feed, field: Field, cell: str) -> str:
    cleaned = f"upper(trim({cell}, {_WHITE_SPACE}))"
    return {
        "string": f"CASE WHEN {missing(cell)} THEN NULL WHEN {cleaned} IN ('NULL', 'N/A') THEN '' ELSE {cleaned} END",
        "date": parse_row_date_sql(cell),
        "double": _parse_number_sql(feed, cell),
        "bigint": f"coalesce(trunc({_parse_number_sql(feed, cell)})::BIGINT, 0)",
    }[field.type]


def _lenient(feed: Feed, field: Field, cell: str) -> str:
    if field.name == "pricing_dt":
        return "stored.file_dt"
    return (
        _parse_number_sql(feed, cell)
        if field.is_numeric or field.name == "accrual_amt"
        else f"nullif({cell}, '')"
    )


def _stored_rows_sql(
    feed: Feed,
    passes: str,
    source_code: str,
    parse_cell: Callable[[Feed, Field, str], str],
) -> str:
    column_exprs = {
        "inv_source_cd": source_code,
        "inv_source_file_nm": "file_name",
        "pricing_dt": "banner_dt",
        "inv_source_file_path_txt": "file_path",
        "load_ts": "date_trunc('second', timezone('America/New_York', timezone('UTC', arrived_ts)))",
    } | {
        field.name: parse_cell(feed, field, f"cells[{position}]")
        for position, field in enumerate(feed.fields, 1)
    }
    return f"""
        WITH {PARSED},
        stored AS (
            FROM judged WHERE feed = '{feed.name}' AND {passes}
            QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_ts DESC, file_id DESC) = 1
        )
        SELECT {", ".join(f"{column_exprs[name]} AS {name}" for name in feed.stored_columns)}
        FROM stored JOIN data_lines USING (file_id) WHERE cells IS NOT NULL
    """


def _merge_sql(feed: Feed, new_rows_sql: str) -> str:
    return f"""
        WITH new_rows AS ({new_rows_sql})
        FROM new_rows UNION ALL
        FROM {feed.table} WHERE inv_source_file_nm NOT IN (SELECT inv_source_file_nm FROM new_rows)
    """


def _cell_by_heading_sql(field: Field) -> str:
    return f"cells[list_position(header, '{field.heading}')]"


def _extract_text_sql(field: Field) -> str:
    cell = _cell_by_heading_sql(field)
    value_expr = (
        strict_date_sql(cell, "%Y-%m-%d")
        if field.type == "date"
        else f"nullif({cell}, '')"
    )
    return f"{value_expr} AS {field.name}"


def _conform_field_sql(field: Field) -> str:
    value_expr = _clean_cell_sql(BOND, field, _cell_by_heading_sql(field))
    return f"if(list_contains(header, '{field.heading}'), {value_expr}, NULL) AS {field.name}"


INGEST_BOND_FILES = _stored_rows_sql(
    BOND, "verdict = 'accepted'", "inv_source_cd", _clean_cell_sql
)

INGEST_PRICE_FILES = _stored_rows_sql(
    PRICE, "verdict = 'accepted'", "inv_source_cd", _clean_cell_sql
)

MERGE_BOND_REDELIVERIES = _merge_sql(BOND, INGEST_BOND_FILES)

MERGE_PRICE_REDELIVERIES = _merge_sql(PRICE, INGEST_PRICE_FILES)

LENIENT_BOND_INGEST = _stored_rows_sql(
    BOND,
    "file_id IN (SELECT file_id FROM bond_verdicts WHERE banner_dt = expected_dt)",
    "'BDE'",
    _lenient,
)

LENIENT_PRICE_INGEST = _stored_rows_sql(PRICE, "file_dt IS NOT NULL", "'BBG'", _lenient)

EXTRACT_LINES = f"""
SELECT extract_id, line_no, {split_cells_sql("first_line")} AS header, {split_cells_sql("line_text")} AS cells,
       CASE WHEN file_path ILIKE '%bondedge%' THEN 'bond' WHEN file_path ILIKE '%bloomberg%' THEN 'price' END AS feed
FROM (
    SELECT extract_id, file_path, pieces[1] AS first_line,
           unnest(pieces) AS line_text, generate_subscripts(pieces, 1)::INT AS line_no
    FROM (SELECT *, {split_lines_sql("content")} AS pieces FROM headed_extracts)
)
WHERE line_no > 1 AND trim(line_text, ' ') <> '' AND cells IS NOT NULL
"""

HEADED_BOND_LOAD = f"""
SELECT extract_id, {", ".join(map(_extract_text_sql, BOND.fields))}, 'BDE' AS inv_source_cd
FROM ({EXTRACT_LINES}) WHERE feed = 'bond' AND header = {BOND_HEADINGS}
"""

HEADED_PRICE_LOAD = f"""
SELECT extract_id, {", ".join(map(_extract_text_sql, PRICE.fields))}, 'BBG' AS inv_source_cd
FROM ({EXTRACT_LINES}) WHERE feed = 'price'
"""

CONFORM_DRIFTED_EXTRACTS = f"""
SELECT extract_id, line_no, {", ".join(map(_conform_field_sql, BOND.fields))} FROM ({EXTRACT_LINES}) WHERE feed = 'bond'
"""

BOTH_FEEDS = """
SELECT 'bond' AS feed, * FROM bond_analytics UNION ALL BY NAME SELECT 'price' AS feed, * FROM security_prices
"""

PUBLISH_FEED_TABLES = f"""
SELECT feed, pricing_dt, count(*) AS row_count, count(*) FILTER (inv_source_cd LIKE '%-X') AS manual_rows,
       count(DISTINCT inv_source_file_nm) AS file_count, count(DISTINCT load_ts) AS load_count,
       max(load_ts) AS last_load_ts
FROM ({BOTH_FEEDS}) GROUP BY ALL
"""

COMPACT_PRICE_HISTORY = """
SELECT pricing_dt, count(*) FILTER (live) AS live_rows, count(*) FILTER (NOT live) AS archived_rows,
       count(DISTINCT load_ts) FILTER (live) AS live_loads
FROM (
    SELECT *,
           pricing_dt IS NULL OR load_ts = max(load_ts) OVER (PARTITION BY pricing_dt, portfolio_id, cusip_id) AS live
    FROM security_prices
)
GROUP BY ALL
"""
