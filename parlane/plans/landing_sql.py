"""Reference DuckDB SQL for validating ``landing``, implemented with per-line and per-cell logic."""

from __future__ import annotations

from collections.abc import Iterable

from parlane.functions.text import NULL_TOKENS
from parlane.layouts import BOND, FEEDS
from parlane.plans.views_sql import RUN_WINDOWS, strict_date_sql


def string_list_literal(words: Iterable[str]) -> str:
    return "[" + ", ".join(f"'{word}'" for word in words) + "]"


def split_lines_sql(content: str) -> str:
    return rf"if({content} = '', [], string_split_regex(regexp_replace({content}, '\r?\n\z', ''), '\r?\n'))"


def split_cells_sql(line: str) -> str:
    """Return SQL that splits a CSV line into a list of cells, or yields null if the line is malformed."""
    cell_pattern = ' *("(?:[^"]|"")*"|[^", ][^,]*|)'
    return f"""
        CASE WHEN regexp_full_match({line}, '{cell_pattern}(,{cell_pattern})*') AND len(string_split({line}, '"')) % 2 = 1
        THEN list_transform(regexp_extract_all({line} || ',', '{cell_pattern},', 1),
                            lambda c: if(starts_with(c, '"'), replace(c[2:-2], '""', '"'), c)) END"""


def missing(cell: str) -> str:
    return f"(coalesce({cell}, '') IN {string_list_literal(['', *NULL_TOKENS])})"


def number(cell: str) -> str:
    is_numeric = rf"regexp_full_match({cell}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"if({is_numeric} AND abs(try_cast({cell} AS DOUBLE)) < 1e18, try_cast({cell} AS DOUBLE), NULL)"


def parse_row_date_sql(cell: str) -> str:
    date_exprs = (
        strict_date_sql(f"trim({cell}, ' ')", fmt)
        for fmt in ("%Y%m%d", "%m/%d/%Y", "%Y-%m-%d")
    )
    return f"coalesce({', '.join(date_exprs)})"


BOND_HEADINGS = string_list_literal(BOND.headings)

FIELDS = "SELECT * FROM (VALUES {}) t(feed, place, column_name, is_numeric, required)".format(
    ", ".join(
        f"('{feed.name}', {position}, '{field.heading}', {field.is_numeric}, {field.required})"
        for feed in FEEDS
        for position, field in enumerate(feed.fields, 1)
    )
)

ROUTED_FILES = f"""
SELECT *,
       regexp_extract(file_path, '[^/]*$') AS file_name,
       CASE WHEN NOT (contains(file_path, '.csv') OR contains(file_path, '.txt')) THEN NULL
            WHEN contains(file_path, 'bondedge') THEN 'bond'
            WHEN contains(file_path, 'bloomberg') THEN 'price' END AS feed,
       CASE feed WHEN 'bond' THEN split_part(split_part(file_name, '.', 1), 'r', 2)[1:8]
                 WHEN 'price' THEN '20' || string_split(replace(file_name, '.txt', ''), '.')[-2] END AS digits,
       {strict_date_sql("digits", "%Y%m%d")} AS file_dt,
       CASE feed WHEN 'bond' THEN 'BDE' WHEN 'price' THEN 'BBG' END
           || if(contains(file_path, 'manual'), '-X', '') AS inv_source_cd
FROM landing_files
"""

FILE_ROUTING = (
    f"SELECT file_id, feed, file_name, file_dt, inv_source_cd FROM ({ROUTED_FILES})"
)

FILE_LINE_ROLES = f"""
WITH lines AS (
    SELECT file_id, feed, len(pieces) AS line_count,
           unnest(pieces) AS line_text, generate_subscripts(pieces, 1)::INT AS line_no
    FROM (SELECT *, {split_lines_sql("content")} AS pieces FROM ({ROUTED_FILES}) WHERE feed IS NOT NULL)
)
SELECT file_id, line_no,
       CASE WHEN line_no = line_count THEN 'footer'
            WHEN feed = 'bond' AND line_no <= 7 THEN 'banner'
            WHEN feed = 'price' AND line_no = 1 THEN 'header'
            WHEN feed = 'bond'
                 AND line_no = min(if(line_no > 7 AND trim(line_text, ' ') <> '', line_no, NULL)) OVER of_file
            THEN 'header'
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            ELSE 'data' END AS role,
       line_text
FROM lines WINDOW of_file AS (PARTITION BY file_id)
"""

# Shared CTEs for the files, their parsed lines and cells, and their validation results.
PARSED = f"""
files AS ({ROUTED_FILES}),
lines AS (SELECT *, {split_cells_sql("line_text")} AS cells FROM ({FILE_LINE_ROLES})),
headers AS (SELECT file_id, cells AS header FROM lines WHERE role = 'header'),
data_lines AS (
    SELECT lines.*, feed, file_dt, header, feed = 'price' OR coalesce(header = {BOND_HEADINGS}, false) AS known_columns
    FROM lines JOIN files USING (file_id) JOIN headers USING (file_id) WHERE role = 'data'
),
data_cells AS (
    SELECT file_id, line_no, file_dt, fields.*, cells[place] AS cell, {missing("cell")} AS is_missing,
           if(feed = 'bond', replace(cell, ',', ''), cell) AS digits, {number("digits")} AS value
    FROM data_lines JOIN ({FIELDS}) fields USING (feed) WHERE known_columns AND cells IS NOT NULL
),
faults AS (
    SELECT file_id, line_no,
           CASE WHEN cells IS NULL THEN 'open_quote'
                WHEN len(cells) > if(feed = 'bond', 26, 9) THEN 'too_many_cells'
                WHEN bad_column IS NOT NULL THEN 'not_a_number'
                WHEN lacking_column IS NOT NULL THEN 'missing_required' END AS fault,
           CASE fault WHEN 'not_a_number' THEN bad_column
                      WHEN 'missing_required' THEN lacking_column END AS column_name,
           line_text
    FROM data_lines LEFT JOIN (
        SELECT file_id, line_no,
               arg_min(column_name, place) FILTER (is_numeric AND NOT is_missing AND value IS NULL) AS bad_column,
               arg_min(column_name, place) FILTER (required AND is_missing) AS lacking_column
        FROM data_cells GROUP BY ALL
    ) USING (file_id, line_no)
    WHERE known_columns AND fault IS NOT NULL
),
banners AS (
    SELECT file_id, replace(split_part(line_text, ',', 2), ' ', '') AS field,
           {strict_date_sql("field", "%m/%d/%Y")} AS banner_dt
    FROM lines WHERE line_no = 3
),
bond_verdicts AS (
    SELECT file_id, file_dt, banner_dt, expected_dt, coalesce(line_count, 0) AS data_lines,
           CASE WHEN header IS NULL OR ragged OR file_id IN (SELECT file_id FROM faults) THEN 'unreadable'
                WHEN expected_dt IS NULL THEN 'no_expected_date'
                WHEN banner_dt IS DISTINCT FROM expected_dt THEN 'date_mismatch'
                WHEN line_count IS NULL THEN 'empty'
                WHEN len(header) <> 26 THEN 'column_count'
                WHEN header <> {BOND_HEADINGS} THEN 'column_names'
                ELSE 'accepted' END AS verdict
    FROM files
    LEFT JOIN headers USING (file_id)
    LEFT JOIN banners USING (file_id)
    LEFT JOIN (
        SELECT file_id, count(*) AS line_count, bool_or(cells IS NULL OR len(cells) > len(header)) AS ragged
        FROM data_lines GROUP BY ALL
    ) USING (file_id)
    LEFT JOIN ({RUN_WINDOWS}) ON run_dt = file_dt
    WHERE feed = 'bond'
),
price_verdicts AS (
    SELECT file_id, file_dt, first_row_dt, coalesce(line_count, 0) AS data_lines,
           CASE WHEN file_id IN (SELECT file_id FROM faults WHERE fault <> 'missing_required') THEN 'unreadable'
                WHEN line_count IS NULL THEN 'empty'
                WHEN file_id IN (SELECT file_id FROM faults) THEN 'missing_text'
                WHEN file_dt = first_row_dt THEN 'accepted'
                ELSE 'date_mismatch' END AS verdict
    FROM files LEFT JOIN (
        SELECT file_id, count(*) AS line_count, first({parse_row_date_sql("cells[3]")} ORDER BY line_no) AS first_row_dt
        FROM data_lines GROUP BY ALL
    ) USING (file_id)
    WHERE feed = 'price'
),
judged AS (
    SELECT files.*, banner_dt, data_lines, verdict
    FROM files LEFT JOIN (FROM bond_verdicts UNION ALL BY NAME FROM price_verdicts) USING (file_id)
)
"""

BOND_FILE_VERDICTS = f"WITH {PARSED} SELECT * FROM bond_verdicts"

PRICE_FILE_VERDICTS = f"WITH {PARSED} SELECT * FROM price_verdicts"

FAULTY_LINE_QUARANTINE = f"WITH {PARSED} SELECT * FROM faults"

BOND_HEADER_DRIFT = f"""
WITH {PARSED},
names AS (
    SELECT DISTINCT file_id, header, unnest(list_concat(header, {BOND_HEADINGS})) AS column_name
    FROM headers JOIN files USING (file_id) WHERE feed = 'bond' AND header IS NOT NULL
),
places AS (
    SELECT *, list_position({BOND_HEADINGS}, column_name) AS expected_pos,
           list_position(header, column_name) AS found_pos
    FROM names
)
SELECT file_id, column_name,
       CASE WHEN found_pos IS NULL THEN 'missing'
            WHEN expected_pos IS NULL THEN 'unexpected'
            WHEN len(list_filter(header, lambda name: name = column_name)) > 1 THEN 'repeated'
            WHEN found_pos <> expected_pos THEN 'moved' END AS change,
       expected_pos, found_pos
FROM places WHERE change IS NOT NULL
"""

PRICE_DATE_STRAYS = f"""
WITH {PARSED}
SELECT file_id, file_dt, count(*) AS data_lines,
       count(*) FILTER (row_dt <> file_dt) AS other_date_lines, count(*) FILTER (row_dt IS NULL) AS no_date_lines,
       min(row_dt) AS min_row_dt, max(row_dt) AS max_row_dt
FROM (SELECT *, {parse_row_date_sql("cells[3]")} AS row_dt FROM data_lines)
WHERE file_id IN (SELECT file_id FROM price_verdicts WHERE verdict = 'accepted')
GROUP BY ALL HAVING other_date_lines + no_date_lines > 0
"""

FEED_CELL_PROFILE = f"""
WITH {PARSED}
SELECT feed, file_dt, column_name, count(*) AS line_count, count(*) FILTER (is_missing) AS missing_cells,
       if(is_numeric, count(*) FILTER (NOT is_missing AND value IS NULL), NULL) AS bad_numbers,
       min(value) FILTER (is_numeric) AS min_value, max(value) FILTER (is_numeric) AS max_value
FROM data_cells WHERE file_dt IS NOT NULL GROUP BY feed, file_dt, column_name, is_numeric
"""

REDELIVERY_CHANGES = f"""
WITH {PARSED},
pairs AS (
    SELECT file_id, lag(file_id) OVER drops AS previous_file_id, content = lag(content) OVER drops AS identical
    FROM files WHERE feed IS NOT NULL
    WINDOW drops AS (PARTITION BY feed, file_name ORDER BY arrived_ts, file_id)
    QUALIFY previous_file_id IS NOT NULL
),
new_lines AS (SELECT file_id, line_text FROM pairs JOIN data_lines USING (file_id)),
old_lines AS (SELECT pairs.file_id, line_text FROM pairs JOIN data_lines ON data_lines.file_id = previous_file_id),
added AS (FROM new_lines EXCEPT ALL FROM old_lines),
removed AS (FROM old_lines EXCEPT ALL FROM new_lines)
SELECT *, (SELECT count(*) FROM added WHERE file_id = pairs.file_id) AS lines_added,
          (SELECT count(*) FROM removed WHERE file_id = pairs.file_id) AS lines_removed
FROM pairs
"""

FEED_TIMELINESS = f"""
WITH {PARSED},
names AS (
    SELECT feed, file_dt, file_name, count(*) AS drops, min(arrived_ts) FILTER (verdict = 'accepted') AS ready_ts
    FROM judged WHERE file_dt IS NOT NULL GROUP BY ALL
)
SELECT feed, file_dt, sum(drops)::BIGINT AS drop_count, count(*) AS name_count,
       count(*) - count(ready_ts) AS never_accepted, min(ready_ts) AS first_ready_ts,
       list(ready_ts ORDER BY ready_ts NULLS LAST)[(count(ready_ts) + 1) // 2] AS median_ready_ts,
       max(ready_ts) AS last_ready_ts
FROM names GROUP BY ALL
"""

OPEN_REJECTIONS = f"""
WITH {PARSED}
SELECT feed, file_name, arrived_ts, file_id, verdict,
       count(*) FILTER (verdict <> 'accepted') OVER drops AS rejected_drops,
       last_value(if(verdict = 'accepted', file_id, NULL) IGNORE NULLS) OVER drops AS stored_file_id
FROM judged WINDOW drops AS (PARTITION BY feed, file_name ORDER BY arrived_ts, file_id)
QUALIFY verdict <> 'accepted' AND lead(file_id) OVER drops IS NULL
"""

ARRIVAL_EVENT_DECODING = """
WITH records AS (
    SELECT event_id, event_ts, if(json_valid(payload), payload, NULL)::JSON -> '$.Records[0].s3' AS record
    FROM (SELECT DISTINCT * FROM arrival_events)
),
fields AS (
    SELECT *,
           if(json_type(record, '$.bucket.name') = 'VARCHAR', record ->> '$.bucket.name', NULL) AS name,
           if(json_type(record, '$.object.key') = 'VARCHAR', record ->> '$.object.key', NULL) AS encoded,
           regexp_extract_all(replace(encoded, '+', ' '), '(?s)(?:%[0-9a-fA-F]{2})+|.') AS pieces,
           array_to_string([coalesce(try(url_decode(piece)), chr(65533)) FOR piece IN pieces], '') AS path,
           if(json_type(record, '$.object.size') LIKE '%BIGINT',
              try_cast(record ->> '$.object.size' AS BIGINT), NULL) AS size,
           coalesce(name <> '' AND path <> '', false) AS usable
    FROM records
)
SELECT event_id, event_ts, if(usable, 'ok', 'unusable') AS status, if(usable, name, NULL) AS bucket,
       if(usable, path, NULL) AS file_path, if(usable, size, NULL) AS size_bytes
FROM fields
"""

ARRIVAL_RECONCILIATION = f"""
SELECT file_path, coalesce(files, 0) AS file_count, coalesce(events, 0) AS event_count,
       CASE WHEN events IS NULL THEN 'never_announced' WHEN files IS NULL THEN 'no_file'
            WHEN events < files THEN 'too_few_notices' ELSE 'too_many_notices' END AS finding
FROM (SELECT file_path, count(*) AS files FROM landing_files GROUP BY ALL)
FULL JOIN (SELECT file_path, count(*) AS events FROM ({ARRIVAL_EVENT_DECODING}) WHERE status = 'ok' GROUP BY ALL)
USING (file_path)
WHERE files IS DISTINCT FROM events
"""
