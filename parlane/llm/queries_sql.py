"""DuckDB reference SQL for the results that the corpus queries compute exactly. Assumes tables with unique ids."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_TEXT_SQL = "coalesce(text, '')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WORDS_SQL = f"regexp_extract_all({_TEXT_SQL}, {_WORD_PATTERN})"
_LOWER_WORDS_SQL = f"regexp_extract_all(translate({_TEXT_SQL}, '{ascii_uppercase}', '{ascii_lowercase}'), {_WORD_PATTERN})"

# Connected components: map each linked id to its smallest reachable id. links(id, other) must hold both directions.
_COMPONENTS_CTE = """
reach(id, other) AS (
    FROM links UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
),
components AS (SELECT id, min(other) AS smallest FROM reach GROUP BY id)"""

# DuckDB has no CRC-32 function, so compute the checksum of the id's decimal string bit by bit.
_ID_BITS = "flatten([[(ascii(digit)::BIGINT >> i) & 1 FOR i IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')])"
_CRC_STEP = f"lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * {0xEDB88320})"
_ID_CRC = f"xor(list_reduce({_ID_BITS}, {_CRC_STEP}, {0xFFFFFFFF}), {0xFFFFFFFF})"

WORD_BASELINE = f"""
WITH folded AS (SELECT doc_id, text, {_ID_CRC} % 5 = 1 AS held_out FROM documents),
tokens AS (SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS_SQL}, '')) AS token FROM folded),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(n)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 0.5) / (train_tokens + 0.5 * (n_distinct + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

QUALITY_MEASURES = f"""
WITH split AS (
    SELECT doc_id, {_TEXT_SQL} AS text, {_WORDS_SQL} AS words,
        [line FOR line IN string_split({_TEXT_SQL}, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER in_text || ' ' || lead(word, 2) OVER in_text AS three_words
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (FROM windows WHERE three_words IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three_words) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(text) - length(regexp_replace(text, {_WORD_PATTERN}, '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five_words AS shingle
    FROM placed WINDOW five_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links(id, other) AS (
    SELECT a.doc_id, b.doc_id FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),{_COMPONENTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles,
    coalesce(smallest, doc_id) AS component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id) LEFT JOIN components ON id = doc_id
"""

NEAR_DUPLICATE_VECTORS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
links(id, other) AS (
    SELECT a.vec_id, b.vec_id FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
),{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
    coalesce(smallest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""

SOURCE_SIZES = f"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents)
"""

SECRET_RULE_COUNTS = f"""
SELECT doc_id,
    len([
        secret FOR secret IN regexp_extract_all(
            {_TEXT_SQL}, '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1
        ) IF length(secret) >= 6
    ]) AS n_assign,
    len([secret FOR secret IN regexp_extract_all({_TEXT_SQL}, 'AKIA[A-Z0-9]+') IF length(secret) >= 20]) AS n_access,
    len([secret FOR secret IN regexp_extract_all({_TEXT_SQL}, '[0-9a-f]+') IF length(secret) >= 24]) AS n_hex
FROM documents
"""
