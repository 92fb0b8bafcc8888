"""Naive DuckDB reference SQL for the queries. Assumes ids are unique in each table."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_EXPR = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

DEDUPLICATED_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS line_no FROM split
),
keyed AS (
    SELECT *, regexp_replace({_LOWERCASE_TEXT_EXPR}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (
    SELECT *, coalesce(doc_id != keeper, false) AS dropped FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""


def _build_similar_groups_sql(shingle_words: int, threshold_percent: int) -> str:
    return f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - {shingle_words - 1}, 1) + 1),
        lambda i: array_to_string(words[i:i + {shingle_words - 1}], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= {threshold_percent} * (a.n + b.n - shared.n)
),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


NEAR_DUPLICATE_GROUPS = _build_similar_groups_sql(5, 75)

MINHASH_DUPLICATES = (
    f"SELECT *, doc_id = component_id AS kept FROM ({_build_similar_groups_sql(2, 80)})"
)

BENCHMARK_OVERLAPS = f"""
WITH items AS (
    SELECT CAST(item_id AS VARCHAR) AS item, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, {_ALPHANUMERIC_PATTERN}) AS words
    FROM benchmark
),
windows AS (
    SELECT item, least(len(words), 10) AS n, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1), lambda i: array_to_string(words[i:i + 9], ' ')
    )) AS phrase
    FROM items WHERE len(words) > 0
),
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, {_ALPHANUMERIC_PATTERN}) AS words FROM documents),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start, unnest(list_transform(
        range(1, len(words) - n + 2), lambda i: array_to_string(words[i:i + n - 1], ' ')
    )) AS phrase
    FROM split, (SELECT DISTINCT n FROM windows)
),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + n)) AS place
    FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY 1, 2
"""

DEDUPLICATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, {_NON_WHITESPACE_PATTERN}) AS parts FROM documents),
words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place, len(parts) AS n
    FROM split
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS passage
    FROM words
),
ranked AS (
    SELECT *, place + 19 <= n
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS late
    FROM windows
),
judged AS (
    SELECT *, bool_or(late) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM ranked
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
