"""Brute-force DuckDB SQL reference implementations of two of the corpus queries."""

_LOWER_A_TO_Z = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _words_sql(pattern: str) -> str:
    return f"coalesce(regexp_extract_all({_LOWER_A_TO_Z}, '{pattern}'), [])"


NEAR_DUPLICATES = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, {_words_sql(r"[^\x20\x09-\x0D]+")} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w), 2)), lambda i: array_to_string(w[i:i + 1], ' '))) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM common
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 80 * (a.n + b.n - common.n)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON links.one = reach.other)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BENCHMARK_OVERLAP = f"""
WITH
words AS (SELECT doc_id, {_words_sql(_ALPHANUMERIC)} AS w FROM documents),
items AS (SELECT item_id, {_words_sql(_ALPHANUMERIC)} AS w, least(len(w), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest(list_transform(
        range(1, len(w) - n + 2), lambda i: array_to_string(w[i:i + n - 1], ' '))) AS ngram
    FROM items WHERE n > 0),
runs AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS start, unnest(list_transform(
        range(1, len(w) - n + 2), lambda i: array_to_string(w[i:i + n - 1], ' '))) AS ngram
    FROM words, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word
    FROM runs JOIN windows USING (n, ngram)),
tallies AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM words LEFT JOIN tallies USING (doc_id)
"""
