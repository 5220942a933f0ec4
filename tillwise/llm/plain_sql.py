"""Naive DuckDB reference implementations of the queries that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), item_starts AS (
    SELECT id, words, least(len(words), 10) AS n, unnest(range(greatest(len(words) - 9, 1))) AS i
    FROM split WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT DISTINCT id AS item_id, n, array_to_string(words[i + 1:i + n], ' ') AS passage
    FROM item_starts
), sized AS (
    SELECT id, words, unnest((SELECT list(DISTINCT n) FROM item_windows)) AS n
    FROM split WHERE NOT is_item
), document_windows AS (
    SELECT id, unnest(range(len(words) - n + 1)) AS i,
           unnest([array_to_string(words[i + 1:i + n], ' ') FOR i IN range(len(words) - n + 1)])
               AS passage
    FROM sized
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(i, i + n)) AS word
          FROM document_windows JOIN item_windows USING (passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
      FROM documents)
WINDOW same AS (PARTITION BY content)
"""
