"""Compute benchmark overlap in plain DuckDB SQL by enumerating and joining all word n-grams."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS nth,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), items AS (
    SELECT id, words, least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT DISTINCT id AS item_id, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM items, unnest(range(1, len(words) - width + 2)) AS starts(start)
), phrases AS (
    SELECT nth, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT nth, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS listed
    FROM (SELECT nth, item_id, unnest(range(start, start + width)) AS place
          FROM phrases JOIN windows USING (phrase))
    GROUP BY nth
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (nth)
WHERE NOT is_item
"""
