"""DuckDB SQL that clusters near duplicates by comparing all pairs that share a shingle."""

SHINGLE_COMPONENTS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, row_number() OVER () AS nth,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, nth,
           list_distinct([array_to_string(words[i:i + 2], ' ')
                          FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]) AS own
    FROM texts
), entries AS (
    SELECT nth, len(own) AS size, unnest(own) AS shingle FROM sets
), links AS (
    SELECT a.nth, b.nth AS other
    FROM entries AS a JOIN entries AS b ON a.shingle = b.shingle AND a.nth != b.nth
    GROUP BY a.nth, b.nth, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached(nth, found) AS (
    SELECT nth, doc_id FROM sets
    UNION SELECT other, found FROM reached JOIN links USING (nth)
)
SELECT doc_id, len(own) AS n_shingles,
       (SELECT min(found) FROM reached WHERE reached.nth = sets.nth) AS component_id,
       (SELECT count(*) FROM links WHERE links.nth = sets.nth) AS n_links
FROM sets
"""
