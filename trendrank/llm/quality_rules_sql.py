"""The quality metrics and rules in plain DuckDB SQL, applying every rule to every document."""

QUALITY_CASCADE = r"""
WITH texts AS (
    SELECT doc_id, row_number() OVER () AS nth, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), phrases AS (
    SELECT nth, unnest(range(1, len(words) - 1)) AS start,
           unnest([array_to_string(words[i:i + 2], ' ')
                   FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM texts
), repeats AS (
    SELECT nth, count(DISTINCT place) AS covered
    FROM (SELECT nth, unnest(range(start, start + 3)) AS place
          FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY nth, phrase) > 1))
    GROUP BY nth
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
           length(regexp_replace(body, '[^\p{L}\p{M}]+', '', 'g')) AS n_letters,
           length(regexp_replace(body, '[^\p{Lu}]+', '', 'g')) AS n_capitals,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (nth)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 10 * n_symbols <= n_words AND 2 * n_dup_lines <= n_lines
           AND word_chars BETWEEN 2 * n_words AND 16 * n_words
           AND 2 * n_letters >= word_chars AND 2 * n_capitals <= word_chars AS kept
FROM measured
"""
