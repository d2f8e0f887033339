"""SQL equivalents of the ``ingest_quality`` plans."""

from trendrank.plans.cleaning_sql import (
    ALIASED_CTE,
    ENTRIES_CTE,
    IS_ZERO,
    VALIDATED_CTE,
)
from trendrank.plans.collector_sql import PARSED_RESPONSES_CTE
from trendrank.plans.common_sql import json_kind


def _outcome_counts_sql(*outcomes: str) -> str:
    return ", ".join(
        f"count(*) FILTER (outcome = '{name}') AS {name}" for name in outcomes
    )


ZERO_TALLY = f"""
WITH {ALIASED_CTE}, tallied AS (
    SELECT round_id AS counted_in, category, ord, {IS_ZERO} AS is_zero
    FROM aliased JOIN categories USING (rid) WHERE pos < 60 AND {json_kind("j")} = 'OBJECT')
SELECT round_id, category, ord,
    count(*) FILTER (NOT is_zero AND counted_in = round_id) AS nonzero_items,
    count(*) FILTER (is_zero AND counted_in = round_id) AS zero_items,
    count(*) FILTER (NOT is_zero) AS nonzero_total, count(*) FILTER (is_zero) AS zero_total
FROM (SELECT DISTINCT round_id FROM listing_entries) JOIN tallied ON counted_in <= round_id
GROUP BY round_id, category, ord"""

RESPONSE_HEALTH = f"""
WITH {PARSED_RESPONSES_CTE}, ended AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'no_body'
        WHEN {json_kind("envelope")} <> 'OBJECT' THEN 'unparsable'
        WHEN NOT succeeded THEN 'bad_code'
        WHEN len(elements) = 0 THEN 'no_items'
        ELSE 'with_items' END AS outcome,
        if(outcome = 'with_items', len(elements), 0) AS listed
    FROM opened LEFT JOIN categories USING (rid))
SELECT round_id, rid, category, count(*) AS responses,
    {_outcome_counts_sql("no_body", "unparsable", "bad_code", "no_items", "with_items")},
    sum(least(listed, 60))::BIGINT AS items_taken,
    sum(greatest(listed - 60, 0))::BIGINT AS items_cut
FROM ended GROUP BY round_id, rid, category"""

INGEST_FUNNEL = f"""
WITH {VALIDATED_CTE}, ended AS (
    SELECT *, CASE
        WHEN category IS NULL THEN 'unknown_category'
        WHEN pos >= 60 THEN 'over_limit'
        WHEN {json_kind("j")} <> 'OBJECT' THEN 'unreadable'
        WHEN {IS_ZERO} THEN 'dropped_zero'
        WHEN reasons <> [] THEN 'rejected'
        ELSE 'published' END AS outcome
    FROM validated LEFT JOIN categories USING (rid))
SELECT round_id, rid, category, count(*) AS entries,
    {_outcome_counts_sql("unknown_category", "over_limit", "unreadable")},
    {_outcome_counts_sql("dropped_zero", "rejected", "published")}
FROM ended GROUP BY round_id, rid, category"""

ENTRY_FIELD_CENSUS = f"""
WITH {ENTRIES_CTE}, objects AS (
    SELECT fetched_at, 'item' AS holder, j FROM entries
    UNION ALL
    SELECT fetched_at, 'stat', json_extract(j, '$.stat') FROM entries)
SELECT holder AS parent, field.key AS field_name,
    lower(replace(regexp_replace(field.type, '.*INT|DOUBLE', 'number'), 'VARCHAR', 'string'))
        AS json_type,
    count(*) AS entries, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM objects, json_each(j) field
WHERE {json_kind("j")} = 'OBJECT'
GROUP BY ALL"""
