"""SQL equivalents of the ``lookups`` plans. Recursive CTEs track budget and cache row by row."""

from trendrank.plans.cleaning_sql import COUNTED_CTE, ENTRIES_CTE
from trendrank.plans.common_sql import (
    COUNTS,
    code_is_zero,
    json_kind,
    json_or_null,
    json_text,
    truncate,
)
from trendrank.schemas import COUNTERS

_DETAIL_COUNTER_EXPRS = ", ".join(
    f"CASE WHEN {json_kind('holder', f'.{name}')} = 'NUMBER'"
    f" THEN {truncate(json_text('holder', f'.{name}'))} END"
    for name in COUNTERS
)


def unpack_counts_sql(counts: str) -> str:
    """Return SQL that unpacks a list of the seven counters into one column each."""
    return ", ".join(
        f"{counts}[{i}] AS {name}_count" for i, name in enumerate(COUNTERS, start=1)
    )


def _overlay_counts_sql(counts: str, overrides: str, condition: str) -> str:
    merged = ", ".join(
        f"coalesce({overrides}[{i}], {counts}[{i}])" for i in range(1, 8)
    )
    return f"CASE WHEN {condition} THEN [{merged}] ELSE {counts} END"


def served(source: str, item_key: str) -> str:
    """Return SQL that left-joins each item in ``source`` to its latest unexpired cached response."""
    return f"""
    SELECT i.*, a.request_id, a.has_counters, a.offer,
        epoch_us(i.fetched_at) - epoch_us(a.requested_at) AS age_micros
    FROM {source} i LEFT JOIN (SELECT * FROM answers WHERE succeeded AND kind = 'view') a
        ON i.bvid = a.bvid AND a.requested_at <= i.fetched_at
        AND epoch_us(i.fetched_at) < epoch_us(a.requested_at) + 600000000
    QUALIFY row_number() OVER (
        PARTITION BY {item_key} ORDER BY a.requested_at DESC, a.request_id DESC) = 1"""


def enriched(
    listing_key: str, order_by: str, stat_join_keys: str = "round_id, bvid"
) -> str:
    """Return CTEs ending in ``enriched``: ``counted`` with zero-count items filled from details."""
    return f"""
    stat_answers AS (
        SELECT {stat_join_keys}, arg_max(offer, request_id) AS stat_offer
        FROM (SELECT *, requested_at AS fetched_at FROM answers)
        WHERE succeeded AND has_counters AND kind = 'stat' GROUP BY ALL),
    queue AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY {listing_key} ORDER BY {order_by}) AS turn,
            [{COUNTS}] AS listed
        FROM ({served("counted", f"{listing_key}, {order_by}")})
        LEFT JOIN stat_answers USING ({stat_join_keys})),
    spending AS (
        SELECT DISTINCT {listing_key}, 0::BIGINT AS turn, false AS used_stat, false AS used_view,
            20 AS budget_left, NULL::BIGINT[] AS counts
        FROM queue
        UNION ALL
        SELECT {listing_key}, turn, takes_stat, takes_view,
            budget_left - takes_stat::INT - takes_view::INT,
            {_overlay_counts_sql("after_stat", "offer", "takes_view")}
        FROM (
            SELECT q.{listing_key}, q.turn, s.budget_left, q.offer,
                list_sum(listed) = 0 AND s.budget_left > 0 AND stat_offer IS NOT NULL AS takes_stat,
                {_overlay_counts_sql("listed", "stat_offer", "takes_stat")} AS after_stat,
                list_sum(after_stat) = 0 AND s.budget_left > takes_stat::INT
                    AND coalesce(has_counters, false) AS takes_view
            FROM spending s JOIN queue q ON q.{listing_key} = s.{listing_key} AND q.turn = s.turn + 1)),
    enriched AS MATERIALIZED (
        SELECT * REPLACE ({unpack_counts_sql("counts")}) FROM queue JOIN spending USING ({listing_key}, turn))"""


DETAIL_RESPONSES_CTE = f"""answers AS MATERIALIZED (
    SELECT request_id, round_id, requested_at, kind, bvid, {code_is_zero("j")} AS succeeded,
        coalesce(len(json_keys(holder)) > 0, false) AS has_counters, [{_DETAIL_COUNTER_EXPRS}] AS offer
    FROM (
        SELECT *, {json_or_null("body")} AS j, CASE kind
            WHEN 'stat' THEN json_extract(j, '$.data')
            WHEN 'view' THEN json_extract(j, '$.data.stat') END AS holder
        FROM (SELECT DISTINCT * FROM detail_responses)))"""

CACHE_LOOKUP_CTE = f"""{ENTRIES_CTE}, {DETAIL_RESPONSES_CTE},
served AS ({served("(SELECT * FROM entries WHERE bvid IS NOT NULL)", "entry_id")})"""

DETAIL_COUNTERS = f"""
WITH {DETAIL_RESPONSES_CTE}
SELECT request_id, round_id, requested_at, kind, bvid, {unpack_counts_sql("offer")}
FROM answers WHERE succeeded AND has_counters"""

DETAIL_TTL_LOOKUP = f"""
WITH {CACHE_LOOKUP_CTE} SELECT entry_id, bvid, request_id, age_micros, has_counters FROM served"""

ENRICHMENT_BUDGET = f"""
WITH RECURSIVE {COUNTED_CTE}, {DETAIL_RESPONSES_CTE}, {enriched("listing_id", "pos, entry_id")}
SELECT entry_id, listing_id, used_stat, used_view, budget_left, {COUNTS} FROM enriched"""

DETAIL_CACHE_SAVINGS = f"""
WITH RECURSIVE {DETAIL_RESPONSES_CTE},
requests AS MATERIALIZED (
    SELECT request_id, bvid, succeeded, epoch_us(requested_at) AS made_at,
        row_number() OVER (PARTITION BY bvid ORDER BY requested_at, request_id) AS turn
    FROM answers WHERE kind = 'view' AND bvid IS NOT NULL),
walk AS (
    SELECT DISTINCT bvid, 0::BIGINT AS turn, NULL::BIGINT AS request_id, false AS cache_hit,
        NULL::BIGINT AS cached_id, NULL::BIGINT AS cached_at
    FROM requests
    UNION ALL
    SELECT r.bvid, r.turn, r.request_id, coalesce(made_at - cached_at < 600000000, false) AS is_hit,
        if(succeeded AND NOT is_hit, r.request_id, cached_id),
        if(succeeded AND NOT is_hit, made_at, cached_at)
    FROM walk w JOIN requests r ON r.bvid = w.bvid AND r.turn = w.turn + 1)
SELECT request_id, bvid, cache_hit, if(cache_hit, cached_id, NULL) AS served_by
FROM walk WHERE turn > 0"""
