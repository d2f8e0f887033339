"""Reference SQL for the jobs in ``collector``."""

from trendrank.plans.cleaning_sql import IS_ZERO, aliased, counted, validate_sql
from trendrank.plans.common_sql import (
    COUNTS,
    NOW,
    IS_RETAINED,
    code_is_zero,
    format_per_counter,
    growth_sql,
    json_or_null,
    json_string,
    leaderboard_sql,
    period_start,
    score_at,
)
from trendrank.plans.lookups_sql import DETAIL_RESPONSES_CTE, enriched

PARSED_RESPONSES_CTE = f"""opened AS (
    SELECT *, {json_or_null("body")} AS envelope, {code_is_zero("envelope")} AS succeeded,
        CASE WHEN lower(fetch_mode) = 'hot' THEN json_extract(envelope, '$.data[*]')
            ELSE json_extract(envelope, '$.data.archives[*]') END AS elements
    FROM listing_responses)"""

_ITEMS_CTE = f"""{PARSED_RESPONSES_CTE}, items AS MATERIALIZED (
    SELECT *, {json_string("j", ".bvid")} AS bvid
    FROM (
        SELECT response_id, round_id, fetched_at, category,
            unnest(range(len(elements)))::INT AS pos, unnest(elements) AS j
        FROM opened JOIN categories USING (rid) WHERE succeeded)
    WHERE pos < 60)"""

_COUNTED_CTE = f"{_ITEMS_CTE}, counted AS MATERIALIZED ({counted('items')})"

VALID_ITEMS_CTE = f"""{_COUNTED_CTE}, aliased AS MATERIALIZED ({aliased("counted")}),
valid AS (SELECT *, fetched_at AS collect_time FROM ({validate_sql("aliased")}) WHERE reasons = [])"""

FEED_ITEMS = f"""
WITH {_ITEMS_CTE}
SELECT response_id, pos, round_id, fetched_at, category, bvid,
    {json_string("j", ".title")} AS title, coalesce(j::VARCHAR, 'null') AS item
FROM items"""


def published(round_ends_query: str) -> str:
    """Build a union of valid items and one marker per (``round_id``, ``closed_at``) input row."""
    return f"""
    WITH {VALID_ITEMS_CTE}
    SELECT round_id, response_id, pos, bvid, title, pubdate, category, duration, {COUNTS},
        0::BIGINT AS engagement, collect_time, NULL::VARCHAR AS marker
    FROM valid
    UNION ALL
    SELECT round_id, NULL, NULL, '__MARKER__-' || round_id, 'ROUND_END ' || round_id,
        make_timestamp(closed), '__MARKER__', 0, {format_per_counter("0")}, 0, make_timestamptz(closed),
        'ROUND_END'
    FROM (SELECT round_id, {period_start("closed_at", "1000000")} AS closed FROM ({round_ends_query}))"""


def repaired_snapshots_sql(stat_scope: str) -> str:
    """Build a query for items that are valid and have non-zero counters after all repairs."""
    return f"""
    WITH RECURSIVE {_COUNTED_CTE}, {DETAIL_RESPONSES_CTE}, {enriched("response_id", "pos", stat_scope)},
    aliased AS MATERIALIZED ({aliased("enriched")})
    SELECT response_id, pos, round_id, bvid, title, pubdate, category, duration, {COUNTS},
        fetched_at AS collect_time,
        CASE WHEN repaired THEN 'alias' WHEN used_view THEN 'view' WHEN used_stat THEN 'stat'
            ELSE 'none' END AS repaired_by
    FROM ({validate_sql("aliased")}) WHERE reasons = [] AND NOT {IS_ZERO}"""


COLLECT_SNAPSHOTS = published(
    "SELECT round_id, max(fetched_at) AS closed_at FROM listing_responses GROUP BY round_id"
)

COLLECT_ENRICHED_SNAPSHOTS = repaired_snapshots_sql("round_id, bvid")

RESPONSES_TO_LEADERBOARD = f"""
WITH {VALID_ITEMS_CTE},
retained AS (SELECT * FROM valid WHERE {IS_RETAINED}),
scored AS (
    SELECT *, {score_at(NOW)} AS score
    FROM ({growth_sql("retained", "collect_time, response_id, pos")}))
{leaderboard_sql("scored")}"""

ASSIGN_ROUNDS = """
SELECT response_id, round_id, dense_rank() OVER (ORDER BY poll_time) AS assigned_round,
    count(DISTINCT poll_time) OVER (PARTITION BY round_id) > 1 AS round_reused
FROM listing_responses"""
