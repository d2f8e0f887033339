"""Batch SQL equivalents of the ``collector`` jobs, evaluated over the full input."""

from trendrank.plans.cleaning_sql import IS_ZERO
from trendrank.plans.collector_sql import (
    VALID_ITEMS_CTE,
    published,
    repaired_snapshots_sql,
)
from trendrank.plans.common_sql import COUNTS

_POLL_CLOSE_EVENTS = """
SELECT p.round_id, p.poll_time, min(r.response_id) AS closed_by,
    arg_min(r.fetched_at, r.response_id) AS closed_at
FROM (SELECT round_id, poll_time, min(response_id) AS began FROM listing_responses GROUP BY ALL) p
JOIN (SELECT *, rid IN (SELECT rid FROM categories QUALIFY ord = max(ord) OVER ()) AS is_final
        FROM listing_responses) r
    ON r.round_id = p.round_id AND r.poll_time = p.poll_time AND r.is_final
    OR r.response_id > p.began AND r.poll_time > p.poll_time
GROUP BY ALL"""

STREAM_COLLECT_SNAPSHOTS = f"""
SELECT bvid, title, pubdate, category, duration, {COUNTS}, collect_time, round_id, response_id, pos,
    marker
FROM ({published(_POLL_CLOSE_EVENTS)})"""

STREAM_COLLECT_NEW_VIDEOS = f"""
WITH {VALID_ITEMS_CTE}
SELECT bvid, title, pubdate, category, duration, {COUNTS}, collect_time, round_id, response_id, pos
FROM valid WHERE NOT {IS_ZERO}
QUALIFY row_number() OVER (PARTITION BY bvid ORDER BY response_id, pos) = 1"""

STREAM_COLLECTOR_TALLIES = f"""
WITH {VALID_ITEMS_CTE},
seen AS (
    SELECT response_id, count(*) FILTER (NOT {IS_ZERO}) AS nonzero,
        count(*) FILTER ({IS_ZERO}) AS zero
    FROM aliased WHERE json_type(j) = 'OBJECT' GROUP BY response_id),
passed AS (
    SELECT response_id, count(*) AS raw, count(*) FILTER (nth = 1) AS new
    FROM (
        SELECT response_id, row_number() OVER (PARTITION BY bvid ORDER BY response_id, pos) AS nth
        FROM valid WHERE NOT {IS_ZERO})
    GROUP BY response_id),
running AS (
    SELECT *, sum(nonzero) OVER so_far AS nonzero_so_far, sum(zero) OVER so_far AS zero_so_far
    FROM listing_responses JOIN categories USING (rid)
    LEFT JOIN seen USING (response_id) LEFT JOIN passed USING (response_id)
    WINDOW so_far AS (PARTITION BY category ORDER BY response_id))
SELECT round_id, poll_time, category,
    coalesce(sum(nonzero), 0)::BIGINT AS nonzero_items,
    coalesce(sum(zero), 0)::BIGINT AS zero_items,
    coalesce(sum(raw), 0)::BIGINT AS total_raw,
    coalesce(sum(new), 0)::BIGINT AS sent,
    coalesce(max(nonzero_so_far), 0)::BIGINT AS nonzero_total,
    coalesce(max(zero_so_far), 0)::BIGINT AS zero_total,
    closed_by
FROM running LEFT JOIN ({_POLL_CLOSE_EVENTS}) USING (round_id, poll_time)
GROUP BY ALL"""

STREAM_COLLECT_ENRICHED_SNAPSHOTS = repaired_snapshots_sql("round_id, bvid, fetched_at")
