"""Plain SQL equivalent of ``listing_order``, with one CTE per PageRank iteration."""

from trendrank.plans.cleaning_sql import ENTRIES_CTE


def _iteration_sql(iteration: int) -> str:
    prev_cte = f"pass_{iteration - 1}"
    return f"""pass_{iteration} AS MATERIALIZED (
    SELECT bvid, 0.15 / n + 0.85 * (coalesce(received, 0)
        + (SELECT coalesce(sum(standing), 0) FROM {prev_cte} ANTI JOIN votes USING (bvid)) / n)
        AS standing
    FROM videos LEFT JOIN (
        SELECT target AS bvid, sum(standing / given) AS received
        FROM votes JOIN {prev_cte} USING (bvid) GROUP BY target) USING (bvid))"""


LISTING_ORDER_RANK = f"""
WITH {ENTRIES_CTE}, listed AS MATERIALIZED (
    SELECT bvid, lag(bvid) OVER (PARTITION BY listing_id ORDER BY pos, entry_id) AS target
    FROM entries WHERE bvid IS NOT NULL),
videos AS MATERIALIZED (SELECT bvid, count(*) OVER () AS n FROM listed GROUP BY bvid),
votes AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY bvid) AS given FROM listed WHERE bvid <> target),
pass_0 AS (SELECT bvid, 1 / n AS standing FROM videos),
{", ".join(_iteration_sql(iteration) for iteration in range(1, 21))}
SELECT bvid, (SELECT count(*) FROM votes WHERE target = pass_20.bvid) AS votes_received, standing
FROM pass_20"""
