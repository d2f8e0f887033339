"""Batch SQL equivalent of the ``sessions`` streaming job."""

from trendrank.plans.common_sql import MINUTE_MICROS
from trendrank.streaming.growth_sql import TIMELY_CTE

STREAM_LISTING_SESSIONS = f"""
WITH {TIMELY_CTE}, gaps AS (
    SELECT *, epoch_us(collect_time)
        - lag(epoch_us(collect_time)) OVER (PARTITION BY bvid ORDER BY collect_time, seq) AS gap
    FROM timely),
numbered AS (
    SELECT *, count(*) FILTER (gap > 15 * {MINUTE_MICROS})
        OVER (PARTITION BY bvid ORDER BY collect_time, seq) AS session_no
    FROM gaps)
SELECT bvid, min(collect_time) AS first_seen, max(collect_time) AS last_seen,
    count(*) AS snapshots, max(view_count) - min(view_count) AS view_range
FROM numbered GROUP BY bvid, session_no"""
