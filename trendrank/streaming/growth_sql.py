"""Batch SQL equivalents of the ``growth`` streaming jobs."""

from trendrank.plans.common_sql import (
    DELTAS,
    GROWTH_CTE,
    HOUR_MICROS,
    WINDOW_ENDS,
    format_per_counter,
    growth_sql,
)

TIMELY_CTE = f"""timely AS (
    SELECT * FROM video_snapshots WHERE category <> '__MARKER__'
    AND epoch_us(arrived_at) - epoch_us(collect_time) BETWEEN 0 AND 25 * {HOUR_MICROS})"""

STREAM_DELTAS = (
    f"WITH {GROWTH_CTE} SELECT seq, bvid, round_id, category, {DELTAS} FROM grown"
)

STREAM_ORDERED_DELTAS = f"""
WITH {TIMELY_CTE}, accepted AS (
    SELECT *, epoch_us(collect_time) - max(epoch_us(collect_time)) OVER (
        PARTITION BY bvid ORDER BY arrived_at, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
    FROM timely QUALIFY gap IS NULL OR gap > 0)
SELECT seq, bvid, collect_time, coalesce(gap > 25 * {HOUR_MICROS}, true) AS starts_anew,
    {format_per_counter("if(starts_anew, coalesce({c}_count, 0), {c}_delta) AS {c}_delta")}
FROM ({growth_sql("accepted", "collect_time")})"""

STREAM_SLIDING_GROWTH = f"""
WITH {TIMELY_CTE}, copies AS (
    SELECT category, growth, moved, {WINDOW_ENDS} AS window_end
    FROM ({growth_sql("timely", "arrived_at, seq")}))
SELECT window_end, category, avg(growth) AS avg_growth, sum(moved)::BIGINT AS sum_delta,
    count(*) AS cnt
FROM copies GROUP BY window_end, category"""
