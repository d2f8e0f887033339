"""Reference SQL for the jobs in ``categories``."""

from trendrank.plans.common_sql import (
    GROWTH_CTE,
    HOUR_MICROS,
    LATEST_CTE,
    STEPS_CTE,
    USABLE_SNAPSHOTS_CTE,
    format_per_counter,
)

GROWTH_ROLLUP = f"""
WITH {GROWTH_CTE}, measured AS (
    SELECT *, make_timestamp(epoch_us(collect_time) + 8 * {HOUR_MICROS}) AS wall,
        wall::DATE AS local_day, hour(wall)::INT AS local_hour
    FROM grown WHERE NOT first_sighting)
SELECT local_day, local_hour, category, count(*) AS snapshots, count(DISTINCT bvid) AS videos,
    {format_per_counter("sum({c}_delta)::BIGINT AS {c}_delta")}
FROM measured GROUP BY ROLLUP (local_day, local_hour), ROLLUP (category) HAVING snapshots > 0"""

LISTING_CHURN = f"""
WITH {USABLE_SNAPSHOTS_CTE}, listings AS (
    SELECT round_id, category, list(DISTINCT bvid) AS videos FROM used GROUP BY ALL),
compared AS (
    SELECT *, lag(round_id) OVER earlier AS previous_round,
        lag(videos, 1, []) OVER earlier AS previous,
        coalesce(flatten(list(videos) OVER (
            earlier ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS ever
    FROM listings WINDOW earlier AS (PARTITION BY category ORDER BY round_id))
SELECT round_id, category, previous_round, len(videos) AS listed,
    len(list_intersect(videos, previous)) AS stayed,
    listed - len(list_intersect(videos, ever)) AS entered, listed - stayed - entered AS returned,
    len(previous) - stayed AS departed
FROM compared"""

CATEGORY_OVERLAP = f"""
WITH {USABLE_SNAPSHOTS_CTE},
seen AS (SELECT bvid, category, list(DISTINCT round_id) AS rounds FROM used GROUP BY ALL),
sized AS (SELECT *, count(*) OVER (PARTITION BY category) AS videos FROM seen)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS shared_videos,
    count(*) FILTER (list_has_any(a.rounds, b.rounds)) AS same_round_videos,
    shared_videos / (max(a.videos) + max(b.videos) - shared_videos) AS jaccard
FROM sized a JOIN sized b ON a.bvid = b.bvid AND a.category < b.category
GROUP BY a.category, b.category"""

GROWTH_BY_VIDEO_AGE = f"""
WITH {STEPS_CTE}
SELECT category,
    list_max(list_filter([0, 1, 6, 24, 72, 168, 720], lambda bound: bound <= age))
        AS age_from_hours,
    count(*) AS steps, count(DISTINCT bvid) AS videos, avg(view_gain / step_hours) AS avg_rate,
    median(view_gain / step_hours) AS median_rate
FROM steps WHERE age >= 0 GROUP BY category, age_from_hours"""

ENGAGEMENT_BY_DURATION = f"""
WITH {LATEST_CTE}
SELECT * EXCLUDE (view_rate) FROM (
    SELECT category, CASE
        WHEN coalesce(duration, 0) <= 0 THEN 'unknown' WHEN duration < 60 THEN 'short'
        WHEN duration < 600 THEN 'medium' WHEN duration < 3600 THEN 'long'
        ELSE 'very_long' END AS duration_band,
        count(*) AS videos, sum(view_count)::BIGINT AS total_views,
        {format_per_counter("sum({c}_count) / nullif(total_views, 0) AS {c}_rate")}
    FROM latest GROUP BY category, duration_band)"""
