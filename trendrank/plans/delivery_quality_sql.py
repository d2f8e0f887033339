"""Reference SQL for the jobs in ``delivery_quality``."""

from trendrank.plans.common_sql import (
    HOUR_MICROS,
    MINUTE_MICROS,
    USABLE_SNAPSHOTS_CTE,
    format_per_counter,
    period_start,
)

ROUND_TOTALS = f"""
WITH {USABLE_SNAPSHOTS_CTE}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY bvid ORDER BY round_id, seq) AS nth FROM used)
SELECT round_id, category, count(*) AS total_raw, count(*) FILTER (nth = 1) AS sent
FROM numbered GROUP BY round_id, ROLLUP (category)"""

ROUND_COMPLETENESS = f"""
WITH audited AS (
    SELECT *, category <> '__MARKER__' AS is_data,
        category IN (SELECT category FROM categories) AS is_polled,
        min(seq) FILTER (category = '__MARKER__') OVER (PARTITION BY round_id) AS marker_seq
    FROM video_snapshots WHERE round_id IS NOT NULL),
rounds AS (
    SELECT round_id, count(*) FILTER (NOT is_data) AS markers,
        count(*) FILTER (is_data) AS data_rows,
        (SELECT count(DISTINCT category) FROM categories)
            - count(DISTINCT category) FILTER (is_data AND is_polled) AS missing_categories,
        count(*) FILTER (is_data AND seq > marker_seq) AS after_marker,
        count(DISTINCT {period_start("arrived_at", MINUTE_MICROS)}) FILTER (is_data) AS arrival_minutes
    FROM audited GROUP BY round_id)
SELECT *, markers > 0 AND missing_categories = 0 AS is_complete FROM rounds"""

ARRIVAL_LAG_PROFILE = f"""
WITH {USABLE_SNAPSHOTS_CTE}, lagged AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(collect_time) AS delay,
        max(round_id) OVER (ORDER BY seq) AS newest
    FROM used)
SELECT make_timestamptz({period_start("arrived_at", HOUR_MICROS)}) AS arrival_hour,
    count(*) AS snapshots, count(*) FILTER (delay < 0) AS from_future,
    count(*) FILTER (delay > 5 * {MINUTE_MICROS}) AS over_5_minutes,
    count(*) FILTER (delay > 24 * {HOUR_MICROS}) AS over_24_hours,
    count(*) FILTER (delay > 25 * {HOUR_MICROS}) AS over_25_hours,
    max(delay) AS max_lag_micros, count(*) FILTER (round_id < newest) AS behind_newer_round
FROM lagged GROUP BY arrival_hour"""

_COUNTER_SELECT_TEMPLATE = (
    "SELECT seq, bvid, collect_time, '{c}' AS counter_name, {c}_count AS n FROM used"
)

COUNTER_REGRESSIONS = f"""
WITH {USABLE_SNAPSHOTS_CTE}, counters AS ({format_per_counter(_COUNTER_SELECT_TEMPLATE, " UNION ALL ")})
SELECT seq, counter_name, bvid, lag(seq) OVER earlier AS previous_seq,
    lag(coalesce(n, 0)) OVER earlier - coalesce(n, 0) AS fall,
    CASE WHEN n IS NULL THEN 'missing'
        WHEN collect_time < lag(collect_time) OVER earlier THEN 'out_of_order'
        ELSE 'decrease' END AS cause
FROM counters WINDOW earlier AS (PARTITION BY bvid, counter_name ORDER BY seq)
QUALIFY fall > 0"""
