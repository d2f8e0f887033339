"""SQL equivalents of the ``videos`` plans."""

from trendrank.plans.common_sql import (
    GROWTH_CTE,
    HOUR_MICROS,
    STEPS_CTE,
    USABLE_SNAPSHOTS_CTE,
    period_start,
)

VIDEO_SUMMARY = f"""
WITH {USABLE_SNAPSHOTS_CTE}, mains AS (
    SELECT bvid, category AS main_category FROM used GROUP BY bvid, category
    QUALIFY row_number() OVER (
        PARTITION BY bvid ORDER BY count(DISTINCT round_id) DESC, category) = 1)
SELECT bvid, last(title ORDER BY collect_time, seq) FILTER (title IS NOT NULL) AS title,
    min(pubdate) AS pubdate, main_category, min(collect_time) AS first_seen,
    max(collect_time) AS last_seen, count(*) AS snapshots, count(DISTINCT round_id) AS rounds,
    count(DISTINCT category) AS category_count,
    last(view_count ORDER BY collect_time, seq) FILTER (view_count IS NOT NULL) AS last_views,
    last_views - first(view_count ORDER BY collect_time, seq) FILTER (view_count IS NOT NULL)
        AS view_gain
FROM used JOIN mains USING (bvid) GROUP BY bvid, main_category"""

TITLE_HISTORY = f"""
WITH {USABLE_SNAPSHOTS_CTE}, titled AS (
    SELECT *, title IS DISTINCT FROM lag(title) OVER (PARTITION BY bvid ORDER BY collect_time, seq)
        AS is_change
    FROM used WHERE title IS NOT NULL),
numbered AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY bvid ORDER BY collect_time, seq)::INT
        AS version_no
    FROM titled)
SELECT bvid, version_no, title, min(collect_time) AS valid_from,
    lead(min(collect_time)) OVER (PARTITION BY bvid ORDER BY version_no) AS valid_to,
    count(*) AS snapshots
FROM numbered GROUP BY bvid, version_no, title"""

HOURLY_VIEW_SERIES = f"""
WITH {USABLE_SNAPSHOTS_CTE}, points AS (
    SELECT bvid, collect_time, epoch_us(collect_time) AS t, arg_max(view_count, seq) AS n
    FROM used WHERE view_count IS NOT NULL GROUP BY ALL),
marks AS (
    SELECT bvid, unnest(generate_series({period_start("min(collect_time)", HOUR_MICROS)}, max(t), {HOUR_MICROS}))
        AS mark
    FROM points GROUP BY bvid)
SELECT m.bvid, make_timestamptz(mark) AS hour_mark, a.n AS last_views,
    a.n + if(a.t = mark, 0, (b.n - a.n) * ((mark - a.t) / (b.t - a.t))) AS interpolated_views
FROM marks m
ASOF JOIN points a ON m.bvid = a.bvid AND mark >= a.t
ASOF JOIN points b ON m.bvid = b.bvid AND mark <= b.t"""

TRAILING_HOUR_GAINS = f"""
WITH {GROWTH_CTE}
SELECT seq, bvid, collect_time, count(*) OVER past_hour AS hour_snapshots,
    sum(if(first_sighting, 0, growth)) OVER past_hour::DOUBLE AS hour_growth
FROM grown WINDOW past_hour AS (
    PARTITION BY bvid ORDER BY epoch_us(collect_time)
    RANGE BETWEEN {HOUR_MICROS} - 1 PRECEDING AND CURRENT ROW)"""

VIEW_SPIKE_ALERTS = f"""
WITH {STEPS_CTE}
SELECT bvid, round_id, category, view_gain, median(view_gain::DOUBLE) OVER recent AS baseline
FROM steps
WINDOW recent AS (PARTITION BY bvid ORDER BY round_id ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 3 AND view_gain >= 100 AND view_gain > 5 * baseline"""
