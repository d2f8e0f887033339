"""SQL equivalents of the ``rankings`` plans."""

from trendrank.plans.common_sql import (
    AGE_HOURS,
    GROWTH_CTE,
    LATEST_CTE,
    NOW,
    SCORED_CTE,
    VIDEO_RANK,
    WINDOW_ENDS,
    format_per_counter,
    exact_mean,
    growth_sql,
    hours_until,
    leaderboard_sql,
    score_at,
    weighted,
)

SLIDING_CATEGORY_SCORES = f"""
WITH {GROWTH_CTE},
copies AS (SELECT category, collect_time, growth, moved, {WINDOW_ENDS} AS window_end FROM grown),
scored AS (SELECT *, {score_at("window_end")} AS score FROM copies)
{leaderboard_sql("scored", "window_end")}"""

HALF_LIFE_VIDEO_HEAT = f"""
WITH {GROWTH_CTE}
SELECT bvid, arg_max(category, seq) AS category, count(*) AS snapshots,
    sum(growth)::DOUBLE AS total_growth,
    sum(growth::DOUBLE * pow(0.5, {hours_until(NOW)} / 6)) AS heat
FROM grown GROUP BY bvid"""

BLENDED_VIDEO_SCORES = f"""
WITH {LATEST_CTE}
SELECT bvid, seq, category, view_count, {weighted("count")}::DOUBLE AS weighted,
    if(view_count = 0, 0, weighted / view_count) AS per_view,
    0.4 * ln(1 + view_count) + 0.4 * ln(1 + weighted) + 0.2 * per_view AS blended_score
FROM latest"""

CATEGORY_MOMENTUM = f"""
WITH {GROWTH_CTE}, board AS (
    SELECT round_id, category, {exact_mean("sum(growth)", "count(*)")} AS avg_growth,
        row_number() OVER (PARTITION BY round_id ORDER BY avg_growth DESC, category)::INT AS place
    FROM grown GROUP BY round_id, category)
SELECT *, lag(place) OVER earlier - place AS places_gained,
    CASE WHEN lag(avg_growth) OVER earlier <> 0 THEN least(0.5, greatest(-0.5,
        (avg_growth - lag(avg_growth) OVER earlier) / abs(lag(avg_growth) OVER earlier)))
    END AS momentum
FROM board WINDOW earlier AS (PARTITION BY category ORDER BY round_id)"""

FRESH_TOP_VIDEOS = f"""
WITH {SCORED_CTE}
SELECT round_id, category, {VIDEO_RANK} AS rn, seq, bvid, {AGE_HOURS} AS age_hours, score
FROM scored WHERE age_hours BETWEEN 0 AND 720 QUALIFY rn <= 3"""

QUIET_ROUND_GATE = f"""
WITH {GROWTH_CTE},
cells AS (SELECT round_id, category, count(*) AS n, sum(moved) AS moved FROM grown GROUP BY ALL)
SELECT round_id, coalesce(sum(n), 0)::BIGINT AS snapshots,
    coalesce(sum(moved), 0)::BIGINT AS sum_delta, count(*) FILTER (moved <> 0) AS active_categories,
    active_categories >= 2 AND sum_delta >= 10 AS publishable
FROM (SELECT DISTINCT round_id FROM video_snapshots WHERE round_id IS NOT NULL)
LEFT JOIN cells USING (round_id)
GROUP BY round_id"""

PROFILE_LEADERBOARDS = f"""
WITH {GROWTH_CTE}, means AS (
    SELECT profile_name, round_id, category, avg(
        ({format_per_counter("{c}_weight::DECIMAL(16, 8) * {c}_delta", " + ")})::DOUBLE
        * pow(2.71828, -decay_lambda * {hours_until(NOW)})) AS avg_score
    FROM grown, score_profiles GROUP BY ALL)
SELECT profile_name, round_id, category, row_number() OVER (
    PARTITION BY profile_name, round_id ORDER BY avg_score DESC, category)::INT AS place, avg_score
FROM means"""

ORGANIC_GROWTH_LEADERBOARD = f"""
WITH {GROWTH_CTE}, totals AS (
    SELECT round_id, category, count(*) FILTER (NOT first_sighting) AS measured_rows,
        {exact_mean("sum(growth) FILTER (NOT first_sighting)", "measured_rows")} AS avg_growth,
        count(*) FILTER (first_sighting) AS first_sightings,
        coalesce(sum(growth) FILTER (first_sighting), 0)::DOUBLE AS first_growth
    FROM grown GROUP BY round_id, category)
SELECT round_id, category, row_number() OVER (
        PARTITION BY round_id ORDER BY avg_growth DESC NULLS LAST, category)::INT AS place,
    avg_growth, measured_rows, first_sightings, first_growth
FROM totals"""

CROSS_LISTING_CREDIT = f"""
WITH {GROWTH_CTE}, own AS (SELECT seq, growth AS own FROM ({growth_sql("used", keys="bvid, category")}))
SELECT round_id, category, sum(growth)::DOUBLE AS shared_growth, sum(own.own)::DOUBLE AS own_growth,
    count(*) FILTER (growth <> own.own) AS differing_rows
FROM grown JOIN own USING (seq) GROUP BY round_id, category"""

TOP_VIDEO_STREAKS = f"""
WITH {SCORED_CTE},
best AS (SELECT *, {VIDEO_RANK} AS rn FROM scored QUALIFY rn <= 3),
runs AS (
    SELECT *, round_id - dense_rank() OVER (PARTITION BY category, bvid ORDER BY round_id) AS run
    FROM best)
SELECT category, bvid, min(round_id) AS first_round, max(round_id) AS last_round,
    last_round - first_round + 1 AS rounds, min(rn) AS best_rn
FROM runs GROUP BY category, bvid, run"""
