"""Batch SQL equivalents of the ``rankings`` streaming jobs."""

from trendrank.plans.common_sql import (
    GROWTH_CTE,
    NOW,
    USABLE_SNAPSHOTS_CTE,
    VIDEO_RANK,
    format_per_counter,
    exact_mean,
    growth_sql,
    leaderboard_sql,
    score_at,
)
from trendrank.plans.topic_sql import BACKFILL_ROUND_RANKINGS, SCORED_MESSAGES_CTE

STREAM_CATEGORY_LEADERBOARD = BACKFILL_ROUND_RANKINGS

STREAM_TOP_VIDEOS = f"""
WITH {SCORED_MESSAGES_CTE}
SELECT round_id, category, {VIDEO_RANK} AS rn, seq, bvid, title, score
FROM scored QUALIFY rn <= 3"""

_FIRST_SIGHTINGS_COUNT_SQL = (
    ", count(*) FILTER (first_sighting AND view_saved IS NULL) AS first_sightings"
)

RESUME_FROM_SAVED_COUNTERS = f"""
WITH {USABLE_SNAPSHOTS_CTE}, resumed AS (
    SELECT used.*, {format_per_counter("saved.{c}_count AS {c}_saved")}
    FROM used LEFT JOIN saved_counters saved USING (bvid)),
scored AS (SELECT *, {score_at(NOW)} AS score FROM ({growth_sql("resumed", start="{c}_saved, 0")}))
{leaderboard_sql("scored", extra=_FIRST_SIGHTINGS_COUNT_SQL)}"""

STREAM_CLOSED_ROUNDS = f"""
WITH {GROWTH_CTE}, closings AS (
    SELECT round_id, min(seq) AS marker_seq FROM video_snapshots
    WHERE category = '__MARKER__' GROUP BY round_id),
totals AS (
    SELECT round_id, category, marker_seq, {exact_mean("sum(growth)", "count(*)")} AS avg_growth,
        sum(moved)::BIGINT AS sum_delta, count(*) AS cnt
    FROM grown JOIN closings USING (round_id) WHERE seq < marker_seq GROUP BY ALL)
SELECT round_id, category, marker_seq,
    row_number() OVER (PARTITION BY round_id ORDER BY avg_growth DESC, category)::INT AS place,
    avg_growth, sum_delta, cnt
FROM totals"""
