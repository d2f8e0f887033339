"""SQL equivalents of the ``trending`` plans."""

from trendrank.plans.common_sql import (
    DELTAS,
    GROWTH_CTE,
    NOW,
    IS_RETAINED,
    SCORED_CTE,
    VIDEO_RANK,
    hours_until,
    leaderboard_sql,
)

_LATEST_ROUND_CTE = f"""{SCORED_CTE},
newest AS (SELECT * FROM scored WHERE {IS_RETAINED} QUALIFY round_id = max(round_id) OVER ()),
board AS ({leaderboard_sql("newest")}),
best AS (SELECT *, {VIDEO_RANK} AS rn FROM newest QUALIFY rn <= 3)"""

LATEST_ROUND_LEADERBOARD = f"""
WITH {_LATEST_ROUND_CTE} SELECT category, round_id, place, avg_score, sum_delta, cnt FROM board"""

LATEST_ROUND_TOP_VIDEOS = f"""
WITH {_LATEST_ROUND_CTE} SELECT category, rn, round_id, seq, bvid, title, score FROM best"""

TRENDING_REPORT_LINES = f"""
WITH {_LATEST_ROUND_CTE}, lines(section, category, nth, report_line) AS (
    SELECT DISTINCT 0, '', 0, '[轮次' || round_id || '] 分类分数对比:' FROM board
    UNION ALL
    SELECT 1, '', place, '  TOP' || place || ' ' || category
        || ' avg_score=' || avg_score::VARCHAR::DECIMAL(38, 4)
        || ' sum_delta=' || sum_delta || ' cnt=' || cnt
    FROM board
    UNION ALL
    SELECT DISTINCT 2, '', 0, '[轮次' || round_id || '] 每个分区 Top3 视频:' FROM board
    UNION ALL
    SELECT 3, category, 0, '  分类: ' || category FROM board
    UNION ALL
    SELECT 3, category, rn, '    #' || rn || ' bvid=' || bvid
        || ' title=' || left(coalesce(title, ''), 40) || ' score=' || score::VARCHAR::DECIMAL(38, 4)
    FROM best)
SELECT row_number() OVER (ORDER BY section, category, nth)::INT AS line_no, report_line
FROM lines"""

COUNTER_DELTAS = f"""
WITH {GROWTH_CTE} SELECT seq, bvid, round_id, category, first_sighting, {DELTAS} FROM grown"""

TREND_SCORES = f"""
WITH {SCORED_CTE}
SELECT seq, bvid, round_id, category, growth::DOUBLE AS growth,
    pow(2.71828, -0.05 * {hours_until(NOW)}) AS decay_factor, score, {VIDEO_RANK} AS rn
FROM scored WHERE {IS_RETAINED}"""
