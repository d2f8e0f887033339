"""SQL equivalents of the ``upkeep`` plans."""

from trendrank.plans.common_sql import (
    COUNTS,
    IS_RETAINED,
    USABLE_SNAPSHOTS_CTE,
    format_per_counter,
)

UPSERT_SAVED_COUNTERS = f"""
WITH {USABLE_SNAPSHOTS_CTE}
SELECT bvid, collect_time AS saved_at, {format_per_counter("coalesce({c}_count, 0) AS {c}_count")},
    if(bvid IN (SELECT bvid FROM saved_counters), 'updated', 'inserted') AS outcome
FROM used QUALIFY seq = max(seq) OVER (PARTITION BY bvid)
UNION ALL
SELECT bvid, saved_at, {COUNTS}, 'kept' FROM saved_counters ANTI JOIN used USING (bvid)"""

COMPACT_ROUND_SNAPSHOTS = f"""
WITH {USABLE_SNAPSHOTS_CTE}
SELECT round_id, category, bvid, seq, collect_time, title, {COUNTS} FROM used
QUALIFY row_number() OVER (
    PARTITION BY round_id, category, bvid ORDER BY collect_time DESC, seq) = 1"""

EXPIRE_OLD_SNAPSHOTS = f"""
SELECT seq, bvid, round_id, category, collect_time FROM video_snapshots WHERE {IS_RETAINED}"""
