"""Batch SQL equivalent of the ``late_data`` streaming job."""

from trendrank.plans.common_sql import HOUR_MICROS, TRIGGER_TIME

STREAM_LATE_DATA = f"""
WITH judged AS (
    SELECT *, {TRIGGER_TIME} AS trigger_time, CASE
        WHEN collect_time IS NULL THEN 'no_time'
        WHEN epoch_us(trigger_time) - epoch_us(collect_time) > 24 * {HOUR_MICROS} THEN 'expired'
        WHEN category IS NULL THEN 'no_category'
        WHEN round_id IS NULL THEN 'no_round' END AS fault
    FROM video_snapshots WHERE category IS DISTINCT FROM '__MARKER__')
SELECT seq, trigger_time, bvid, round_id, coalesce(fault, 'older_round') AS reason
FROM judged
QUALIFY fault IS NOT NULL
    OR round_id < max(round_id) FILTER (fault IS NULL) OVER (PARTITION BY trigger_time)"""
