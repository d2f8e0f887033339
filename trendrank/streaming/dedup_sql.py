"""Batch SQL equivalents of the ``dedup`` jobs, evaluated over the full input."""

from trendrank.plans.common_sql import HOUR_MICROS

STREAM_FIRST_SEEN = """
SELECT bvid, seq, round_id, category, title, collect_time, view_count
FROM video_snapshots WHERE category <> '__MARKER__'
QUALIFY seq = min(seq) OVER (PARTITION BY bvid)"""

STREAM_DROP_REDELIVERIES = f"""
SELECT seq, arrived_at, payload FROM topic_messages m
WHERE NOT EXISTS (
    SELECT 1 FROM topic_messages earlier
    WHERE earlier.payload = m.payload AND (earlier.arrived_at, earlier.seq) < (m.arrived_at, m.seq)
    AND epoch_us(m.arrived_at) - epoch_us(earlier.arrived_at) <= 24 * {HOUR_MICROS})"""
