"""Batch SQL equivalent of the ``history`` streaming job."""

from trendrank.plans.common_sql import HOUR_MICROS
from trendrank.plans.topic_sql import DECODED_CTE, ISO_TIME_PATTERN, ISO_ZONE_PATTERN

STREAM_SNAPSHOT_HISTORY = f"""
WITH {DECODED_CTE}
SELECT * EXCLUDE (malformed) REPLACE (CASE
    WHEN regexp_full_match(pubdate, '{ISO_TIME_PATTERN}') THEN TRY_CAST(pubdate AS TIMESTAMP)
    WHEN regexp_full_match(pubdate, '{ISO_TIME_PATTERN}{ISO_ZONE_PATTERN}')
        THEN make_timestamp(epoch_us(TRY_CAST(pubdate AS TIMESTAMPTZ)) + 8 * {HOUR_MICROS})
    END AS pubdate)
FROM decoded WHERE bvid IS NOT NULL"""
