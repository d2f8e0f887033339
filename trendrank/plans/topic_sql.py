"""SQL equivalents of the ``topic`` plans."""

from trendrank.plans.common_sql import (
    HOUR_MICROS,
    NOW,
    IS_RETAINED,
    TRIGGER_TIME,
    IS_USABLE,
    format_per_counter,
    growth_sql,
    json_kind,
    json_or_null,
    json_text,
    leaderboard_sql,
    score_at,
)
from trendrank.schemas import MESSAGE_SCHEMA, get_column_name

ISO_TIME_PATTERN = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d([.]\d+)?"
ISO_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def _field_sql(name: str, dtype: str) -> str:
    text = json_text("j", f".{name}")
    if dtype == "bigint":
        return f"CASE WHEN json_type(j, '$.{name}') LIKE '%INT' THEN TRY_CAST({text} AS BIGINT) END"
    if name == "collect_time":
        return f"""TRY_CAST(CASE
            WHEN regexp_full_match({text}, '{ISO_TIME_PATTERN}') THEN {text} || 'Z'
            WHEN regexp_full_match({text}, '{ISO_TIME_PATTERN}{ISO_ZONE_PATTERN}') THEN {text}
            END AS TIMESTAMPTZ)"""
    return text


def _format_time_sql(local_time: str, utc_offset: str) -> str:
    return f"""CASE WHEN category = '__MARKER__' THEN strftime({local_time}, '%Y-%m-%d %H:%M:%S')
        ELSE replace(strftime({local_time}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') || '{utc_offset}' END"""


_FIELDS = ", ".join(
    f"{_field_sql(name, dtype)} AS {get_column_name(name)}"
    for name, dtype in MESSAGE_SCHEMA.items()
)

DECODED_CTE = f"""decoded AS MATERIALIZED (
    SELECT seq, arrived_at, {json_kind("j")} <> 'OBJECT' AS malformed, {_FIELDS}
    FROM (SELECT *, {json_or_null("payload")} AS j FROM topic_messages))"""

_TRIGGERED_CTE = f"""{DECODED_CTE}, triggered AS (
    SELECT *, max(round_id) FILTER (is_usable) OVER (PARTITION BY trigger_time) AS newest
    FROM (
        SELECT *, {TRIGGER_TIME} AS trigger_time, category <> '__MARKER__'
            AND epoch_us(collect_time) >= epoch_us(trigger_time) - 24 * {HOUR_MICROS} AS is_usable
        FROM decoded))"""

SCORED_MESSAGES_CTE = f"""{DECODED_CTE},
kept AS (SELECT * FROM decoded WHERE {IS_USABLE} AND {IS_RETAINED}),
scored AS (SELECT *, {score_at(NOW)} AS score FROM ({growth_sql("kept")}))"""

BACKFILL_ROUND_RANKINGS = f"WITH {SCORED_MESSAGES_CTE} {leaderboard_sql('scored')}"

ARCHIVE_TOPIC_MESSAGES = (
    f"WITH {DECODED_CTE} SELECT * EXCLUDE (arrived_at) FROM decoded"
)

PUBLISH_SNAPSHOT_MESSAGES = f"""
SELECT seq, bvid AS message_key, {_format_time_sql("pubdate", "")} AS pubdate_text,
    {_format_time_sql("make_timestamp(epoch_us(collect_time))", "+00:00")} AS collect_time_text,
    json_merge_patch('{{}}', json_object(
        'bvid', bvid, 'title', title, 'pubdate', pubdate_text, 'category', category,
        'duration', duration, {format_per_counter("'{c}', {c}_count")}, 'engagement', engagement,
        'collect_time', collect_time_text, 'round_id', round_id, 'marker', marker
    ))::VARCHAR AS payload
FROM video_snapshots"""

REPLAY_CONSUMER_TRIGGERS = f"""
WITH {_TRIGGERED_CTE},
kept AS (SELECT * FROM triggered WHERE is_usable AND round_id = newest),
scored AS (
    SELECT *, {score_at("trigger_time")} AS score FROM ({growth_sql("kept", "trigger_time, seq")}))
SELECT trigger_time, category, round_id, place, avg_score, sum_delta, cnt
FROM ({leaderboard_sql("scored", "trigger_time, round_id")})"""

TRIGGER_PROFILE = f"""
WITH {_TRIGGERED_CTE}
SELECT trigger_time, count(*) AS messages, min(collect_time) AS min_collect_time,
    max(collect_time) AS max_collect_time, count(*) FILTER (is_usable) AS usable,
    max(newest) AS max_round, count(*) FILTER (is_usable AND round_id = newest) AS round_messages
FROM triggered GROUP BY trigger_time"""
