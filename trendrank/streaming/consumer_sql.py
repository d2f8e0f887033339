"""Batch SQL equivalent of the ``consumer`` trigger notices, evaluated over the full input."""

from trendrank.plans.common_sql import HOUR_MICROS
from trendrank.plans.topic_sql import TRIGGER_PROFILE


def _format_time_sql(time_col: str) -> str:
    local_ts = f"make_timestamp(epoch_us({time_col}) + 8 * {HOUR_MICROS})"
    return f"coalesce(replace(strftime({local_ts}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), 'None')"


STREAM_TRIGGER_NOTICES = f"""
SELECT trigger_time, unnest([1, 2, 3]) AS line_no, batch_no, '[批次' || batch_no || '] ' || unnest([
        'batch_df.count=' || messages,
        'collect_time_ts范围: min=' || {_format_time_sql("min_collect_time")}
            || ' max=' || {_format_time_sql("max_collect_time")},
        CASE WHEN usable = 0 THEN '仅有 marker或无24小时内有效数据，跳过'
            WHEN max_round IS NULL THEN '无 round_id，跳过'
            ELSE '处理 round_id=' || max_round || ' 数据量=' || round_messages END]) AS notice
FROM (SELECT *, row_number() OVER (ORDER BY trigger_time) - 1 AS batch_no FROM ({TRIGGER_PROFILE}))
"""
