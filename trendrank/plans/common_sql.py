"""Shared fragments of the reference SQL (DuckDB dialect) that defines each job's expected result.

The queries are written for clarity, not for scale, and use the default settings.
"""

from trendrank.schemas import COUNTERS

NOW = "TIMESTAMPTZ '2024-03-04 00:00:00+00'"
IS_RETAINED = "collect_time >= TIMESTAMPTZ '2024-03-03 00:00:00+00'"
IS_USABLE = (
    "round_id IS NOT NULL AND collect_time IS NOT NULL AND category <> '__MARKER__'"
)
MINUTE_MICROS = "60000000::BIGINT"
HOUR_MICROS = "3600000000::BIGINT"


def format_per_counter(template: str, separator: str = ", ") -> str:
    """Render ``template`` per counter, replacing ``{c}`` with its name, and join the results."""
    return separator.join(template.replace("{c}", counter) for counter in COUNTERS)


def weighted(suffix: str) -> str:
    """Return SQL for the weighted sum of the seven counter columns ending in ``suffix``."""
    return (
        f"(0.05 * view_{suffix} + like_{suffix} + 1.2 * coin_{suffix} + favorite_{suffix}"
        f" + 1.1 * danmaku_{suffix} + 1.3 * reply_{suffix} + 1.4 * share_{suffix})"
    )


def hours_until(now: str) -> str:
    """Return SQL for the fractional hours from ``collect_time`` to ``now``."""
    return f"((epoch_us({now}) - epoch_us(collect_time)) / {HOUR_MICROS})"


def score_at(now: str) -> str:
    """Return SQL for ``growth`` with exponential time decay applied as of ``now``."""
    return f"growth::DOUBLE * pow(2.71828, -0.05 * {hours_until(now)})"


def period_start(time: str, length: str) -> str:
    """Return SQL that floors ``time`` to its period; result and ``length`` are in microseconds."""
    return f"(epoch_us({time}) - ((epoch_us({time}) % ({length})) + {length}) % ({length}))"


def exact_mean(total: str, count: str) -> str:
    """Return SQL dividing a two-decimal ``total`` by ``count`` so equal ratios compare equal."""
    return f"((100 * {total})::DOUBLE / nullif({count}, 0) / 100)"


def growth_sql(
    source: str, order_by: str = "seq", keys: str = "bvid", start: str = "0"
) -> str:
    """Build a query that adds counter deltas, weighted ``growth`` and unweighted ``moved``."""
    previous = f"coalesce(lag(coalesce({{c}}_count, 0)) OVER earlier, {start})"
    return f"""
    SELECT *, {weighted("delta")} AS growth, {format_per_counter("{c}_delta", " + ")} AS moved
    FROM (
        SELECT *, row_number() OVER earlier = 1 AS first_sighting,
            {format_per_counter(f"coalesce({{c}}_count, 0) - {previous} AS {{c}}_delta")}
        FROM {source}
        WINDOW earlier AS (PARTITION BY {keys} ORDER BY {order_by}))"""


def leaderboard_sql(
    source: str, partition_by: str = "round_id", extra: str = ""
) -> str:
    """Build a query that ranks categories by mean ``score`` within each ``partition_by`` group."""
    rounded_score = "round_even(score / 1048576, 0) * 1048576"
    mean = f"(sum({rounded_score}) + sum(score - {rounded_score})) / count(*)"
    return f"""
    SELECT {partition_by}, category,
        row_number() OVER (PARTITION BY {partition_by} ORDER BY {mean} DESC, category)::INT AS place,
        {mean} AS avg_score, sum(moved)::BIGINT AS sum_delta, count(*) AS cnt{extra}
    FROM {source}
    GROUP BY {partition_by}, category"""


def json_or_null(text: str) -> str:
    """Return SQL that parses ``text`` as JSON, yielding null if it is invalid."""
    return f"CASE WHEN json_valid({text}) THEN {text}::JSON END"


def json_kind(document: str, path: str = "") -> str:
    """Return SQL for the JSON type at ``path``.

    One of ``NUMBER``, ``VARCHAR``, ``BOOLEAN``, ``NULL``, ``ARRAY``, ``OBJECT`` or ``MISSING``.
    """
    kind = f"json_type({document}, '${path}')"
    return f"coalesce(regexp_replace({kind}, '.*INT|DOUBLE', 'NUMBER'), 'MISSING')"


def json_text(document: str, path: str) -> str:
    """Return SQL that extracts ``path``: strings unquoted, other values as JSON text."""
    return f"json_extract_string({document}, '${path}')"


def json_string(document: str, path: str) -> str:
    """Return SQL that extracts the JSON string at ``path``, yielding null for other types."""
    return f"CASE WHEN {json_kind(document, path)} = 'VARCHAR' THEN {json_text(document, path)} END"


def truncate(number_text: str) -> str:
    """Return SQL that truncates a numeric string toward zero, yielding null on BIGINT overflow."""
    return f"""CASE WHEN regexp_full_match({number_text}, '[+-]?[0-9]+([.][0-9]*)?')
        THEN TRY_CAST(split_part({number_text}, '.', 1) AS BIGINT)
        ELSE TRY_CAST(trunc(TRY_CAST({number_text} AS DOUBLE)) AS BIGINT) END"""


def code_is_zero(document: str) -> str:
    """Return a SQL predicate that checks whether a response's ``code`` is the number 0."""
    value = f"TRY_CAST({json_text(document, '.code')} AS DOUBLE)"
    return f"({json_kind(document, '.code')} = 'NUMBER' AND {value} = 0)"


COUNTS = format_per_counter("{c}_count")
DELTAS = format_per_counter("{c}_delta")
VIDEO_RANK = """row_number() OVER (
    PARTITION BY round_id, category ORDER BY score DESC, bvid NULLS LAST, seq)::INT"""
TRIGGER_TIME = (
    f"make_timestamptz({period_start('arrived_at', MINUTE_MICROS)} + {MINUTE_MICROS})"
)
AGE_HOURS = f"((epoch_us(collect_time) + 8 * {HOUR_MICROS} - epoch_us(pubdate)) / {HOUR_MICROS})"
WINDOW_ENDS = f"""make_timestamptz(
    {period_start("collect_time", f"5 * {MINUTE_MICROS}")} + unnest(range(1, 289)) * 5 * {MINUTE_MICROS})"""

USABLE_SNAPSHOTS_CTE = f"used AS (SELECT * FROM video_snapshots WHERE {IS_USABLE})"
GROWTH_CTE = f"{USABLE_SNAPSHOTS_CTE}, grown AS ({growth_sql('used')})"
SCORED_CTE = f"{GROWTH_CTE}, scored AS (SELECT *, {score_at(NOW)} AS score FROM grown)"

LATEST_CTE = f"""{USABLE_SNAPSHOTS_CTE}, latest AS (
    SELECT bvid, seq, category, duration, {format_per_counter("greatest(coalesce({c}_count, 0), 0) AS {c}_count")}
    FROM used
    QUALIFY row_number() OVER (PARTITION BY bvid ORDER BY collect_time DESC, seq DESC) = 1)"""

STEPS_CTE = f"""{USABLE_SNAPSHOTS_CTE}, readings AS (
    SELECT *, {AGE_HOURS} AS age FROM used
    WHERE {format_per_counter("{c}_count IS NOT NULL", " AND ")}
    QUALIFY row_number() OVER (PARTITION BY bvid, round_id ORDER BY seq) = 1),
steps AS (
    SELECT b.*, {format_per_counter("b.{c}_count - a.{c}_count AS {c}_gain")},
        (epoch_us(b.collect_time) - epoch_us(a.collect_time)) / {HOUR_MICROS} AS step_hours
    FROM readings a JOIN readings b ON a.bvid = b.bvid AND a.round_id + 1 = b.round_id
    WHERE epoch_us(b.collect_time) - epoch_us(a.collect_time) BETWEEN 200000000 AND 400000000)"""
