"""Reference SQL for the jobs in ``cleaning``, plus cleaning rules shared with other queries.

The rules expect a relation with each item in the JSON column ``j``.
"""

from trendrank.functions.item_fields import COUNTER_ALIASES
from trendrank.plans.common_sql import (
    COUNTS,
    format_per_counter,
    json_kind,
    json_or_null,
    json_string,
    json_text,
    period_start,
    truncate,
)
from trendrank.schemas import COUNTERS

IS_ZERO = f"({format_per_counter('{c}_count::HUGEINT', ' + ')} = 0)"

_SPACE = r"[\pZ\t-\r\x{85}]"
_UNSIGNED = "([0-9]+([.][0-9]*)?|[.][0-9]+)"


def _counter_sql(path: str) -> str:
    kind = json_kind("j", path)
    raw = json_text("j", path)
    text = f"replace(regexp_replace({raw}, '^{_SPACE}+|{_SPACE}+$', '', 'g'), ',', '')"
    return f"""coalesce(CASE
        WHEN {kind} = 'NUMBER' THEN {truncate(raw)}
        WHEN {kind} = 'BOOLEAN' THEN ({raw} = 'true')::BIGINT
        WHEN {kind} = 'VARCHAR' THEN list_transform([{text}], lambda t: CASE
            WHEN regexp_full_match(t, '[+-]?{_UNSIGNED}([eE][+-]?[0-9]+)?') THEN {truncate("t")}
            WHEN regexp_full_match(t, '{_UNSIGNED}[万亿]') THEN TRY_CAST(trunc(
                TRY_CAST(left(t, -1) AS DOUBLE) * if(right(t, 1) = '万', 1e4, 1e8)) AS BIGINT)
            END)[1]
        END, 0)"""


def _is_blank(path: str) -> str:
    kind = json_kind("j", path)
    raw = json_text("j", path)
    return f"""(CASE {kind} WHEN 'MISSING' THEN true WHEN 'NULL' THEN true
        WHEN 'VARCHAR' THEN {raw} = '' WHEN 'NUMBER' THEN TRY_CAST({raw} AS DOUBLE) = 0
        ELSE {raw} IN ('false', '[]', '{{}}') END)"""


def counted(source: str) -> str:
    """Build a query that adds the counters parsed from each item's ``stat`` to ``source``."""
    counts = ", ".join(
        f"{_counter_sql(f'.stat.{name}')} AS {name}_count" for name in COUNTERS
    )
    return f"SELECT *, {counts} FROM {source}"


def aliased(source: str) -> str:
    """Build a query that falls back to aliases when counters sum to zero, adding ``repaired``."""
    fallbacks = ", ".join(
        f"""CASE WHEN {IS_ZERO} AND {name}_count <= 0 THEN list_filter(
            [{", ".join(_counter_sql(f".{alias}") for alias in aliases)}], lambda n: n > 0)[1]
        END AS {name}_fill""" for name, aliases in COUNTER_ALIASES.items()
    )
    return f"""
    SELECT * REPLACE ({format_per_counter("coalesce({c}_fill, {c}_count) AS {c}_count")}),
        {format_per_counter("{c}_fill IS NOT NULL", " OR ")} AS repaired
    FROM (SELECT *, {fallbacks} FROM {source})"""


def with_fields_sql(source: str) -> str:
    """Build a query that adds each item's ``title``, ``duration`` and ``pubdate`` to ``source``."""
    duration = json_text("j", ".duration")
    part = f"{_SPACE}*[+-]?[0-9]+{_SPACE}*"
    epoch_seconds = f"TRY_CAST({json_text('j', '.pubdate')} AS DECIMAL(30, 6))"
    return f"""
    SELECT *,
        CASE WHEN {_is_blank(".title")} THEN '无题' ELSE {json_string("j", ".title")} END AS title,
        coalesce(CASE
            WHEN {json_kind("j", ".duration")} = 'BOOLEAN' THEN ({duration} = 'true')::BIGINT
            WHEN regexp_full_match({duration}, '{part}(:{part}){{0,2}}') THEN TRY_CAST(list_reduce(
                list_transform(regexp_extract_all({duration}, '-?[0-9]+'),
                    lambda digits: TRY_CAST(digits AS DECIMAL(30, 0))::HUGEINT),
                lambda total, next: total * 60 + next) AS BIGINT)
            END, 0) AS duration,
        timezone('Asia/Shanghai', make_timestamptz(CASE
            WHEN {json_kind("j")} <> 'OBJECT' THEN NULL
            WHEN {json_kind("j", ".pubdate")} = 'MISSING'
                THEN {period_start("fetched_at", "1000000")}
            WHEN {json_kind("j", ".pubdate")} = 'NUMBER'
                AND {epoch_seconds} >= -62135625943 AND {epoch_seconds} < 253402272000
                THEN ({epoch_seconds} * 1000000)::BIGINT
            END)) AS pubdate
    FROM {source}"""


def validate_sql(source: str) -> str:
    """Build a query adding parsed fields and rejection ``reasons``; counters must be final."""
    return f"""
    SELECT *, CASE WHEN {json_kind("j")} <> 'OBJECT' THEN ['not_object'] ELSE list_filter([
        if({_is_blank(".stat")} OR {json_kind("j", ".stat")} = 'OBJECT', NULL, 'bad_stat'),
        if(bvid IS NULL, 'bad_bvid', NULL),
        if(title IS NULL, 'bad_title', NULL),
        if(pubdate IS NULL, 'bad_pubdate', NULL),
        if(view_count < 0, 'negative_view', NULL),
        if(like_count < 0, 'negative_like', NULL),
        if(coin_count < 0, 'negative_coin', NULL),
        if(favorite_count < 0, 'negative_favorite', NULL)
    ], lambda reason: reason IS NOT NULL) END AS reasons
    FROM ({with_fields_sql(source)})"""


ENTRIES_CTE = f"""entries AS (
    SELECT *, {json_string("j", ".bvid")} AS bvid
    FROM (SELECT *, {json_or_null("item")} AS j FROM listing_entries))"""
COUNTED_CTE = f"{ENTRIES_CTE}, counted AS MATERIALIZED ({counted('entries')})"
ALIASED_CTE = f"{COUNTED_CTE}, aliased AS MATERIALIZED ({aliased('counted')})"
VALIDATED_CTE = f"{ALIASED_CTE}, validated AS ({validate_sql('aliased')})"

NORMALIZE_COUNTERS = (
    f"WITH {COUNTED_CTE} SELECT entry_id, {COUNTS}, {IS_ZERO} AS is_zero FROM counted"
)

ALIAS_FALLBACK = f"""
WITH {ALIASED_CTE} SELECT entry_id, {COUNTS}, repaired, {IS_ZERO} AS is_zero FROM aliased"""

NORMALIZE_DURATIONS = (
    f"WITH {ENTRIES_CTE} SELECT entry_id, duration FROM ({with_fields_sql('entries')})"
)

NORMALIZE_PUBDATES = f"""
WITH {ENTRIES_CTE}
SELECT entry_id, pubdate, CASE
    WHEN pubdate IS NULL THEN 'unusable'
    WHEN {json_kind("j", ".pubdate")} = 'MISSING' THEN 'defaulted'
    ELSE 'given' END AS outcome
FROM ({with_fields_sql("entries")})"""

REJECTED_ENTRIES = f"""
WITH {VALIDATED_CTE} SELECT entry_id, unnest(reasons) AS reason, round_id, rid FROM validated"""
