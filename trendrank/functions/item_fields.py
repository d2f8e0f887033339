"""Parse counters, durations and publication times from the site's raw listing items."""

from collections.abc import Callable
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendrank.functions.loose_json import (
    as_long,
    is_number,
    variant_struct_schema,
    truncate_to_long,
)
from trendrank.functions.times import SECOND, duration_micros, to_local_time
from trendrank.schemas import COUNTERS

# Top-level field names under which the site may send each counter, in order of preference.
COUNTER_ALIASES = {
    "view": ("view", "play", "plays"),
    "like": ("like", "likes"),
    "coin": ("coin", "coins"),
    "favorite": ("favorite", "favorites", "fav"),
    "danmaku": ("danmaku", "danmu"),
    "reply": ("reply", "replies", "comment", "comments"),
    "share": ("share", "shares"),
}

# Schema of the item fields used by the collector.
ITEM_SCHEMA = variant_struct_schema(
    ["bvid", "title", "pubdate", "duration", "stat", *chain(*COUNTER_ALIASES.values())]
)

# Chinese magnitude suffixes used in abbreviated numbers, mapped to their multipliers.
NUMBER_SUFFIXES = {"万": 10_000, "亿": 100_000_000}

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_UNSIGNED_NUMBER_PATTERN = r"(\d+(\.\d*)?|\.\d+)"


def parse_counter(value: Column, allow_suffixes: bool = True) -> Column:
    """Parse a JSON counter such as ``12.9``, ``"1,024"`` or ``"1.2万"``; return 0 if invalid."""
    cleaned_text = F.replace(_trim_whitespace(value.cast("string")), F.lit(","))
    from_text = _let(cleaned_text, lambda text: _parse_number(text, allow_suffixes))
    variant_type = F.schema_of_variant(value)
    fallback = F.when(variant_type == "STRING", from_text).when(
        variant_type == "BOOLEAN", value.cast("bigint")
    )
    return F.coalesce(as_long(value), fallback, F.lit(0))


def extract_counters(json_object: Column) -> Column:
    """Extract the seven counters from a JSON object as an array of variants."""
    counter_struct = json_object.try_cast(variant_struct_schema(COUNTERS))
    return _let(
        counter_struct,
        lambda fields: F.array(*(fields[counter] for counter in COUNTERS)),
    )


def parse_stat_counts(item: Column, allow_suffixes: bool = True) -> Column:
    """Parse the seven counters in an item's ``stat`` object into an array."""
    return F.transform(
        extract_counters(item["stat"]),
        lambda value: parse_counter(value, allow_suffixes),
    )


def alias_counts(item: Column, allow_suffixes: bool = True) -> Column:
    """Return an array of each counter's first positive alias value, with null if there is none."""

    def get_first_positive(values: Column) -> Column:
        numbers = F.transform(
            F.array_compact(values), lambda value: parse_counter(value, allow_suffixes)
        )
        return F.get(F.filter(numbers, lambda number: number > 0), 0)

    candidates = (
        F.array(*(item[name] for name in COUNTER_ALIASES[c])) for c in COUNTERS
    )
    return F.transform(F.array(*candidates), get_first_positive)


def sums_to_zero(counts: Column | str) -> Column:
    """Check whether an array of counters sums to 0, which marks an item as having no data."""
    return (
        F.aggregate(counts, F.lit(0).cast("decimal(38,0)"), lambda acc, x: acc + x) == 0
    )


def count_columns(counts_col: str) -> list[Column]:
    """Expand an array of the seven counters into separate ``*_count`` columns."""
    return [
        F.expr(f"{counts_col}[{index}] AS {counter}_count")
        for index, counter in enumerate(COUNTERS)
    ]


def parse_duration_seconds(value: Column) -> Column:
    """Parse seconds from a JSON integer or an ``s``, ``m:s`` or ``h:m:s`` string; default to 0."""

    def add_part(acc: Column, part: Column) -> Column:
        digits = _trim_whitespace(part)
        number = F.when(digits.rlike(r"^[+-]?\d+\z"), digits.try_cast("decimal(38,0)"))
        return F.try_add(F.try_multiply(acc, F.lit(60)), number)

    def parts_to_seconds(parts: Column) -> Column:
        seconds = F.aggregate(parts, F.lit(0).cast("decimal(38,0)"), add_part)
        return F.when(F.size(parts) <= 3, seconds.try_cast("bigint"))

    variant_type = F.schema_of_variant(value)
    from_text = _let(F.split(value.cast("string"), ":"), parts_to_seconds)
    seconds = F.when(variant_type.isin("BIGINT", "BOOLEAN"), value.try_cast("bigint"))
    return F.coalesce(seconds.when(variant_type == "STRING", from_text), F.lit(0))


def epoch_to_local_time(value: Column, time_zone: str) -> Column:
    """Convert a JSON number of epoch seconds to local time; return null outside years 1 to 9999."""
    seconds = F.when(is_number(value), value.try_cast("decimal(18,6)"))
    local_time = to_local_time(
        F.timestamp_micros((seconds * duration_micros(SECOND)).cast("bigint")),
        time_zone,
    )
    return _let(local_time, lambda ts: F.when(F.year(ts).between(1, 9999), ts))


def _parse_number(text: Column, allow_suffixes: bool) -> Column:
    # Avoid casting plain numbers to double so they keep full 64-bit precision.
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
    number = F.when(text.rlike(r"^[+-]?\d+(\.\d*)?\z"), integer_part)
    if allow_suffixes:
        for suffix, multiplier in NUMBER_SUFFIXES.items():
            scaled = F.substring_index(text, suffix, 1).try_cast("double") * multiplier
            number = number.when(
                text.rlike(rf"^{_UNSIGNED_NUMBER_PATTERN}{suffix}\z"),
                truncate_to_long(scaled),
            )
    from_decimal = text.try_cast("decimal(38,19)").try_cast("bigint")
    number = number.when(
        text.rlike(rf"^[+-]?{_UNSIGNED_NUMBER_PATTERN}[eE][+-]?0*\d\d?\z"), from_decimal
    )
    is_float_literal = text.rlike(rf"^[+-]?{_UNSIGNED_NUMBER_PATTERN}([eE][+-]?\d+)?\z")
    return number.when(is_float_literal, truncate_to_long(text.try_cast("double")))


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly."""
    return F.get(F.transform(F.array(value), func), 0)
