"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendrank.settings import SITE_UTC_OFFSET

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ISO_MINUTE = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d"
_ISO_SECOND = r":\d\d(\.\d+)?"
_ISO_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    """Convert a timezone-aware ``datetime`` to microseconds since the Unix epoch."""
    return duration_micros(dt - _EPOCH)


def instant(epoch_microseconds: int) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(epoch_microseconds))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration_micros(duration))


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned period containing ``timestamp``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, duration_micros(duration)))


def period_end(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the exclusive end of the period containing ``timestamp``."""
    return add_duration(period_start(timestamp, duration), duration)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / duration_micros(HOUR)


def to_local_time(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``timestamp_ntz``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_time = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return (
        utc_time
        if zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)
    )


def to_site_time(timestamp: Column | str) -> Column:
    """Convert a timestamp to the site's local time."""
    return to_local_time(add_duration(timestamp, SITE_UTC_OFFSET))


def video_age_hours() -> Column:
    """Return the fractional hours from a snapshot's ``pubdate`` to its ``collect_time``."""
    age = to_site_time("collect_time") - F.col("pubdate")
    return age.cast("decimal(19,6)").cast("double") / HOUR.total_seconds()


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    iso_seconds = _ISO_MINUTE + _ISO_SECOND
    normalized = (
        F.when(text.rlike(rf"{iso_seconds}{_ISO_ZONE}\z"), text)
        .when(text.rlike(rf"{iso_seconds}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"{_ISO_MINUTE}\z"), F.concat(text, F.lit(":00Z")))
        .when(
            text.rlike(rf"{_ISO_MINUTE}{_ISO_ZONE}\z"),
            F.regexp_replace(text, _ISO_MINUTE, "$0:00"),
        )
    )
    return normalized.try_cast("timestamp_ltz")


def parse_site_time(text: Column) -> Column:
    """Parse an ISO timestamp as the site's local time, converting it if it has an offset."""
    ts = parse_iso_time(text)
    return F.when(text.rlike(rf"{_ISO_ZONE}\z"), to_site_time(ts)).otherwise(
        to_local_time(ts)
    )


def format_timestamp_seconds(ts_string: Column) -> Column:
    """Truncate a Spark timestamp string to whole seconds, e.g. ``2024-03-02 08:00:00``."""
    return F.substring_index(ts_string, ".", 1)


def format_timestamp_micros(ts_string: Column) -> Column:
    """Pad the fractional seconds of a Spark timestamp string, if present, to six digits."""
    dot_pos = F.instr(ts_string, ".")
    return F.when(dot_pos > 0, F.rpad(ts_string, dot_pos + 6, "0")).otherwise(ts_string)
