"""Collector and scoring settings."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from trendrank.schemas import COUNTERS

# Per-unit contribution of each counter to a video's growth.
DEFAULT_WEIGHTS = {
    "view": 0.05,
    "like": 1.0,
    "coin": 1.2,
    "favorite": 1.0,
    "danmaku": 1.1,
    "reply": 1.3,
    "share": 1.4,
}

# Historical data is scored at a fixed timestamp by default, so that reruns are reproducible.
DEFAULT_AS_OF = datetime(2024, 3, 4, tzinfo=timezone.utc)

TRIGGER_INTERVAL = timedelta(seconds=60)
ALLOWED_LATENESS = timedelta(hours=25)
WINDOW_LENGTH = timedelta(hours=24)
WINDOW_SLIDE = timedelta(minutes=5)

# Stored publication times, local days and local hours use wall-clock time at this UTC offset.
SITE_UTC_OFFSET = timedelta(hours=8)


@dataclass(frozen=True)
class Scoring:
    """Settings for scoring and ranking videos by growth.

    Attributes:
        weights: per-unit weight of each of the seven counters.
        decay_lambda: score decay rate per hour of snapshot age; 0 disables decay.
        as_of: reference timestamp; None (the option value ``now``) uses the current time.
        retention_hours: snapshots older than this are excluded from rankings.
        top_n: number of videos listed per category.
    """

    weights: Mapping[str, float] = field(default_factory=DEFAULT_WEIGHTS.copy)
    decay_lambda: float = 0.05
    as_of: datetime | None = DEFAULT_AS_OF
    retention_hours: float = 24.0
    top_n: int = 3

    def __post_init__(self) -> None:
        if set(self.weights) != set(COUNTERS):
            raise ValueError(
                f"weights must name exactly these counters: {', '.join(COUNTERS)}"
            )
        if self.as_of is not None and self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")
        if self.retention_hours < 0:
            raise ValueError("retention_hours must not be negative")
        if self.top_n < 1:
            raise ValueError("top_n must be at least 1")

    @property
    def retention(self) -> timedelta:
        return timedelta(hours=self.retention_hours)


@dataclass(frozen=True)
class Collecting:
    """Settings for converting raw listing items to snapshots.

    Attributes:
        item_limit: maximum number of items read from the top of each listing.
        number_suffixes: parse counters with a magnitude suffix, such as ``1.2万``.
        aliases: fill zero-count items from top-level fields such as ``play``.
        drop_zero: drop items whose counters are still zero after all fallbacks.
        dedup: deduplicate by video, publishing only the first valid item.
        stat_lookup: fill zero-count items from ``stat`` detail responses.
        view_lookup: fill zero-count items from cached ``view`` detail responses.
        lookup_budget: maximum number of detail responses used per listing.
        cache_seconds: TTL of a cached ``view`` response.
        time_zone: time zone used to format publication times.
    """

    item_limit: int = 60
    number_suffixes: bool = True
    aliases: bool = True
    drop_zero: bool = False
    dedup: bool = False
    stat_lookup: bool = False
    view_lookup: bool = False
    lookup_budget: int = 20
    cache_seconds: int = 600
    time_zone: str = "Asia/Shanghai"

    def __post_init__(self) -> None:
        if self.item_limit < 0 or self.lookup_budget < 0:
            raise ValueError("item_limit and lookup_budget must not be negative")
        if self.cache_seconds < 1:
            raise ValueError("cache_seconds must be at least 1")

    @property
    def cache_lifetime(self) -> timedelta:
        return timedelta(seconds=self.cache_seconds)


WITH_LOOKUPS = Collecting(drop_zero=True, stat_lookup=True, view_lookup=True)
NON_ZERO_ONLY = Collecting(drop_zero=True)
