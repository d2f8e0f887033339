"""Registry of batch and streaming jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from trendrank.models import engagement, fitted_settings, forecasts, listing_order
from trendrank.plans import (
    categories,
    cleaning,
    collector,
    delivery_quality,
    estimates,
    ingest_quality,
    lookups,
    rankings,
    topic,
    trending,
    upkeep,
    videos,
)
from trendrank.streaming import collector as live_collector
from trendrank.streaming import (
    consumer,
    dedup,
    detail_cache,
    growth,
    history,
    late_data,
    sessions,
)
from trendrank.streaming import rankings as live_rankings
from trendrank.streaming.job import StreamJob

Job = Callable[..., DataFrame]

_MODULES = (
    collector,
    cleaning,
    lookups,
    topic,
    trending,
    rankings,
    upkeep,
    ingest_quality,
    delivery_quality,
    videos,
    categories,
    estimates,
    live_collector,
    history,
    consumer,
    live_rankings,
    growth,
    dedup,
    late_data,
    detail_cache,
    sessions,
    fitted_settings,
    forecasts,
    engagement,
    listing_order,
)

_EXPORTED = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}

# Job functions that take a SparkSession and the input table directory.
JOBS: dict[str, Job] = {
    name: job for name, job in _EXPORTED.items() if not isinstance(job, type)
}

# Streaming job classes for live sources, keyed by the name of the corresponding replay function.
STREAM_JOBS: dict[str, type[StreamJob]] = {
    "stream_collect_snapshots": live_collector.CollectorJob,
    "stream_collect_new_videos": live_collector.NewVideosJob,
    "stream_collector_tallies": live_collector.NewVideosJob,
    "stream_collect_enriched_snapshots": live_collector.EnrichingCollectorJob,
    "stream_snapshot_history": history.HistoryJob,
    "live_trending_consumer": consumer.LiveConsumerJob,
    "stream_trigger_notices": consumer.LiveConsumerJob,
    "stream_category_leaderboard": live_rankings.LeaderboardJob,
    "stream_top_videos": live_rankings.TopVideosJob,
    "resume_from_saved_counters": live_rankings.ResumedLeaderboardJob,
    "stream_closed_rounds": live_rankings.ClosedRoundsJob,
    "stream_deltas": growth.DeltasJob,
    "stream_ordered_deltas": growth.OrderedDeltasJob,
    "stream_sliding_growth": growth.SlidingGrowthJob,
    "stream_first_seen": dedup.FirstSeenJob,
    "stream_drop_redeliveries": dedup.RedeliveryFilterJob,
    "stream_late_data": late_data.LateDataJob,
    "stream_detail_cache": detail_cache.DetailCacheJob,
    "stream_listing_sessions": sessions.SessionsJob,
}
