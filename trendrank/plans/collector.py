"""Collector jobs that transform raw listing responses into snapshot messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.loose_json import as_string
from trendrank.operators.collecting import (
    CollectorResult,
    collect,
    build_outgoing_messages,
)
from trendrank.operators.listings import extract_items_with_text
from trendrank.operators.ordered import with_row_number
from trendrank.plans.topic import rank_messages
from trendrank.settings import WITH_LOOKUPS, Collecting, Scoring
from trendrank.sources.inputs import read_table
from trendrank.sources.scratch import materialize, create_scratch_folder
from trendrank.sources.tables import save
from trendrank.sources.topics import open_topic

__all__ = [
    "collect_snapshots",
    "collect_enriched_snapshots",
    "responses_to_leaderboard",
    "feed_items",
    "assign_rounds",
]


def collect_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    collecting: Collecting = Collecting(),
    output: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish validated snapshots from raw listings, with an end marker for each round.

    Returns the published snapshots and markers. Invalid items are written to ``rejected_items``
    with their reasons and do not affect other items; ``round_tallies`` holds per-round counts.
    Every run publishes its full input; ``stream_collect_snapshots`` publishes incrementally.
    """
    result = _run_collector(
        spark, data_dir, collecting, output or create_scratch_folder(spark), topic
    )
    markers = result.markers.drop("closed_at")
    return result.snapshots.drop("repaired_by").unionByName(
        markers, allowMissingColumns=True
    )


def collect_enriched_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    collecting: Collecting = WITH_LOOKUPS,
    output: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Run the collector with both detail lookups, dropping videos whose counters remain zero.

    Writes the same outputs as ``collect_snapshots`` and returns the snapshots without markers.
    ``repaired_by`` is ``stat``, ``view``, ``alias`` or ``none``.
    """
    result = _run_collector(
        spark, data_dir, collecting, output or create_scratch_folder(spark), topic
    )
    keys = ["response_id", "pos"]
    excluded = ["engagement", "marker"]
    other_columns = (
        name for name in result.snapshots.columns if name not in keys + excluded
    )
    return result.snapshots.select(*keys, *other_columns)


def responses_to_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    collecting: Collecting = Collecting(),
    scoring: Scoring = Scoring(),
    output: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Run the collector, then the consumer, to build per-round leaderboards from raw listings.

    The stages communicate only through the topic's JSON messages. If ``topic`` is given, all of
    its messages are ranked, including those from earlier runs.
    """
    output = output or create_scratch_folder(spark)
    topic = topic or create_scratch_folder(spark)
    _run_collector(spark, data_dir, collecting, output, topic)
    return rank_messages(open_topic(spark, topic).read(), scoring, output)


def feed_items(
    spark: SparkSession, data_dir: str, *, collecting: Collecting = Collecting()
) -> DataFrame:
    """Explode each successful listing into its first ``item_limit`` raw items, for inspection."""
    responses = read_table(spark, data_dir, "listing_responses")
    categories = read_table(spark, data_dir, "categories")
    items = extract_items_with_text(responses, categories, collecting.item_limit)
    fields = (
        as_string(F.col("parsed")[name]).alias(name) for name in ("bvid", "title")
    )
    return items.select(
        "response_id", "pos", "round_id", "fetched_at", "category", *fields, "item"
    )


def assign_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign round numbers by poll time, since ``round_id`` resets to 1 on collector restart.

    ``round_reused`` flags source round IDs that map to more than one poll.
    """
    responses = read_table(spark, data_dir, "listing_responses")
    polls = materialize(responses.select("round_id", "poll_time").distinct())
    poll_times = polls.select("poll_time").distinct()
    round_numbers = with_row_number(
        poll_times, [], ["poll_time"], "assigned_round", census=polls
    )
    reuse_flags = polls.groupBy("round_id").agg(
        (F.count("*") > 1).alias("round_reused")
    )
    assigned = responses.join(round_numbers, "poll_time").join(reuse_flags, "round_id")
    return assigned.select("response_id", "round_id", "assigned_round", "round_reused")


def _run_collector(
    spark: SparkSession,
    data_dir: str,
    collecting: Collecting,
    output: str,
    topic: str | None,
) -> CollectorResult:
    lookups_enabled = collecting.stat_lookup or collecting.view_lookup
    result = collect(
        read_table(spark, data_dir, "listing_responses"),
        read_table(spark, data_dir, "categories"),
        collecting,
        read_table(spark, data_dir, "detail_responses") if lookups_enabled else None,
    )
    save(result.rejected, f"{output}/rejected_items")
    save(result.tallies, f"{output}/round_tallies")
    messages = build_outgoing_messages(result.snapshots, result.markers)
    open_topic(spark, topic or f"{output}/topic").publish(messages)
    return result
