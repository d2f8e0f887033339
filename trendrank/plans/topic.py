"""Batch jobs for the message topic: archiving, publishing, ranking backfill and trigger replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.scoring import is_retained, score
from trendrank.operators.growth import is_data, is_usable, with_deltas
from trendrank.operators.messages import decode_messages, encode_messages
from trendrank.operators.ranking import build_leaderboard, top_videos
from trendrank.operators.triggers import (
    get_latest_rounds,
    profile_triggers,
    trigger_time,
)
from trendrank.schemas import COUNT_COLUMNS
from trendrank.settings import Scoring
from trendrank.sources.inputs import read_table
from trendrank.sources.scratch import materialize, create_scratch_folder
from trendrank.sources.tables import AppendTable, save
from trendrank.sources.topics import open_topic

__all__ = [
    "archive_topic_messages",
    "publish_snapshot_messages",
    "backfill_round_rankings",
    "replay_consumer_triggers",
    "trigger_profile",
]

_RANKED_COLUMNS = (
    "seq",
    "round_id",
    "category",
    "bvid",
    "title",
    "collect_time",
    *COUNT_COLUMNS,
)


def archive_topic_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Decode raw messages and append them to the typed ``archive`` table, skipping known offsets.

    Malformed messages are archived with their raw ``payload`` and offset for debugging.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    malformed_payload = F.when(F.col("malformed"), F.col("payload"))
    schema = decode_messages(messages).schema
    archive = AppendTable(
        spark, f"{output or create_scratch_folder(spark)}/archive", schema
    )
    if archive.batches():
        min_offset, max_offset = messages.agg(F.min("seq"), F.max("seq")).first()
        archived = archive.read().filter(F.col("seq").between(min_offset, max_offset))
        messages = messages.join(archived.select("seq"), "seq", "left_anti")
    archive.append(decode_messages(messages).withColumn("payload", malformed_payload))
    return archive.read().drop("arrived_at", "payload")


def publish_snapshot_messages(
    spark: SparkSession, data_dir: str, *, topic: str | None = None
) -> DataFrame:
    """Publish stored snapshots as JSON messages in their original order, for a backfill."""
    messages = encode_messages(read_table(spark, data_dir, "video_snapshots"))
    open_topic(spark, topic or create_scratch_folder(spark)).publish(messages)
    return messages.select(
        "seq", "message_key", "pubdate_text", "collect_time_text", "payload"
    )


def backfill_round_rankings(
    spark: SparkSession,
    data_dir: str,
    *,
    scoring: Scoring = Scoring(),
    output: str | None = None,
) -> DataFrame:
    """Rebuild the rankings for every retained round from stored topic messages in one pass.

    Run this after changing weights or decay. Writes ``leaderboard`` and ``top_videos`` with the
    same rows the streaming jobs would produce, and returns the leaderboard.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    return rank_messages(messages, scoring, output or create_scratch_folder(spark))


def replay_consumer_triggers(
    spark: SparkSession,
    data_dir: str,
    *,
    scoring: Scoring = Scoring(),
    output: str | None = None,
) -> DataFrame:
    """Reproduce the live consumer's output at each 60-second trigger.

    Each trigger scores only its latest round, as of the trigger time. Skipped messages are not
    used as delta baselines. Writes ``leaderboard`` and ``top_videos`` and returns the leaderboard.
    """
    messages = _read_messages_with_triggers(spark, data_dir)
    retained = messages.filter(is_usable() & is_retained(scoring, "trigger_time"))
    candidates = materialize(retained.select("trigger_time", *_RANKED_COLUMNS))
    latest_rounds = materialize(get_latest_rounds(candidates))
    latest_messages = candidates.join(latest_rounds, "trigger_time").filter(
        "round_id = newest_round"
    )
    deltas = with_deltas(
        latest_messages, order=["trigger_time", "seq"], census=candidates
    )
    scored = deltas.withColumn("score", score(scoring, "trigger_time"))
    scope = ["trigger_time", "round_id"]
    leaderboard = _save_rankings(
        scored, scope, scoring, output or create_scratch_folder(spark)
    )
    metric_columns = ["place", "avg_score", "sum_delta", "cnt"]
    return leaderboard.select("trigger_time", "category", "round_id", *metric_columns)


def trigger_profile(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = Scoring()
) -> DataFrame:
    """Summarize each trigger's message count, time range, latest round and that round's size."""
    is_eligible = is_data() & is_retained(scoring, "trigger_time")
    return profile_triggers(_read_messages_with_triggers(spark, data_dir), is_eligible)


def rank_messages(messages: DataFrame, scoring: Scoring, output: str) -> DataFrame:
    """Write per-round category and video rankings of retained messages; return the leaderboard."""
    decoded = decode_messages(messages).filter(is_usable() & is_retained(scoring))
    deltas = with_deltas(materialize(decoded.select(*_RANKED_COLUMNS)))
    return _save_rankings(
        deltas.withColumn("score", score(scoring)), ["round_id"], scoring, output
    )


def _read_messages_with_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = decode_messages(read_table(spark, data_dir, "topic_messages"))
    return messages.withColumn("trigger_time", trigger_time())


def _save_rankings(
    scored: DataFrame, scope: list[str], scoring: Scoring, output: str
) -> DataFrame:
    scored = materialize(scored.drop("collect_time", *COUNT_COLUMNS))
    top_ranked = top_videos(scored, scoring.top_n, scope)
    columns = [*scope, "category", "rn", "seq", "bvid", "title", "score"]
    save(top_ranked.select(*columns), f"{output}/top_videos")
    return save(build_leaderboard(scored, scope), f"{output}/leaderboard")
