"""Streaming deduplication of videos and redelivered messages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.times import duration_micros, micros_between
from trendrank.operators.growth import is_data
from trendrank.operators.ordered import with_previous
from trendrank.schemas import TABLE_SCHEMAS
from trendrank.sources.tables import AppendTable
from trendrank.streaming.job import DEFAULT_LOADS, MicroBatch, InputSpec, StreamJob
from trendrank.streaming.state import LastRows

__all__ = [
    "FirstSeenJob",
    "RedeliveryFilterJob",
    "stream_first_seen",
    "stream_drop_redeliveries",
]


def first_sightings(stream: DataFrame, order: Sequence[str]) -> DataFrame:
    """Emit each video's first row in the micro-batch where it arrives (update mode).

    ``dropDuplicates`` would keep an arbitrary row from that batch and shuffle every row. An
    aggregation keeps the first row and partially aggregates before the shuffle. A video counts
    as new as long as all its rows belong to a single micro-batch.
    """
    row = F.struct(*stream.columns)
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy("bvid")
        .agg(F.min_by(row, F.struct(*order)).alias("first"), is_new.alias("is_new"))
        .filter("is_new")
        .select("first.*")
    )


class FirstSeenJob(StreamJob):
    """Append the first snapshot of each video to ``first_seen``. Seen IDs never expire."""

    feeds = (
        InputSpec(
            "video_snapshots",
            "seq",
            (
                "bvid",
                "seq",
                "round_id",
                "category",
                "title",
                "collect_time",
                "view_count",
            ),
        ),
    )
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self.sightings = AppendTable(
            spark,
            f"{self.output}/first_seen",
            "bvid string, seq bigint, round_id bigint, category string, title string, "
            "collect_time timestamp, view_count bigint",
        )

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        return first_sightings(snapshots.filter(is_data()), ["seq"])

    def process(self, batch: MicroBatch) -> None:
        self.sightings.append(batch.rows, batch.number)

    def result(self) -> DataFrame:
        return self.sightings.read()


class RedeliveryFilterJob(StreamJob):
    """Copy a topic to the ``messages`` folder topic, dropping redelivered messages.

    A message is a duplicate if the same payload, dropped or not, arrived at most ``memory``
    earlier. ``dropDuplicatesWithinWatermark`` is unsuitable because duplicates do not extend its
    state TTL. Payloads are tracked by their SHA-256 digest.
    """

    feeds = (InputSpec("topic_messages", "arrived_at"),)

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
        *,
        memory: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self.memory = memory
        self.kept = AppendTable(
            spark, f"{self.output}/messages", TABLE_SCHEMAS["topic_messages"]
        )
        schema = "digest binary, arrived_at timestamp"
        self.seen = LastRows(spark, f"{self.state}/seen_payloads", schema, ["digest"])

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn("digest", F.unhex(F.sha2("payload", 256)))

    def process(self, batch: MicroBatch) -> None:
        with_payload = batch.rows.filter("payload IS NOT NULL")
        order = ["arrived_at", "seq"]
        prior_state = self.seen.recall(batch)
        lagged = with_previous(
            with_payload, ["digest"], order, ["arrived_at"], earlier=prior_state
        )
        gap_micros = micros_between("previous_arrived_at", "arrived_at")
        is_new = gap_micros.isNull() | (gap_micros > duration_micros(self.memory))
        deduped = lagged.filter(is_new).drop("previous_arrived_at")
        self.kept.append(
            deduped.unionByName(batch.rows.filter("payload IS NULL")), batch.number
        )

        is_recent = F.col("arrived_at") >= batch.before_last_arrival(self.memory)
        self.seen.remember(with_payload, ["arrived_at"], batch, keep=is_recent)

    def result(self) -> DataFrame:
        return self.kept.read()


def stream_first_seen(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Return the first snapshot of each video, across all categories and rounds."""
    return FirstSeenJob(spark, output).replay(data_dir, loads)


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Drop messages redelivered within 24 hours to prevent double counting."""
    return RedeliveryFilterJob(spark, output).replay(data_dir, loads)
