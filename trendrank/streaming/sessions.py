"""Measure how long videos stay listed using session windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendrank.functions.times import SECOND, duration_micros
from trendrank.operators.growth import is_timely
from trendrank.settings import ALLOWED_LATENESS
from trendrank.sources.folders import Folder
from trendrank.sources.tables import AppendTable, OverwriteTable
from trendrank.streaming.job import DEFAULT_LOADS, MicroBatch, InputSpec, StreamJob

__all__ = ["SessionsJob", "stream_listing_sessions"]

# Merges sessions within each partition before the shuffle.
_MERGE_LOCALLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"

_SPAN = "first_seen timestamp, last_seen timestamp, snapshots bigint"
_SESSION = f"bvid string, {_SPAN}, view_range bigint"
# State store schema: the grouping keys, then the aggregates in the order defined in ``prepare``.
_STATE = (
    "struct<bvid string, window struct<start timestamp, end timestamp>, "
    f"{_SPAN}, fewest_views bigint, most_views bigint>"
)


class SessionsJob(StreamJob):
    """Sessionize each video's snapshots, ending a session after an inactivity ``gap``.

    A session is appended to ``closed_sessions`` once no snapshot within the allowed ``lateness``
    can extend it or merge it with another, so closed sessions are final. Open sessions stay in
    Spark's state store, and ``pause`` overwrites ``open_sessions`` with them.
    """

    feeds = (
        InputSpec(
            "video_snapshots",
            "arrived_at",
            ("seq", "arrived_at", "bvid", "category", "collect_time", "view_count"),
        ),
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
        *,
        gap: timedelta = timedelta(minutes=15),
        lateness: timedelta = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self.gap, self.lateness = gap, lateness
        self.closed = AppendTable(spark, f"{self.output}/closed_sessions", _SESSION)
        self.open = OverwriteTable(spark, f"{self.output}/open_sessions", _SESSION)

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        # The extra second keeps a session open for a snapshot exactly at the lateness limit.
        watermark_delay = f"{duration_micros(self.lateness + SECOND)} microseconds"
        return (
            snapshots.filter(is_timely(self.lateness))
            .withWatermark("collect_time", watermark_delay)
            .groupBy(
                "bvid",
                F.session_window(
                    "collect_time", f"{duration_micros(self.gap)} microseconds"
                ),
            )
            .agg(
                F.min("collect_time").alias("first_seen"),
                F.max("collect_time").alias("last_seen"),
                F.count("*").alias("snapshots"),
                F.min("view_count").alias("fewest_views"),
                F.max("view_count").alias("most_views"),
            )
        )

    def process(self, batch: MicroBatch) -> None:
        self.closed.append(_with_view_range(batch.rows), batch.number)

    def provisional(self) -> DataFrame | None:
        checkpoint_dir = Folder(self.spark, f"{self.checkpoint}/query")
        if not (checkpoint_dir / "state").exists():
            return None
        state_rows = self.spark.read.format("statestore").load(checkpoint_dir.path)
        sessions = state_rows.select(
            F.col("value").cast(_STATE).alias("session")
        ).select("session.*")
        return _with_view_range(sessions)

    def result(self) -> DataFrame:
        return self.closed.read().unionByName(self.open.read())

    def _launch(self, plan: DataFrame, trigger_seconds: float | None) -> StreamingQuery:
        # The query copies the Spark session config at startup, so it is safe to restore afterwards.
        original_value = self.spark.conf.get(_MERGE_LOCALLY)
        self.spark.conf.set(_MERGE_LOCALLY, "true")
        try:
            return super()._launch(plan, trigger_seconds)
        finally:
            self.spark.conf.set(_MERGE_LOCALLY, original_value)


def stream_listing_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Track how long each video stays listed, using sessions with a 15-minute inactivity gap."""
    return SessionsJob(spark, output).replay(data_dir, loads)


def _with_view_range(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn(
        "view_range", F.try_subtract("most_views", "fewest_views")
    )
