"""Ingest topic messages into the typed snapshot history that most other jobs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.times import parse_site_time
from trendrank.operators.messages import decode_messages
from trendrank.schemas import TABLE_SCHEMAS
from trendrank.sources.tables import AppendTable
from trendrank.streaming.job import DEFAULT_LOADS, MicroBatch, InputSpec, StreamJob

__all__ = ["HistoryJob", "stream_snapshot_history"]


class HistoryJob(StreamJob):
    """Append every message that names a video to ``video_snapshots.parquet``.

    The output folder can serve other jobs as their folder of input tables. Messages that name no
    video, malformed ones among them, are kept as they came in ``unreadable``. Those jobs compare
    ``seq`` across videos, so a Kafka topic with several partitions is refused.
    """

    feeds = (InputSpec("topic_messages", "seq", needs_total_order=True),)

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        typed_schema = TABLE_SCHEMAS["video_snapshots"]
        raw_schema = TABLE_SCHEMAS["topic_messages"]
        self.snapshots = AppendTable(
            spark, f"{self.output}/video_snapshots.parquet", typed_schema
        )
        self.unreadable = AppendTable(spark, f"{self.output}/unreadable", raw_schema)

    def prepare(self, messages: DataFrame) -> DataFrame:
        column_exprs = {
            "pubdate": parse_site_time(F.col("pubdate")),
            "payload": F.when(F.isnull("bvid"), F.col("payload")),
        }
        return decode_messages(messages).withColumns(column_exprs)

    def process(self, batch: MicroBatch) -> None:
        self.snapshots.append(batch.rows.filter("bvid IS NOT NULL"), batch.number)
        self.unreadable.append(batch.rows.filter("bvid IS NULL"), batch.number)

    def result(self) -> DataFrame:
        return self.snapshots.read()


def stream_snapshot_history(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally load the typed snapshot history from the topic, which has one-day retention."""
    return HistoryJob(spark, output).replay(data_dir, loads)
