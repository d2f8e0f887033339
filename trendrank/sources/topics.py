"""Message topics between the collector and consumer, backed by Kafka or a directory.

Both backends expose ``seq``, ``arrived_at`` and a UTF-8 JSON ``payload``. ``seq`` reflects arrival
order, but a Kafka topic with multiple partitions guarantees this only per video. Readers that
compare ``seq`` across videos must set ``total_order``.
"""

import uuid
from collections.abc import Mapping
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.schemas import MARKER_CATEGORY, TABLE_SCHEMAS
from trendrank.sources.inputs import read_parquet_stream
from trendrank.sources.tables import AppendTable

# For Kafka messages, seq = offset * MAX_KAFKA_PARTITIONS + partition.
MAX_KAFKA_PARTITIONS = 65_536


class FolderTopic:
    """A topic stored as Parquet files with the ``topic_messages`` schema."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._table = AppendTable(
            spark, path, f"{TABLE_SCHEMAS['topic_messages']}, message_key string"
        )

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        """Atomically append messages in ``seq`` order. ``seq`` must be non-negative.

        Retrying with the same ``token`` is idempotent.
        """
        sequenced = messages.withColumn("seq", F.col("seq") + self._next_offset())
        self._table.append_once(
            sequenced.sortWithinPartitions("seq"), token or uuid.uuid4().hex
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("message_key")

    def follow(self, total_order: bool = False) -> DataFrame:
        """Stream messages from the earliest offset. They are always totally ordered."""
        return read_parquet_stream(
            self.spark, self.path, TABLE_SCHEMAS["topic_messages"]
        )

    def _next_offset(self) -> int:
        for batch_id in reversed(self._table.batches()):
            max_seq = self._table.read_batch(batch_id).agg(F.max("seq")).first()[0]
            if max_seq is not None:
                return max_seq + 1
        return 0


class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package in the Spark session."""

    def __init__(
        self, spark: SparkSession, servers: str, name: str, options: Mapping[str, str]
    ) -> None:
        self.spark = spark
        common_options = {"kafka.bootstrap.servers": servers, **options}
        self.read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            **common_options,
        }
        self.write_options = {"topic": name, "kafka.linger.ms": "200", **common_options}

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        """Publish each video's messages in ``seq`` order, followed by the round markers.

        Delivery is at least once and ``token`` is ignored. The redelivery filter removes the
        duplicates caused by retries.
        """
        is_marker = (
            F.col("message_key").startswith(f"{MARKER_CATEGORY}-").eqNullSafe(True)
        )
        for subset in (messages.filter(~is_marker), messages.filter(is_marker)):
            to_kafka_records(subset).write.format("kafka").options(
                **self.write_options
            ).save()

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options)
        )

    def follow(self, total_order: bool = False) -> DataFrame:
        """Stream messages from the earliest offset."""
        records = self.spark.readStream.load(format="kafka", **self.read_options)
        return from_kafka_records(records, total_order)


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open ``kafka://host:port[,host:port]/name`` as a Kafka topic, other addresses as folders.

    Spark Kafka connector options go in the query string, e.g. ``?maxOffsetsPerTrigger=1000000``.
    """
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(spark, address)
    if not url.netloc or not url.path.strip("/"):
        raise ValueError(f"expected kafka://host:port/name, got {address}")
    return KafkaTopic(
        spark, url.netloc, url.path.strip("/"), dict(parse_qsl(url.query))
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka ``key`` and ``value`` columns.

    Kafka preserves order only per producer, so repartition to send each video from a single task.
    """
    ordered = messages.repartition("message_key").sortWithinPartitions("seq")
    return ordered.select(
        F.col("message_key").alias("key"), F.col("payload").alias("value")
    )


def from_kafka_records(records: DataFrame, total_order: bool = False) -> DataFrame:
    """Convert Kafka records to messages. ``seq`` is unique and increases within each partition.

    With ``total_order``, a record outside partition 0 fails the query before it is written.
    """
    partition = F.col("partition")
    if total_order:
        error = F.raise_error(
            "this job needs arrival order, so the topic needs one partition"
        )
        partition = F.when(partition == 0, partition).otherwise(error)
    return records.select(
        (F.col("offset") * MAX_KAFKA_PARTITIONS + partition).alias("seq"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )
