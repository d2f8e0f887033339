"""Streaming collector jobs that process responses as they arrive."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.item_fields import sums_to_zero
from trendrank.operators.collecting import (
    to_snapshots,
    extract_clean_items,
    is_publishable,
    apply_aliases_and_validate,
    rejected_items,
    repair_zero_items,
)
from trendrank.operators.details import is_lookup_enabled, parse_details
from trendrank.operators.messages import (
    encode_messages,
    build_round_markers,
    with_offsets,
)
from trendrank.schemas import COUNTS_DDL
from trendrank.settings import NON_ZERO_ONLY, WITH_LOOKUPS, Collecting
from trendrank.sources.inputs import read_table
from trendrank.sources.tables import AppendTable
from trendrank.sources.topics import open_topic
from trendrank.streaming.dedup import first_sightings
from trendrank.streaming.job import (
    DEFAULT_LOADS,
    MicroBatch,
    InputSpec,
    StreamJob,
    cached,
)
from trendrank.streaming.polls import POLL_KEYS, TURN_TYPE, PollTables
from trendrank.streaming.waiting import ANSWER_DDL, TwoStreamJob, PendingRows

__all__ = [
    "CollectorJob",
    "NewVideosJob",
    "EnrichingCollectorJob",
    "stream_collect_snapshots",
    "stream_collect_new_videos",
    "stream_collector_tallies",
    "stream_collect_enriched_snapshots",
]

_VIDEO = (
    "bvid string, title string, pubdate timestamp_ntz, category string, duration bigint, "
    f"{COUNTS_DDL}, collect_time timestamp"
)
_ORIGIN = "round_id bigint, response_id bigint, pos int"
_RESPONSE = ("response_id", *POLL_KEYS, "fetched_at", "rid")
_VERDICT = ("item", "reasons", "readable", "is_zero")


class CollectorJob(StreamJob):
    """Publish valid items immediately, and a marker as soon as each poll closes.

    A poll closes when its last category or a later poll arrives, and its counts are then printed.
    Published rows are also appended to ``snapshots``, and invalid items to ``rejected_items``.
    With ``dedup`` enabled, previously seen IDs are kept in Spark's state store.
    """

    feeds = (InputSpec("listing_responses", "response_id"),)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
        *,
        categories: DataFrame,
        collecting: Collecting = Collecting(),
        topic: str | None = None,
        show: Callable[[str], None] = print,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self.categories = categories
        self.collecting = collecting
        self.show = show
        self.topic = open_topic(spark, topic or f"{self.output}/topic")
        schema = f"{_VIDEO}, {_ORIGIN}, marker string, repaired_by string"
        self.snapshots = AppendTable(spark, f"{self.output}/snapshots", schema)
        schema = f"{_ORIGIN}, category string, item string, reasons array<string>"
        self.rejected = AppendTable(spark, f"{self.output}/rejected_items", schema)
        self.polls = PollTables(spark, self.output, self.state, categories)

    def prepare(self, responses: DataFrame) -> DataFrame:
        """Return items with their validation results, plus one ``poll_time`` row per response."""
        if self.collecting.stat_lookup or self.collecting.view_lookup:
            raise ValueError("only stream_collect_enriched_snapshots looks up details")
        validated = apply_aliases_and_validate(
            extract_clean_items(responses, self.categories, self.collecting)
        )
        items = self._outcomes(validated)
        if self.collecting.dedup:
            deduped = first_sightings(
                items.filter("sent").drop(*_VERDICT), ["response_id", "pos"]
            )
            item_statuses = items.select(
                "round_id", "response_id", "pos", "category", *_VERDICT
            )
            items = deduped.unionByName(item_statuses, allowMissingColumns=True)
        return items.unionByName(responses.select(*_RESPONSE), allowMissingColumns=True)

    def process(self, batch: MicroBatch) -> None:
        is_item = F.isnull("poll_time")
        self._publish(
            batch.rows.filter(~is_item), batch.rows.filter(is_item), batch.number
        )

    def result(self) -> DataFrame:
        return self.snapshots.read().drop("repaired_by")

    def _turn(self, fetched_at: str) -> Column:
        """Return a sort key that increases in the order responses are read."""
        return F.col("response_id").cast(TURN_TYPE)

    def _outcomes(self, validated: DataFrame) -> DataFrame:
        snapshots = to_snapshots(validated, "repaired_by", *_VERDICT)
        return snapshots.withColumn("sent", is_publishable(self.collecting))

    def _publish(
        self,
        responses: DataFrame,
        items: DataFrame,
        batch_id: int,
        input_ends: bool = False,
    ) -> None:
        responses = responses.select(*_RESPONSE, self._turn("fetched_at").alias("turn"))
        flags = {
            "nonzero_items": F.expr("readable AND NOT is_zero"),
            "zero_items": F.expr("readable AND is_zero"),
            "total_raw": is_publishable(self.collecting),
        }
        self.polls.count(responses, items.withColumns(flags), batch_id)
        closed_polls = self.polls.close(responses, batch_id, input_ends)

        # Sort a marker after the items of its poll's last response, but before a later poll's.
        step = F.when(F.col("is_own"), 1).when(~F.col("is_own"), -1).otherwise(0)
        markers = build_round_markers(closed_polls, "poll_time", "turn", "is_own")
        outgoing = (
            items.filter("sent")
            .withColumn("turn", self._turn("collect_time"))
            .unionByName(markers, allowMissingColumns=True)
            .withColumns(
                {"step": step, "arrived_at": F.coalesce("closed_at", "collect_time")}
            )
        )
        self.snapshots.append(outgoing, batch_id)
        self.rejected.append(
            rejected_items(items.filter("reasons IS NOT NULL")), batch_id
        )
        messages = encode_messages(
            with_offsets(outgoing, ["turn", "step", "pos", *POLL_KEYS])
        )
        self.topic.publish(messages, self.token(batch_id))
        self.polls.report(closed_polls, self.show)


class NewVideosJob(CollectorJob):
    """Streaming collector that publishes only the first valid listing of each video.

    Polls with no new videos still produce counts and markers.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
        *,
        categories: DataFrame,
        collecting: Collecting = NON_ZERO_ONLY,
        topic: str | None = None,
        show: Callable[[str], None] = print,
    ) -> None:
        options = {
            "collecting": replace(collecting, dedup=True),
            "topic": topic,
            "show": show,
        }
        super().__init__(spark, output, checkpoint, categories=categories, **options)

    def result(self) -> DataFrame:
        return super().result().filter("marker IS NULL").drop("marker")


class EnrichingCollectorJob(TwoStreamJob, CollectorJob):
    """Streaming collector that repairs zero-count items from a second stream of detail responses.

    Each listing response is buffered in full until the detail stream passes its timestamp, so a
    marker never precedes its poll's items. A ``stat`` response applies only to the listing it was
    requested for.
    """

    feeds = (
        InputSpec("listing_responses", "fetched_at"),
        InputSpec("detail_responses", "requested_at"),
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
        *,
        categories: DataFrame,
        collecting: Collecting = WITH_LOOKUPS,
        topic: str | None = None,
        show: Callable[[str], None] = print,
    ) -> None:
        if collecting.dedup:
            raise ValueError(
                "stream_collect_new_videos is the collector that de-duplicates"
            )
        options = {"collecting": collecting, "topic": topic, "show": show}
        super().__init__(spark, output, checkpoint, categories=categories, **options)
        schema = (
            f"{ANSWER_DDL}, kind string, {_ORIGIN}, poll_time timestamp, fetched_at timestamp, "
            "rid bigint, category string, title string, pubdate timestamp_ntz, duration bigint, "
            "alias_counts array<bigint>, readable boolean, faults array<string>, item variant, "
            "repaired_by string"
        )
        self.held = PendingRows(
            spark, f"{self.state}/waiting", schema, collecting.cache_lifetime
        )

    def prepare(self, responses: DataFrame, details: DataFrame) -> DataFrame:
        is_usable = (
            is_lookup_enabled(self.collecting)
            & F.col("succeeded")
            & F.isnotnull("bvid")
        )
        parsed_details = (
            parse_details(details).withColumn("is_answer", is_usable).drop("succeeded")
        )
        return (
            extract_clean_items(responses, self.categories, self.collecting)
            .unionByName(responses.select(*_RESPONSE), allowMissingColumns=True)
            .unionByName(parsed_details, allowMissingColumns=True)
        )

    def serve(self, items: DataFrame, details: DataFrame, batch_id: int) -> None:
        responses = items.filter("poll_time IS NOT NULL")
        listings = items.filter("poll_time IS NULL")
        is_zero = sums_to_zero("counts")
        stat_keys = ["round_id", "bvid", "fetched_at"]
        repaired = repair_zero_items(
            listings.filter(is_zero), details, self.collecting, stat_keys
        )
        validated = apply_aliases_and_validate(
            repaired.unionByName(listings.filter(~is_zero))
        )
        with cached(self._outcomes(validated)) as snapshots:
            self._publish(responses, snapshots, batch_id, input_ends=batch_id % 2 == 1)

    def result(self) -> DataFrame:
        snapshots = self.snapshots.read().filter("marker IS NULL").drop("marker")
        leading_cols = ["response_id", "pos", "round_id"]
        return snapshots.select(*leading_cols, *snapshots.drop(*leading_cols).columns)

    def _turn(self, fetched_at: str) -> Column:
        return F.expr(f"unix_micros({fetched_at}) * {2**64}BD + response_id").cast(
            TURN_TYPE
        )


def stream_collect_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    collecting: Collecting = Collecting(),
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish validated snapshots as listings arrive, and close each poll with a marker."""
    categories = read_table(spark, data_dir, "categories")
    job = CollectorJob(
        spark, output, categories=categories, collecting=collecting, topic=topic
    )
    return job.replay(data_dir, loads)


def stream_collect_new_videos(
    spark: SparkSession,
    data_dir: str,
    *,
    collecting: Collecting = NON_ZERO_ONLY,
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish only the first valid, non-zero listing of each video."""
    categories = read_table(spark, data_dir, "categories")
    job = NewVideosJob(
        spark, output, categories=categories, collecting=collecting, topic=topic
    )
    return job.replay(data_dir, loads)


def stream_collector_tallies(
    spark: SparkSession,
    data_dir: str,
    *,
    collecting: Collecting = NON_ZERO_ONLY,
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish new videos and count zero, non-zero, valid and sent items per poll and category."""
    categories = read_table(spark, data_dir, "categories")
    job = NewVideosJob(
        spark, output, categories=categories, collecting=collecting, topic=topic
    )
    job.replay(data_dir, loads)
    return job.polls.read()


def stream_collect_enriched_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    collecting: Collecting = WITH_LOOKUPS,
    input_ends: bool = True,
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish snapshots as listings arrive, repairing zero-count items from the detail stream.

    Set ``input_ends=False`` if more input is expected; the latest items then remain buffered.
    """
    options = {
        "categories": read_table(spark, data_dir, "categories"),
        "collecting": collecting,
    }
    job = EnrichingCollectorJob(spark, output, topic=topic, **options)
    job.replay(data_dir, loads)
    if input_ends:
        job.finish()
    return job.result()
