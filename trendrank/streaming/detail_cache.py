"""Join a stream of listing entries to a stream of cached detail responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.item_fields import count_columns
from trendrank.operators.details import parse_details, with_cached_response
from trendrank.operators.items import extract_entry_bvids
from trendrank.schemas import COUNTS_DDL
from trendrank.settings import Collecting
from trendrank.sources.tables import AppendTable, OverwriteTable
from trendrank.streaming.job import DEFAULT_LOADS, InputSpec
from trendrank.streaming.waiting import ANSWER_DDL, TwoStreamJob, PendingRows

__all__ = ["DetailCacheJob", "stream_detail_cache"]


class DetailCacheJob(TwoStreamJob):
    """Append each listing entry to ``served_entries`` once, with its cached detail response.

    Either stream may run ahead. An entry is buffered until the response stream passes its
    timestamp, and a response is evicted once the entry stream passes its expiry. A stream-stream
    join would instead pair every entry of a frequently listed video with all its recent responses.
    ``pause`` writes the pending entries, with their current matches, to ``open_entries``.
    """

    feeds = (
        InputSpec("listing_entries", "fetched_at", ("entry_id", "fetched_at", "item")),
        InputSpec("detail_responses", "requested_at"),
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
        *,
        collecting: Collecting = Collecting(),
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self.lifetime = collecting.cache_lifetime
        schema = f"entry_id bigint, bvid string, request_id bigint, {COUNTS_DDL}"
        self.served = AppendTable(spark, f"{self.output}/served_entries", schema)
        self.open = OverwriteTable(spark, f"{self.output}/open_entries", schema)
        schema = f"entry_id bigint, fetched_at timestamp, {ANSWER_DDL}"
        self.held = PendingRows(spark, f"{self.state}/waiting", schema, self.lifetime)

    def prepare(self, entries: DataFrame, responses: DataFrame) -> DataFrame:
        is_usable = F.expr("kind = 'view' AND succeeded AND bvid IS NOT NULL").alias(
            "is_answer"
        )
        details = parse_details(responses).select(
            "bvid", "request_id", "requested_at", is_usable, "has_counters", "counts"
        )
        return extract_entry_bvids(entries).unionByName(
            details, allowMissingColumns=True
        )

    def serve(self, items: DataFrame, responses: DataFrame, batch_id: int) -> None:
        self.served.append(self._matched(items, responses), batch_id)

    def provisional(self) -> DataFrame:
        buffered = self.held.read()
        return self._matched(
            buffered.filter("is_answer IS NULL"), buffered.filter("is_answer")
        )

    def result(self) -> DataFrame:
        return self.served.read().unionByName(self.open.read())

    def _matched(self, items: DataFrame, responses: DataFrame) -> DataFrame:
        entries = items.select("entry_id", "bvid", "fetched_at")
        matched = with_cached_response(entries, responses, ["entry_id"], self.lifetime)
        counts = count_columns("answer.counts")
        return matched.select("entry_id", "bvid", "answer.request_id", *counts)


def stream_detail_cache(
    spark: SparkSession,
    data_dir: str,
    *,
    collecting: Collecting = Collecting(),
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Enrich each streamed entry with counters from its video's latest unexpired response."""
    return DetailCacheJob(spark, output, collecting=collecting).replay(data_dir, loads)
