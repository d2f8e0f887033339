"""Buffer listing items until detail responses catch up, and responses until they expire.

Either stream may run far ahead, so each micro-batch is stored once, along with the event-time
progress of both streams. Pending rows are derived from that progress, so state is never
rewritten, and a whole batch is evicted once none of its rows is needed.
"""

from abc import abstractmethod
from dataclasses import asdict, dataclass, fields, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendrank.functions.times import duration_micros
from trendrank.sources.tables import Table
from trendrank.streaming.job import MicroBatch, StreamJob, cached

_MIN_TIMESTAMP_US = -(2**62)

ANSWER_DDL = (
    "bvid string, request_id bigint, requested_at timestamp, is_answer boolean, "
    "has_counters boolean, counts array<bigint>"
)


@dataclass(frozen=True)
class StreamProgress:
    """The maximum event times of both streams and of the batch itself, in epoch microseconds.

    Items in batches up to ``settled`` have been written, regardless of their event time.
    """

    items_at: int = _MIN_TIMESTAMP_US
    answers_at: int = _MIN_TIMESTAMP_US
    batch_at: int = _MIN_TIMESTAMP_US
    settled: int = -1


class PendingRows(Table):
    """A state table of buffered items and responses, with their event time in ``at``.

    ``is_answer`` is null for items and true for usable responses.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, ttl: timedelta
    ) -> None:
        super().__init__(spark, path, f"{schema}, at bigint")
        self.lifetime = duration_micros(ttl)
        self._progress: dict[int, StreamProgress] = {}

    def add(self, rows: DataFrame, batch_id: int, progress: StreamProgress) -> None:
        markers = [f"_{name}={value}" for name, value in asdict(progress).items()]
        self._commit(rows, batch_id, empty_folders=markers)

    def progress(self, before: int | None = None) -> StreamProgress:
        return (
            self._progress_of(batch_ids[-1])
            if (batch_ids := self.batches(before))
            else StreamProgress()
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the pending items and unexpired responses."""
        progress = self.progress(before)
        schema = StructType([*self.schema]).add("batch", "long")
        rows = self._scan(map(self._path, self._live_batches(before)), schema)
        is_pending = f"is_answer IS NULL AND at >= {progress.answers_at} AND batch > {progress.settled}"
        return rows.filter(
            f"{is_pending} OR is_answer AND at > {self._expiry(progress)}"
        ).drop("batch")

    def _expiry(self, progress: StreamProgress) -> int:
        return min(progress.items_at, progress.answers_at) - self.lifetime

    def _progress_of(self, batch_id: int) -> StreamProgress:
        if batch_id not in self._progress:
            markers = dict(
                name.partition("=")[::2] for name in self._batch(batch_id).names()
            )
            self._progress[batch_id] = StreamProgress(
                *(int(markers[f"_{f.name}"]) for f in fields(StreamProgress))
            )
        return self._progress[batch_id]

    def _live_batches(self, before: int | None) -> list[int]:
        cutoff = self._expiry(self.progress(before))
        batch_ids = self.batches(before)
        return [
            n for n in batch_ids[:-1] if self._progress_of(n).batch_at > cutoff
        ] + batch_ids[-1:]


class TwoStreamJob(StreamJob):
    """A job whose plan is a union of items (with ``fetched_at``) and responses (``ANSWER_DDL``).

    An item is ready once the response stream passes its event time. Unusable responses stay in
    the plan because they still advance their stream's progress. Micro-batches commit under even
    batch IDs; odd IDs are reserved for ``finish``.
    """

    held: PendingRows

    @abstractmethod
    def serve(self, items: DataFrame, responses: DataFrame, batch_id: int) -> None:
        """Write the final results for items that no future response can affect."""

    def process(self, batch: MicroBatch) -> None:
        batch_id = 2 * batch.number
        previous = self.held.progress(2 * batch.number)
        event_times = [F.unix_micros("fetched_at"), F.unix_micros("requested_at")]
        max_times = batch.rows.agg(
            *(F.coalesce(F.max(time), F.lit(_MIN_TIMESTAMP_US)) for time in event_times)
        ).first()
        max_item_time, max_response_time = map(
            max, max_times, (previous.items_at, previous.answers_at)
        )

        new_rows = batch.rows.withColumn("at", F.coalesce(*event_times)).filter(
            "is_answer IS NOT false"
        )
        is_ready = F.expr(f"is_answer IS NULL AND at < {max_response_time}")
        combined = self.held.read(batch_id).unionByName(new_rows)
        self._serve(
            combined.filter(is_ready | F.expr(f"is_answer AND at <= {max_item_time}")),
            batch_id,
        )
        progress = StreamProgress(
            max_item_time, max_response_time, max(max_times), previous.settled
        )
        self.held.add(new_rows.filter(~is_ready), batch_id, progress)

    def finish(self) -> None:
        last_id = max(self.held.batches(), default=-1)
        if last_id % 2 == 0:
            self._withdraw()
            rows = self.held.read()
            self._serve(rows, last_id + 1)
            self.held.add(
                rows.limit(0),
                last_id + 1,
                replace(self.held.progress(), settled=last_id),
            )

    def _serve(self, rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            self.serve(
                rows.filter("is_answer IS NULL"), rows.filter("is_answer"), batch_id
            )
