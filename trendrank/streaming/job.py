"""Base classes for streaming jobs: startup, checkpoint recovery and replay of stored tables."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendrank.functions.times import instant, duration_micros
from trendrank.schemas import TABLE_SCHEMAS
from trendrank.sources.folders import Folder
from trendrank.sources.inbox import Inbox
from trendrank.sources.inputs import read_parquet_stream, read_table
from trendrank.sources.loads import split_into_loads
from trendrank.sources.scratch import create_scratch_folder
from trendrank.sources.tables import OverwriteTable, Table

DEFAULT_LOADS = 2

# Each load is cached during processing, so a replay adds one load per this much Parquet per core.
LOAD_BYTES_PER_CORE = 128 * 1024 * 1024


@dataclass(frozen=True)
class InputSpec:
    """A job input: its source table, arrival-order column and required columns."""

    table: str
    order: str
    columns: tuple[str, ...] = ("*",)
    needs_total_order: bool = False

    @property
    def key(self) -> str:
        """The primary key, which is the first column of every input table."""
        return TABLE_SCHEMAS[self.table].split()[0]


@dataclass(frozen=True)
class MicroBatch:
    """A cached micro-batch with its batch ID (``number``) and row count (``size``)."""

    rows: DataFrame
    number: int
    size: int

    def before_last_arrival(self, delay: timedelta) -> Column:
        """Return the batch's latest ``arrived_at`` minus ``delay``."""
        return instant(
            self.rows.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
            - duration_micros(delay)
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` across the writes of one micro-batch. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class StreamJob(ABC):
    """A streaming query whose micro-batches write to tables under ``output``.

    Spark checkpoints the offsets and retries a batch after a failure. Every output and state table
    is committed under the batch ID and read as of the previous batch, so retries are idempotent:
    no rows are lost or duplicated.
    """

    feeds: tuple[InputSpec, ...]
    output_mode = "append"
    open: OverwriteTable | None = None

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
    ) -> None:
        self.spark = spark
        self.output = output or create_scratch_folder(spark)
        self.checkpoint = checkpoint or f"{self.output}/_checkpoint"
        self.state = f"{self.checkpoint}/tables"

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan from one stream per input in ``feeds``."""

    @abstractmethod
    def process(self, batch: MicroBatch) -> None:
        """Write the output and state for one non-empty micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def provisional(self) -> DataFrame | None:
        """Return the rows the job would add if the input ended now, for the ``open`` table."""
        return None

    def pause(self) -> None:
        """Write the provisional rows. They are cleared when the job restarts."""
        if (rows := self.provisional()) is not None:
            self.open.replace(rows)

    def finish(self) -> None:
        """Mark the input as complete and flush any buffered rows."""
        self.pause()

    def start(
        self, *streams: DataFrame, trigger_seconds: float | None = None
    ) -> StreamingQuery:
        """Start or resume the query. With no trigger interval, process available data and stop."""
        return self._launch(self._plan(streams), trigger_seconds)

    def replay(self, data_dir: str, loads: int = DEFAULT_LOADS) -> DataFrame:
        """Stream the stored input tables through the job, pause it and return its result.

        A stored table's files are unordered, so its rows are staged in consecutive loads (more
        than ``loads`` for a large table), and the query resumes from its checkpoint once per load.
        A later replay with the same checkpoint picks up the rows that have not been staged yet.
        """
        inboxes, pending_loads = [], []
        load_bytes = LOAD_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        for spec in self.feeds:
            rows = read_table(self.spark, data_dir, spec.table).select(*spec.columns)
            inbox = Inbox(
                f"{self.checkpoint}/inbox/{spec.table}", rows, spec.key, spec.order
            )
            _, table_bytes = Folder(
                self.spark, f"{data_dir}/{spec.table}.parquet"
            ).files_and_bytes()
            num_loads = loads + table_bytes // load_bytes
            inboxes.append(inbox)
            pending_loads.append(
                split_into_loads(inbox.not_landed(), spec.order, num_loads)
            )

        streams = [
            read_parquet_stream(self.spark, inbox.folder.path, inbox.schema)
            for inbox in inboxes
        ]
        plan = self._plan(streams)
        # Run at least once, even with no new loads, to process files staged by a failed replay.
        for next_loads in list(zip_longest(*pending_loads)) or [()]:
            for inbox, load in zip(inboxes, next_loads):
                if load is not None:
                    inbox.land(load)
            self._launch(plan, trigger_seconds=None).awaitTermination()
        self.pause()
        return self.result()

    def token(self, batch_id: int) -> str:
        """Return a token unique to this job and batch, for sinks shared with other jobs."""
        return f"{uuid.uuid5(uuid.NAMESPACE_URL, self.checkpoint).hex}-{batch_id}"

    def _plan(self, streams: Sequence[DataFrame]) -> DataFrame:
        inputs = zip(self.feeds, streams, strict=True)
        return self.prepare(*(stream.select(*spec.columns) for spec, stream in inputs))

    def _launch(self, plan: DataFrame, trigger_seconds: float | None) -> StreamingQuery:
        checkpoint_dir = Folder(self.spark, f"{self.checkpoint}/query")
        # A new checkpoint restarts batch IDs at 0, so existing tables would skip its writes.
        tables = [table for table in vars(self).values() if isinstance(table, Table)]
        if not checkpoint_dir.exists() and any(
            n >= 0 for table in tables for n in table.batches()
        ):
            raise ValueError(
                f"{self.output} holds results that {self.checkpoint} does not know"
            )
        self._withdraw()
        writer = (
            plan.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir.path)
            .foreachBatch(self._run_batch)
        )
        if trigger_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()

    def _withdraw(self) -> None:
        if self.open and self.open.batches() and not self.open.read().isEmpty():
            self.open.replace(self.open.read().limit(0))

    def _run_batch(self, rows: DataFrame, batch_id: int) -> None:
        # The count also forces Spark's stateful operators to commit, even if no write follows.
        with cached(rows):
            if row_count := rows.count():
                self.process(MicroBatch(rows, batch_id, row_count))


class BufferedStreamJob(StreamJob):
    """A job that buffers rows whose result can still change with later input.

    Micro-batches commit under even batch IDs; odd IDs are reserved for ``finish``, which finalizes
    the buffered rows. ``pause`` leaves them buffered.
    """

    held: OverwriteTable

    @abstractmethod
    def settle(self, rows: DataFrame, batch_id: int, is_last: bool) -> None:
        """Write the buffered and new ``rows`` that are final, then overwrite ``held``."""

    def process(self, batch: MicroBatch) -> None:
        batch_id = 2 * batch.number
        rows = self.held.read(before=batch_id).unionByName(
            batch.rows, allowMissingColumns=True
        )
        self.settle(rows, batch_id, is_last=False)

    def finish(self) -> None:
        last_id = max(self.held.batches(), default=-1)
        if last_id % 2 == 0:
            self._withdraw()
            self.settle(self.held.read(), last_id + 1, is_last=True)
