"""Compute growth metrics from a stream of snapshots."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.scoring import EXACT_SUM_TYPE, exact_mean, weighted_sum
from trendrank.functions.times import duration_micros, micros_between, period_end
from trendrank.operators.growth import is_timely, is_usable
from trendrank.operators.ordered import with_running_aggregates
from trendrank.operators.ranking import (
    compute_category_totals,
    merge_totals,
    totals_ddl,
)
from trendrank.operators.sliding import explode_to_windows
from trendrank.schemas import COUNT_COLUMNS, COUNTS_DDL, DELTA_COLUMNS, DELTAS_DDL
from trendrank.settings import ALLOWED_LATENESS, WINDOW_LENGTH, WINDOW_SLIDE, Scoring
from trendrank.sources.tables import AppendTable, KeyedTable, OverwriteTable
from trendrank.streaming.job import (
    DEFAULT_LOADS,
    MicroBatch,
    InputSpec,
    StreamJob,
    cached,
)
from trendrank.streaming.state import LastRows, PreviousCounters

__all__ = [
    "DeltasJob",
    "OrderedDeltasJob",
    "SlidingGrowthJob",
    "stream_deltas",
    "stream_ordered_deltas",
    "stream_sliding_growth",
]

_MEASURED = ("seq", "bvid", "category", "collect_time", *COUNT_COLUMNS)
BY_OFFSET = InputSpec("video_snapshots", "seq", ("round_id", *_MEASURED))
BY_ARRIVAL = InputSpec("video_snapshots", "arrived_at", ("arrived_at", *_MEASURED))


class DeltasJob(StreamJob):
    """Append each snapshot's counter deltas to ``deltas`` as it arrives."""

    feeds = (BY_OFFSET,)

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        schema = (
            f"seq bigint, bvid string, round_id bigint, category string, {DELTAS_DDL}"
        )
        self.deltas = AppendTable(spark, f"{self.output}/deltas", schema)
        self.counters = PreviousCounters(spark, self.state)

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        return snapshots.filter(is_usable())

    def process(self, batch: MicroBatch) -> None:
        self.deltas.append(self.counters.advance(batch.rows, batch), batch.number)

    def result(self) -> DataFrame:
        return self.deltas.read()


class OrderedDeltasJob(StreamJob):
    """Append counter deltas to ``deltas``, dropping out-of-order and duplicate snapshots.

    A snapshot is accepted only if it was collected after all earlier arrivals for its video. After
    a gap longer than ``max_idle``, ``starts_anew`` is set and the deltas equal the full counters.
    """

    feeds = (BY_ARRIVAL,)

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
        *,
        lateness: timedelta = ALLOWED_LATENESS,
        max_idle: timedelta = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self.lateness, self.max_idle = lateness, max_idle
        self.deltas = AppendTable(
            spark,
            f"{self.output}/deltas",
            f"seq bigint, bvid string, collect_time timestamp, starts_anew boolean, {DELTAS_DDL}",
        )
        schema = f"bvid string, collect_time timestamp, arrived_at timestamp, seq bigint, {COUNTS_DDL}"
        self.accepted = LastRows(spark, f"{self.state}/last_accepted", schema, ["bvid"])

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        return snapshots.filter(is_timely(self.lateness)).fillna(0, list(COUNT_COLUMNS))

    def process(self, batch: MicroBatch) -> None:
        # The last accepted snapshot is the running maximum of this struct: the latest
        # collect_time, with ties broken by earliest arrival and then lowest seq.
        snapshot_struct = F.struct(
            "collect_time",
            F.bitwise_not(F.unix_micros("arrived_at")).alias("early"),
            F.bitwise_not("seq").alias("low"),
            *COUNT_COLUMNS,
        )
        with_previous = with_running_aggregates(
            batch.rows,
            ["bvid"],
            ["arrived_at", "seq"],
            {"last": (F.max, snapshot_struct)},
            earlier=self.accepted.recall(batch),
        )
        gap = micros_between("last.collect_time", "collect_time")
        is_reset = gap.isNull() | (gap > duration_micros(self.max_idle))
        accepted = with_previous.filter(gap.isNull() | (gap > 0)).withColumn(
            "starts_anew", is_reset
        )
        delta_exprs = {
            delta: F.expr(f"try_subtract({count}, if(starts_anew, 0, last.{count}))")
            for count, delta in zip(COUNT_COLUMNS, DELTA_COLUMNS)
        }
        # Older state can be evicted: any future snapshot would exceed max_idle and reset anyway.
        is_active = F.col("collect_time") >= batch.before_last_arrival(
            self.lateness + self.max_idle
        )
        with cached(accepted.withColumns(delta_exprs).drop("last")) as deltas:
            self.deltas.append(deltas, batch.number)
            self.accepted.remember(deltas, ["collect_time"], batch, keep=is_active)

    def result(self) -> DataFrame:
        return self.deltas.read()


class SlidingGrowthJob(StreamJob):
    """Upsert each category's sliding-window growth into ``window_growth``.

    State is retained only for windows that a snapshot within the allowed ``lateness`` can update.
    """

    feeds = (BY_ARRIVAL,)

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
        *,
        scoring: Scoring = Scoring(),
        length: timedelta = WINDOW_LENGTH,
        slide: timedelta = WINDOW_SLIDE,
        lateness: timedelta = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self.scoring = scoring
        self.length = length
        self.slide = slide
        self.lateness = lateness
        self.windows = KeyedTable(
            spark,
            f"{self.output}/window_growth",
            "window_end timestamp, category string, avg_growth double, sum_delta bigint, "
            "cnt bigint",
            ["window_end", "category"],
        )
        schema = f"window_end timestamp, {totals_ddl(EXACT_SUM_TYPE)}"
        self.open_windows = OverwriteTable(spark, f"{self.state}/open_windows", schema)
        self.counters = PreviousCounters(spark, self.state)

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        return snapshots.filter(is_timely(self.lateness))

    def process(self, batch: MicroBatch) -> None:
        deltas = self.counters.advance(batch.rows, batch, ["arrived_at", "seq"])
        pane_end = period_end("collect_time", self.slide).alias("pane_end")
        panes = compute_category_totals(
            deltas, [pane_end], F.sum(weighted_sum(self.scoring.weights))
        )
        updates = explode_to_windows(panes, self.length, self.slide)
        partials = self.open_windows.read(batch.number).unionByName(
            updates, allowMissingColumns=True
        )
        has_changed = (F.count("pane_end") > 0).alias("has_changed")
        with cached(merge_totals(partials, ["window_end"], has_changed)) as totals:
            metrics = {
                "avg_growth": exact_mean("total", "cnt"),
                "sum_delta": F.col("sum_delta").try_cast("bigint"),
            }
            self.windows.upsert(
                totals.filter("has_changed").withColumns(metrics), batch.number
            )
            is_open = F.col("window_end") > batch.before_last_arrival(self.lateness)
            self.open_windows.replace(totals.filter(is_open), batch.number)

    def result(self) -> DataFrame:
        return self.windows.read()


def stream_deltas(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Emit each snapshot's deltas, persisting every video's last counters across restarts."""
    return DeltasJob(spark, output).replay(data_dir, loads)


def stream_ordered_deltas(
    spark: SparkSession,
    data_dir: str,
    *,
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Emit deltas only for snapshots that advance their video's event time."""
    return OrderedDeltasJob(spark, output).replay(data_dir, loads)


def stream_sliding_growth(
    spark: SparkSession,
    data_dir: str,
    *,
    scoring: Scoring = Scoring(),
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Aggregate each category's growth over 24-hour windows that slide by five minutes."""
    return SlidingGrowthJob(spark, output, scoring=scoring).replay(data_dir, loads)
