"""Live consumer that summarizes each trigger's input, then scores and prints its latest round."""

from collections.abc import Callable
from datetime import timedelta
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.scoring import as_of_time, is_retained, score
from trendrank.operators.growth import with_deltas
from trendrank.operators.messages import decode_messages
from trendrank.operators.ordered import with_row_number
from trendrank.operators.ranking import build_leaderboard, top_videos
from trendrank.operators.report import build_report_lines, build_trigger_notices
from trendrank.operators.triggers import profile_triggers, trigger_time
from trendrank.schemas import COUNTS_DDL, MARKER_CATEGORY
from trendrank.settings import TRIGGER_INTERVAL, Scoring
from trendrank.sources.tables import AppendTable, KeyedTable, OverwriteTable
from trendrank.streaming.job import (
    DEFAULT_LOADS,
    MicroBatch,
    InputSpec,
    BufferedStreamJob,
    cached,
)
from trendrank.streaming.rankings import BOARD_DDL, SCORED_COLUMNS, VIDEO_DDL
from trendrank.streaming.state import PreviousCounters

__all__ = ["LiveConsumerJob", "live_trending_consumer", "stream_trigger_notices"]

_ORDER = ("batch_no", "seq")


class LiveConsumerJob(BufferedStreamJob):
    """Print and store each trigger's notices and its latest round's category and video rankings.

    Older rounds in a trigger are skipped and do not update counter state. On a live topic, each
    micro-batch is a trigger. With ``arrival_clock``, intended for backlogs, a trigger is an
    arrival-time window of length ``interval``, scored as of the window end regardless of
    micro-batch boundaries. The latest window may still receive data: its ``notices`` rows are
    upserted, and it is appended to ``rankings`` once a later window starts. A report may be
    printed twice, but is stored exactly once.
    """

    feeds = (InputSpec("topic_messages", "arrived_at"),)

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
        *,
        scoring: Scoring = Scoring(as_of=None),
        arrival_clock: bool = False,
        interval: timedelta = TRIGGER_INTERVAL,
        control_category: str = MARKER_CATEGORY,
        show: Callable[[str], None] = print,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self.scoring = scoring
        self.arrival_clock = arrival_clock
        self.interval = interval
        self.control_category = control_category
        self.show = show
        schema = f"batch_no bigint, trigger_time timestamp, {BOARD_DDL}, {VIDEO_DDL}"
        self.rankings = AppendTable(spark, f"{self.output}/rankings", schema)
        self.open = OverwriteTable(spark, f"{self.output}/open_rankings", schema)
        schema = "trigger_time timestamp, line_no int, batch_no bigint, notice string"
        self.notices = KeyedTable(
            spark, f"{self.output}/notices", schema, ["batch_no", "line_no"]
        )
        self.counters = PreviousCounters(spark, self.state)
        self.held = OverwriteTable(
            spark,
            f"{self.state}/open_trigger",
            "seq bigint, round_id bigint, category string, bvid string, collect_time timestamp, "
            f"{COUNTS_DDL}, title string, trigger_time timestamp, is_usable boolean, "
            "batch_no bigint, is_scored boolean",
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        as_of = (
            trigger_time(self.interval)
            if self.arrival_clock
            else as_of_time(self.scoring)
        )
        is_usable = (F.col("category") != self.control_category) & is_retained(
            self.scoring, as_of
        )
        derived_cols = (as_of.alias("trigger_time"), is_usable.alias("is_usable"))
        return decode_messages(messages).select(*SCORED_COLUMNS, "title", *derived_cols)

    def settle(self, rows: DataFrame, batch_id: int, is_last: bool) -> None:
        first_batch_no = self._first_batch_no(batch_id)
        with cached(profile_triggers(rows, F.col("is_usable"))) as profiles:
            n_triggers, n_rows = profiles.agg(F.count("*"), F.sum("messages")).first()
            triggers = with_row_number(profiles, [], ["trigger_time"], "batch_no")
            triggers = triggers.withColumn(
                "batch_no", F.col("batch_no") - 1 + first_batch_no
            )
            self.notices.upsert(build_trigger_notices(triggers), batch_id)

            latest_rounds = triggers.select("trigger_time", "batch_no", "max_round")
            flagged = rows.drop("batch_no").join(latest_rounds, "trigger_time")
            flagged = flagged.withColumn(
                "is_scored", F.expr("is_usable AND round_id = max_round")
            )
            n_closed = (
                n_triggers - 1 if self.arrival_clock and not is_last else n_triggers
            )
            is_closed = F.col("batch_no") < first_batch_no + n_closed
            with cached(flagged):
                batch = MicroBatch(
                    flagged.filter(is_closed & F.col("is_scored")),
                    batch_id,
                    n_rows or 0,
                )
                deltas = self.counters.advance(batch.rows, batch, _ORDER)
                self.rankings.append(self._ranked(deltas), batch_id)
                self.held.replace(flagged.filter(~is_closed), batch_id)
        self._report(
            range(first_batch_no, first_batch_no + n_closed),
            self.rankings.read_batch(batch_id),
        )

    def provisional(self) -> DataFrame:
        rows = self.held.read().filter("is_scored")
        batch = MicroBatch(rows, max(self.held.batches(), default=0) + 1, rows.count())
        return self._ranked(
            with_deltas(rows, order=_ORDER, earlier=self.counters.recall(batch))
        )

    def pause(self) -> None:
        super().pause()
        open_batch_no = self._first_batch_no(None)
        self._report(range(open_batch_no, open_batch_no + 1), self.open.read())

    def result(self) -> DataFrame:
        return self.rankings.read().unionByName(self.open.read())

    def _first_batch_no(self, batch_id: int | None) -> int:
        """Return the buffered trigger's ``batch_no``, or the next unused one if there is none."""
        if buffered_row := self.held.read(before=batch_id).select("batch_no").first():
            return buffered_row.batch_no
        return (
            self.notices.read(before=batch_id).agg(F.max("batch_no") + 1).first()[0]
            or 0
        )

    def _ranked(self, deltas: DataFrame) -> DataFrame:
        group_keys = ["batch_no", "trigger_time", "round_id"]
        scored = deltas.withColumn("score", score(self.scoring, "trigger_time"))
        top_ranked = top_videos(scored, self.scoring.top_n, group_keys)
        return build_leaderboard(scored, group_keys).join(
            top_ranked, [*group_keys, "category"]
        )

    def _report(self, trigger_range: range, rankings: DataFrame) -> None:
        """Print one report per trigger, fetching one partition at a time to the driver."""
        notices = self.notices.read().selectExpr(
            "batch_no", "1 AS part", "line_no", "notice"
        )
        ranking_lines = build_report_lines(
            rankings.filter("rn = 1"), rankings, self.scoring.top_n, "batch_no"
        )
        lines = (
            notices.filter(
                F.col("batch_no").between(trigger_range.start, trigger_range.stop - 1)
            )
            .union(ranking_lines.selectExpr("batch_no", "2", "line_no", "report_line"))
            .orderBy("batch_no", "part", "line_no")
        )
        for _, report in groupby(lines.toLocalIterator(), attrgetter("batch_no")):
            self.show("\n".join(line.notice for line in report))


def live_trending_consumer(
    spark: SparkSession,
    data_dir: str,
    *,
    scoring: Scoring = Scoring(),
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Run the live consumer over stored messages, printing a report for every 60-second trigger.

    Returns one row per printed video, with its category's ranking. To run on a live topic,
    start ``LiveConsumerJob`` with a trigger interval or use the ``follow`` command.
    """
    job = LiveConsumerJob(spark, output, scoring=scoring, arrival_clock=True)
    return job.replay(data_dir, loads)


def stream_trigger_notices(
    spark: SparkSession,
    data_dir: str,
    *,
    scoring: Scoring = Scoring(),
    interval: timedelta = TRIGGER_INTERVAL,
    control_category: str = MARKER_CATEGORY,
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Run the live consumer and return per-trigger notices: size, time range and scored round."""
    options = {
        "scoring": scoring,
        "interval": interval,
        "control_category": control_category,
    }
    job = LiveConsumerJob(spark, output, arrival_clock=True, **options)
    job.replay(data_dir, loads)
    return job.notices.read()
