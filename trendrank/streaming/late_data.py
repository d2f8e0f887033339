"""Apply the consumer's late-data policy and record every discarded snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.scoring import is_retained
from trendrank.operators.triggers import get_latest_rounds, trigger_time
from trendrank.schemas import MARKER_CATEGORY, TABLE_SCHEMAS
from trendrank.settings import Scoring
from trendrank.sources.tables import AppendTable, OverwriteTable
from trendrank.streaming.job import DEFAULT_LOADS, InputSpec, BufferedStreamJob, cached

__all__ = ["LateDataJob", "stream_late_data"]


class LateDataJob(BufferedStreamJob):
    """Route snapshots to ``accepted`` or, with a reason, to ``discarded``. Markers are excluded.

    A snapshot is discarded if it has expired, has a null ``collect_time``, ``category`` or
    ``round_id``, or is not from the latest round in its trigger. Triggers are derived from arrival
    times, not micro-batches, so the latest trigger's valid rows are provisionally accepted and
    buffered in ``open_trigger`` until a later trigger begins.
    """

    feeds = (InputSpec("video_snapshots", "arrived_at"),)

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
        *,
        scoring: Scoring = Scoring(),
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self.scoring = scoring
        schema = f"{TABLE_SCHEMAS['video_snapshots']}, trigger_time timestamp"
        self.accepted = AppendTable(spark, f"{self.output}/accepted", schema)
        self.discarded = AppendTable(
            spark, f"{self.output}/discarded", f"{schema}, reason string"
        )
        self.held = OverwriteTable(
            spark, f"{self.output}/open_trigger", f"{schema}, reason string"
        )

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        reason = (
            F.when(F.isnull("collect_time"), "no_time")
            .when(~is_retained(self.scoring, "trigger_time"), "expired")
            .when(F.isnull("category"), "no_category")
            .when(F.isnull("round_id"), "no_round")
        )
        rows = snapshots.filter(~F.col("category").eqNullSafe(MARKER_CATEGORY))
        return rows.withColumn("trigger_time", trigger_time()).withColumn(
            "reason", reason
        )

    def settle(self, rows: DataFrame, batch_id: int, is_last: bool) -> None:
        trigger_us = F.unix_micros("trigger_time")
        with cached(get_latest_rounds(rows.filter("reason IS NULL"))) as latest_rounds:
            is_open = F.lit(not is_last) & trigger_us.eqNullSafe(
                latest_rounds.agg(F.max(trigger_us)).first()[0]
            )
            stale_reason = F.when(
                F.col("round_id") < F.col("newest_round"), "older_round"
            )
            classified = rows.join(latest_rounds, "trigger_time", "left")
            classified = classified.withColumn(
                "reason", F.coalesce("reason", stale_reason)
            )
            valid_rows = classified.filter("reason IS NULL")
            self.discarded.append(classified.filter("reason IS NOT NULL"), batch_id)
            self.accepted.append(valid_rows.filter(~is_open), batch_id)
            self.held.replace(valid_rows.filter(is_open), batch_id)

    def result(self) -> DataFrame:
        return self.discarded.read().select(
            "seq", "trigger_time", "bvid", "round_id", "reason"
        )


def stream_late_data(
    spark: SparkSession,
    data_dir: str,
    *,
    scoring: Scoring = Scoring(),
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Apply the consumer's late-data policy and list every discarded snapshot with its reason."""
    return LateDataJob(spark, output, scoring=scoring).replay(data_dir, loads)
