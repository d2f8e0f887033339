"""Core queries on snapshot history: deltas, scores and latest-round category and video rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.scoring import (
    as_of_time,
    decay_factor,
    is_retained,
    score,
    weighted_sum_as_double,
)
from trendrank.operators.growth import compute_latest_round_deltas, with_deltas
from trendrank.operators.ordered import with_row_number
from trendrank.operators.ranking import build_leaderboard, top_videos
from trendrank.operators.report import build_report_lines
from trendrank.plans.common import read_usable_snapshots
from trendrank.schemas import DELTA_COLUMNS
from trendrank.settings import Scoring
from trendrank.sources.folders import Folder
from trendrank.sources.inputs import read_table
from trendrank.sources.scratch import materialize, create_scratch_folder

__all__ = [
    "latest_round_leaderboard",
    "latest_round_top_videos",
    "trending_report_lines",
    "counter_deltas",
    "trend_scores",
]


def latest_round_leaderboard(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = Scoring()
) -> DataFrame:
    """Rank the categories by the mean score of their videos in the latest round."""
    leaderboard = build_leaderboard(_score_latest_round(spark, data_dir, scoring))
    return leaderboard.select(
        "category", "round_id", "place", "avg_score", "sum_delta", "cnt"
    )


def latest_round_top_videos(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = Scoring()
) -> DataFrame:
    """Return each category's top videos by engagement growth in the latest round."""
    top_ranked = top_videos(
        _score_latest_round(spark, data_dir, scoring), scoring.top_n
    )
    return top_ranked.select(
        "category", "rn", "round_id", "seq", "bvid", "title", "score"
    )


def trending_report_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    scoring: Scoring = Scoring(),
    output: str | None = None
) -> DataFrame:
    """Write the latest round's rankings to one UTF-8 file in a new run folder under ``reports``."""
    scored = materialize(_score_latest_round(spark, data_dir, scoring))
    lines = build_report_lines(
        build_leaderboard(scored), top_videos(scored, scoring.top_n), scoring.top_n
    )
    report = lines.drop("round_id").repartition(1).sortWithinPartitions("line_no")
    reports_dir = Folder(spark, output or create_scratch_folder(spark)) / "reports"
    report.select("report_line").write.text(reports_dir.next_run())
    return report


def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative counters to deltas from each video's previous snapshot."""
    deltas = with_deltas(read_usable_snapshots(spark, data_dir))
    return deltas.select(
        "seq", "bvid", "round_id", "category", "first_sighting", *DELTA_COLUMNS
    )


def trend_scores(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = Scoring()
) -> DataFrame:
    """Score every retained snapshot and rank it within its round and category."""
    snapshots = read_usable_snapshots(spark, data_dir)
    growth = weighted_sum_as_double(scoring.weights).alias("growth")
    decay = decay_factor(
        "collect_time", as_of_time(scoring), scoring.decay_lambda
    ).alias("decay_factor")
    scored = (
        with_deltas(snapshots)
        .filter(is_retained(scoring))
        .select("seq", "bvid", "round_id", "category", growth, decay)
        .withColumn("score", F.col("growth") * F.col("decay_factor"))
    )
    ranked = with_row_number(
        scored.withColumn("falling", -F.col("score")),
        ["round_id", "category"],
        ["falling", "bvid", "seq"],
        "rn",
        census=snapshots.filter(is_retained(scoring)),
    )
    return ranked.select(*scored.columns, F.col("rn").cast("int"))


def _score_latest_round(
    spark: SparkSession, data_dir: str, scoring: Scoring
) -> DataFrame:
    deltas = compute_latest_round_deltas(
        read_table(spark, data_dir, "video_snapshots"), scoring
    )
    metadata_columns = [
        "round_id",
        "category",
        "seq",
        "bvid",
        "title",
        "first_sighting",
    ]
    return deltas.select(
        *metadata_columns, *DELTA_COLUMNS, score(scoring).alias("score")
    )
