"""Alternative rankings: windowed, half-life, blended, momentum, recency and weight profiles."""

from datetime import timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from trendrank.functions.scoring import (
    as_of_time,
    decay_factor,
    exact_mean,
    unweighted_sum,
    score,
    stable_score_sum,
    weighted_sum,
    weighted_sum_as_double,
)
from trendrank.functions.times import hours_between, period_end, video_age_hours
from trendrank.operators.growth import get_latest_counters, with_deltas
from trendrank.operators.ranking import (
    compute_category_totals,
    merge_totals,
    place,
    rank_by_score,
    top_videos,
)
from trendrank.operators.sliding import explode_to_windows
from trendrank.plans.common import read_usable_snapshots
from trendrank.schemas import COUNT_COLUMNS, COUNTERS, DELTA_COLUMNS
from trendrank.settings import WINDOW_LENGTH, WINDOW_SLIDE, Scoring
from trendrank.sources.inputs import read_table
from trendrank.sources.scratch import materialize, create_scratch_folder
from trendrank.sources.tables import PartitionedTable

__all__ = [
    "sliding_category_scores",
    "half_life_video_heat",
    "blended_video_scores",
    "category_momentum",
    "fresh_top_videos",
    "quiet_round_gate",
    "profile_leaderboards",
    "organic_growth_leaderboard",
    "cross_listing_credit",
    "top_video_streaks",
]

_PROFILES_PER_PASS = 16
_PROFILE_BOARD = (
    "profile_name string, round_id bigint, category string, place int, avg_score double, "
    "profile string"
)


def sliding_category_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    scoring: Scoring = Scoring(),
    length: timedelta = WINDOW_LENGTH,
    slide: timedelta = WINDOW_SLIDE,
) -> DataFrame:
    """Rank categories over sliding windows, with growth decayed to each window's end."""
    deltas = with_deltas(read_usable_snapshots(spark, data_dir))
    pane_deltas = deltas.withColumn("pane_end", period_end("collect_time", slide))
    pane_totals = compute_category_totals(
        pane_deltas, ["pane_end"], stable_score_sum(score(scoring, "pane_end"))
    )
    decayed_total = F.col("total") * decay_factor(
        "pane_end", "window_end", scoring.decay_lambda
    )
    partial_totals = explode_to_windows(pane_totals, length, slide).withColumn(
        "total", decayed_total
    )
    return rank_by_score(merge_totals(partial_totals, ["window_end"]), ["window_end"])


def half_life_video_heat(
    spark: SparkSession,
    data_dir: str,
    *,
    scoring: Scoring = Scoring(),
    half_life_hours: float = 6.0,
) -> DataFrame:
    """Compute each video's ``heat`` as the sum of its weighted growth with half-life decay."""
    decay = F.pow(
        0.5, hours_between("collect_time", as_of_time(scoring)) / half_life_hours
    )
    return (
        with_deltas(read_usable_snapshots(spark, data_dir))
        .groupBy("bvid")
        .agg(
            F.max_by("category", "seq").alias("category"),
            F.count("*").alias("snapshots"),
            F.sum(weighted_sum(scoring.weights)).cast("double").alias("total_growth"),
            stable_score_sum(weighted_sum_as_double(scoring.weights) * decay).alias(
                "heat"
            ),
        )
    )


def blended_video_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    scoring: Scoring = Scoring(),
    reach_share: float = 0.4,
    engagement_share: float = 0.4,
    per_view_share: float = 0.2,
) -> DataFrame:
    """Score each video by blending its latest views, weighted engagement and engagement per view."""
    engagement = weighted_sum_as_double(scoring.weights, COUNT_COLUMNS)
    blended_score = (
        reach_share * F.log1p("view_count")
        + engagement_share * F.log1p("weighted")
        + per_view_share * F.col("per_view")
    )
    return (
        get_latest_counters(read_usable_snapshots(spark, data_dir), "category")
        .select("bvid", "seq", "category", "view_count", engagement.alias("weighted"))
        .withColumn(
            "per_view", F.coalesce(F.try_divide("weighted", "view_count"), F.lit(0.0))
        )
        .withColumn("blended_score", blended_score)
    )


def category_momentum(
    spark: SparkSession,
    data_dir: str,
    *,
    scoring: Scoring = Scoring(),
    clip: float = 0.5,
) -> DataFrame:
    """Compute each category's rank change and clipped relative change in mean growth per round."""
    deltas = with_deltas(read_usable_snapshots(spark, data_dir))
    totals = compute_category_totals(
        deltas, ["round_id"], F.sum(weighted_sum(scoring.weights))
    )
    mean = exact_mean("total", "cnt")
    leaderboard = totals.select(
        "round_id",
        "category",
        mean.cast("double").alias("avg_growth"),
        place(["round_id"], mean).alias("place"),
    )
    category_window = Window.partitionBy("category").orderBy("round_id")
    previous_growth = F.lag("avg_growth").over(category_window)
    change = F.try_divide(F.col("avg_growth") - previous_growth, F.abs(previous_growth))
    momentum_columns = {
        "places_gained": F.lag("place").over(category_window) - F.col("place"),
        "momentum": F.when(change > clip, clip)
        .when(change < -clip, -clip)
        .otherwise(change),
    }
    return leaderboard.withColumns(momentum_columns)


def fresh_top_videos(
    spark: SparkSession,
    data_dir: str,
    *,
    scoring: Scoring = Scoring(),
    max_age_hours: float = 720.0,
) -> DataFrame:
    """Return the top recently published videos per round and category."""
    recent_videos = (
        with_deltas(
            read_usable_snapshots(spark, data_dir).withColumn(
                "age_hours", video_age_hours()
            )
        )
        .filter(F.col("age_hours").between(0, max_age_hours))
        .withColumn("score", score(scoring))
    )
    top_ranked = top_videos(recent_videos, scoring.top_n)
    return top_ranked.select(
        "round_id", "category", "rn", "seq", "bvid", "age_hours", "score"
    )


def quiet_round_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    min_active_categories: int = 2,
    min_sum_delta: int = 10,
) -> DataFrame:
    """Flag the rounds that meet the minimum activity thresholds for publishing rankings."""
    category_totals = (
        with_deltas(read_usable_snapshots(spark, data_dir))
        .groupBy("round_id", "category")
        .agg(F.count("*").alias("rows"), F.sum(unweighted_sum()).alias("moved"))
    )
    all_rounds = (
        read_table(spark, data_dir, "video_snapshots").select("round_id").dropna()
    )
    zero_totals = all_rounds.distinct().withColumns(
        {"rows": F.lit(0), "moved": F.lit(0)}
    )
    active_count = F.count_if(F.col("moved") != 0)
    sum_delta = F.sum("moved")
    return (
        category_totals.unionByName(zero_totals, allowMissingColumns=True)
        .groupBy("round_id")
        .agg(
            F.sum("rows").alias("snapshots"),
            sum_delta.try_cast("bigint").alias("sum_delta"),
            active_count.alias("active_categories"),
            (
                (active_count >= min_active_categories) & (sum_delta >= min_sum_delta)
            ).alias("publishable"),
        )
    )


def profile_leaderboards(
    spark: SparkSession,
    data_dir: str,
    *,
    scoring: Scoring = Scoring(),
    profile: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Rank every round under each stored scoring profile (weights and decay) for comparison.

    The ``profile_leaderboards`` table is partitioned by profile. Passing ``profile``
    recomputes only that partition. Only ``as_of`` is read from ``scoring``.
    """
    path = f"{output or create_scratch_folder(spark)}/profile_leaderboards"
    table = PartitionedTable(spark, path, _PROFILE_BOARD, "profile")
    profiles = read_table(spark, data_dir, "score_profiles")
    if profile is not None:
        profiles = profiles.filter(F.col("profile_name") == profile)

    deltas = with_deltas(read_usable_snapshots(spark, data_dir))
    if profiles.count() > _PROFILES_PER_PASS:
        deltas = materialize(
            deltas.select("round_id", "category", "collect_time", *DELTA_COLUMNS)
        )
    # Weights are embedded in the query plan as exact literals, so read profiles in small batches.
    for batch in batched(profiles.toLocalIterator(), _PROFILES_PER_PASS):
        means = F.array(
            *(_mean_score_for_profile(profile_row, scoring) for profile_row in batch)
        )
        leaderboards = (
            deltas.groupBy("round_id", "category")
            .agg(means.alias("means"))
            .select("round_id", "category", F.inline("means"))
            .withColumn(
                "place", place(["profile_name", "round_id"], F.col("avg_score"))
            )
        )
        with_partition_key = leaderboards.withColumn(
            "profile", _safe_folder_name("profile_name")
        )
        table.replace_partitions(with_partition_key.hint("rebalance", "profile"))
    return table.read().drop("profile")


def organic_growth_leaderboard(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = Scoring()
) -> DataFrame:
    """Rank categories by measured growth, reporting new videos' lifetime totals separately."""
    is_first = F.col("first_sighting")
    growth = F.col("growth")
    totals = (
        with_deltas(read_usable_snapshots(spark, data_dir))
        .withColumn("growth", weighted_sum(scoring.weights))
        .groupBy("round_id", "category")
        .agg(
            F.sum(F.when(~is_first, growth)).alias("measured_growth"),
            F.count_if(~is_first).alias("measured_rows"),
            F.count_if(is_first).alias("first_sightings"),
            F.sum(F.when(is_first, growth).otherwise(0))
            .cast("double")
            .alias("first_growth"),
        )
    )
    mean = exact_mean("measured_growth", "measured_rows")
    return totals.select(
        "round_id",
        "category",
        place(["round_id"], mean).alias("place"),
        mean.cast("double").alias("avg_growth"),
        "measured_rows",
        "first_sightings",
        "first_growth",
    )


def cross_listing_credit(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = Scoring()
) -> DataFrame:
    """Compare category growth from deltas keyed by video with deltas keyed by video and category.

    By default deltas are keyed by video, so a cross-listed video's growth is attributed to the
    category whose snapshot arrives first.
    """
    snapshots = read_usable_snapshots(spark, data_dir)
    growth = weighted_sum(scoring.weights)
    per_video = with_deltas(snapshots).select(
        "seq", "bvid", "round_id", "category", *COUNT_COLUMNS, growth.alias("shared")
    )
    per_category = with_deltas(per_video, keys=["bvid", "category"], census=snapshots)
    comparison = per_category.withColumn("own", growth)
    return comparison.groupBy("round_id", "category").agg(
        F.sum("shared").cast("double").alias("shared_growth"),
        F.sum("own").cast("double").alias("own_growth"),
        F.count_if(F.col("shared") != F.col("own")).alias("differing_rows"),
    )


def top_video_streaks(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = Scoring()
) -> DataFrame:
    """Find streaks of consecutive rounds in which a video ranked in its category's top N."""
    scored = with_deltas(read_usable_snapshots(spark, data_dir)).withColumn(
        "score", score(scoring)
    )
    top_by_round = top_videos(scored, scoring.top_n).groupBy(
        "category", "bvid", "round_id"
    )
    # Gaps and islands: round_id minus the row number is constant within a streak and identifies it.
    row_number = F.row_number().over(
        Window.partitionBy("category", "bvid").orderBy("round_id")
    )
    return (
        top_by_round.agg(F.min("rn").alias("rn"))
        .withColumn("run", F.col("round_id").cast("decimal(20,0)") - row_number)
        .groupBy("category", "bvid", "run")
        .agg(
            F.min("round_id").alias("first_round"),
            F.max("round_id").alias("last_round"),
            F.count("*").alias("rounds"),
            F.min("rn").alias("best_rn"),
        )
        .drop("run")
    )


def _mean_score_for_profile(profile: Row, scoring: Scoring) -> Column:
    weights = {counter: profile[f"{counter}_weight"] for counter in COUNTERS}
    settings = Scoring(weights, profile.decay_lambda, scoring.as_of)
    name = F.lit(profile.profile_name).alias("profile_name")
    return F.struct(
        name, (stable_score_sum(score(settings)) / F.count("*")).alias("avg_score")
    )


def _safe_folder_name(text: str) -> Column:
    """Build a readable, unique, filesystem-safe name from a sanitized prefix and an MD5 hash."""
    prefix = F.substring(F.regexp_replace(text, "[^A-Za-z0-9]", "_"), 1, 40)
    return F.concat_ws("-", prefix, F.md5(text))
