"""Approximate statistics using fixed-size, mergeable sketches to avoid shuffling rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.scoring import weighted_sum_as_double
from trendrank.functions.times import HOUR, period_end
from trendrank.operators.growth import with_deltas
from trendrank.operators.sliding import explode_to_windows
from trendrank.plans.common import read_usable_snapshots
from trendrank.settings import WINDOW_LENGTH, Scoring

__all__ = ["approx_rolling_videos", "approx_growth_quantiles", "approx_most_listed"]

# 2^13 hashes give distinct counts a standard error of 1.1%.
_THETA_LOG_SIZE = 13
# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Tracking this many items bounds a video's count error at 0.035% of its category's rows.
_TRACKED_VIDEOS = 10_000
_COUNT_TOLERANCE = 0.0005


def approx_rolling_videos(
    spark: SparkSession, data_dir: str, *, length: timedelta = WINDOW_LENGTH
) -> DataFrame:
    """Estimate distinct videos per category in a window (one day by default) that slides hourly.

    Rows with a null category cover all categories. A theta sketch retains the smallest hashes, so
    the estimate is unaffected by duplicates or row order.
    """
    merge_aggs = (
        F.sum("snapshots").alias("snapshots"),
        F.theta_union_agg("sketch", _THETA_LOG_SIZE).alias("sketch"),
    )
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("bvid"), _THETA_LOG_SIZE).alias("sketch")
    panes = (
        read_usable_snapshots(spark, data_dir)
        .groupBy(period_end("collect_time", HOUR).alias("pane_end"), "category")
        .agg(F.count("*").alias("snapshots"), sketch)
        .groupingSets([["pane_end", "category"], ["pane_end"]], "pane_end", "category")
        .agg(*merge_aggs)
    )
    exploded_panes = explode_to_windows(panes, length, HOUR)
    windows = exploded_panes.groupBy("window_end", "category").agg(*merge_aggs)
    estimate = F.theta_sketch_estimate("sketch").alias("approx_videos")
    return windows.select("window_end", "category", "snapshots", estimate)


def approx_growth_quantiles(
    spark: SparkSession, data_dir: str, *, scoring: Scoring = Scoring()
) -> DataFrame:
    """Estimate p50, p90 and p99 growth per category, since a few videos skew the mean."""
    growth = weighted_sum_as_double(scoring.weights)
    quantiles = F.percentile_approx(growth, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        with_deltas(read_usable_snapshots(spark, data_dir))
        .filter("NOT first_sighting")
        .groupBy("category")
        .agg(F.count("*").alias("snapshots"), quantiles.alias("at"))
        .selectExpr(
            "category", "snapshots", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def approx_most_listed(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find all heavy hitters: videos with at least ``min_share`` of their category's snapshots.

    May include false positives that miss the threshold by less than 0.1% of the category's rows.
    """
    if min_share < 2 * _COUNT_TOLERANCE:
        raise ValueError(f"min_share must be at least {2 * _COUNT_TOLERANCE}")
    cutoff = min_share - _COUNT_TOLERANCE
    k = min(int(2 / cutoff), _TRACKED_VIDEOS)
    top_k = F.expr(f"approx_top_k(bvid, {k}, {_TRACKED_VIDEOS})")
    return (
        read_usable_snapshots(spark, data_dir)
        .groupBy("category")
        .agg(F.count("*").alias("category_rows"), top_k.alias("frequent"))
        .select(
            "category",
            "category_rows",
            F.inline("frequent").alias("bvid", "approx_rows"),
        )
        .filter(F.col("approx_rows") >= cutoff * F.col("category_rows"))
        .select("category", "bvid", "category_rows", "approx_rows")
    )
