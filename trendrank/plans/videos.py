"""Per-video analytics: summary, title history, hourly views, trailing gains and spike alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendrank.functions.scoring import weighted_sum
from trendrank.functions.times import HOUR, duration_micros
from trendrank.operators.growth import with_deltas
from trendrank.operators.ordered import with_running_aggregates
from trendrank.operators.steps import video_round_window, steps
from trendrank.operators.trailing import compute_trailing_sums
from trendrank.plans.common import read_usable_snapshots
from trendrank.settings import Scoring
from trendrank.sources.inputs import read_table

__all__ = [
    "video_summary",
    "title_history",
    "hourly_view_series",
    "trailing_hour_gains",
    "view_spike_alerts",
]


def video_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one summary row per video with its title, listing statistics and view counts.

    The main category is the one in which the video was listed for the most rounds.
    """

    def time_ordered_struct(column: str) -> Column:
        return F.when(F.isnotnull(column), F.struct("collect_time", "seq", column))

    snapshots = read_usable_snapshots(spark, data_dir)
    first_views = F.min(time_ordered_struct("view_count"))["view_count"]
    last_views = F.max(time_ordered_struct("view_count"))["view_count"]
    video_stats = snapshots.groupBy("bvid").agg(
        F.max(time_ordered_struct("title"))["title"].alias("title"),
        F.min("pubdate").alias("pubdate"),
        F.min("collect_time").alias("first_seen"),
        F.max("collect_time").alias("last_seen"),
        F.count("*").alias("snapshots"),
        last_views.alias("last_views"),
        F.try_subtract(last_views, first_views).alias("view_gain"),
    )
    # Deduplicate so that a video counts only once per round and category.
    listings = snapshots.select("bvid", "category", "round_id").distinct()
    listing_stats = listings.groupBy("bvid").agg(
        F.mode("category", deterministic=True).alias("main_category"),
        F.size(F.collect_set("round_id")).cast("bigint").alias("rounds"),
        F.size(F.collect_set("category")).cast("bigint").alias("category_count"),
    )
    attribute_columns = [
        "bvid",
        "title",
        "pubdate",
        "main_category",
        "first_seen",
        "last_seen",
    ]
    metric_columns = [
        "snapshots",
        "rounds",
        "category_count",
        "last_views",
        "view_gain",
    ]
    return video_stats.join(listing_stats, "bvid").select(
        *attribute_columns, *metric_columns
    )


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each video's title history (SCD Type 2) with contiguous validity intervals."""
    titled = read_usable_snapshots(spark, data_dir).filter("title IS NOT NULL")
    row = F.struct("collect_time", "seq", "title")
    one = F.lit(1)
    running_aggs = {"last": (F.max, row), "rows_before": (F.sum, one)}
    changes = (
        with_running_aggregates(titled, ["bvid"], ["collect_time", "seq"], running_aggs)
        .filter("title IS DISTINCT FROM last.title")
        .select("bvid", "collect_time", "seq", "title", "rows_before")
        .fillna(0, "rows_before")
    )
    # A version ends at the next title change or at the end of the video's history.
    end_markers = titled.groupBy("bvid").agg(F.count("*").alias("rows_before"))
    boundaries = changes.unionByName(end_markers, allowMissingColumns=True)
    version_aggs = {
        "opening": (F.max, F.struct("rows_before", row.alias("row"))),
        "nth": (F.sum, one),
    }
    versions = with_running_aggregates(
        boundaries, ["bvid"], ["rows_before"], version_aggs, census=titled
    )
    return versions.filter("nth IS NOT NULL").selectExpr(
        "bvid",
        "int(nth) AS version_no",
        "opening.row.title",
        "opening.row.collect_time AS valid_from",
        "collect_time AS valid_to",
        "rows_before - opening.rows_before AS snapshots",
    )


def hourly_view_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each video's views hourly, using both forward fill and linear interpolation.

    Only the first and last snapshot of each hour affect the result, so the history is reduced to
    those before sorting. Ties on ``collect_time`` are broken by highest ``seq``.
    """
    hour_micros = duration_micros(HOUR)
    collect_micros = F.unix_micros("collect_time")
    views = F.col("view_count").alias("views")
    hourly_buckets = (
        read_usable_snapshots(spark, data_dir)
        .filter("view_count IS NOT NULL")
        .groupBy(
            "bvid",
            (collect_micros + F.pmod(-collect_micros, hour_micros)).alias("first_mark"),
        )
        .agg(
            F.min(
                F.struct(collect_micros.alias("at"), F.bitwise_not("seq"), views)
            ).alias("opening"),
            F.max(F.struct(collect_micros.alias("at"), "seq", views)).alias("before"),
        )
    )
    intervals = hourly_buckets.withColumn(
        "after",
        F.lead("opening").over(Window.partitionBy("bvid").orderBy("first_mark")),
    )
    before = F.col("before")
    after = F.col("after")
    hour_mark = F.col("mark")
    interval_end = F.coalesce(after["at"] - 1, before["at"])
    hour_marks = F.sequence("first_mark", interval_end, F.lit(hour_micros))
    fraction = (hour_mark - before["at"]) / (after["at"] - before["at"])
    interpolated_gain = F.coalesce(
        fraction * (after["views"].cast("double") - before["views"]), F.lit(0.0)
    )
    return (
        intervals.filter(F.col("first_mark") <= interval_end)
        .withColumn("mark", F.explode(hour_marks))
        .select(
            "bvid",
            F.timestamp_micros(hour_mark).alias("hour_mark"),
            before["views"].alias("last_views"),
            (before["views"] + interpolated_gain).alias("interpolated_views"),
        )
    )


def trailing_hour_gains(
    spark: SparkSession,
    data_dir: str,
    *,
    scoring: Scoring = Scoring(),
    span: timedelta = HOUR,
) -> DataFrame:
    """Compute each video's rolling growth over ``span``, counting first observations as zero."""
    snapshots = read_usable_snapshots(spark, data_dir)
    growth = F.when(F.col("first_sighting"), 0).otherwise(weighted_sum(scoring.weights))
    metrics = {"hour_snapshots": F.lit(1), "hour_growth": growth}
    df = with_deltas(snapshots).withColumns(metrics)
    df = df.select("seq", "bvid", "collect_time", *metrics)
    trailing_sums = compute_trailing_sums(df, list(metrics), span, census=snapshots)
    return trailing_sums.withColumn("hour_growth", F.col("hour_growth").cast("double"))


def view_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_gain: int = 100,
    factor: float = 5.0,
    baseline_steps: int = 12,
    min_baseline_steps: int = 3,
) -> DataFrame:
    """Flag view gains that exceed ``factor`` times the median of the video's recent gains."""
    gains = steps(read_table(spark, data_dir, "video_snapshots"), carry=["category"])
    recent_gains = F.collect_list("view_gain").over(
        video_round_window().rowsBetween(-baseline_steps, -1)
    )
    size = F.size("recent")
    sorted_gains = F.sort_array("recent")
    lower, upper = (
        F.get(sorted_gains, F.shiftright(n, 1)).cast("double") for n in (size - 1, size)
    )
    return (
        gains.withColumn("recent", recent_gains)
        .filter((size >= min_baseline_steps) & (F.col("view_gain") >= min_gain))
        .withColumn("baseline", (lower + upper) / 2)
        .filter(F.col("view_gain") > factor * F.col("baseline"))
        .select("bvid", "round_id", "category", "view_gain", "baseline")
    )
