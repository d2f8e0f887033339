"""Category-level analytics: growth rollups, churn, overlap, growth by age and engagement rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendrank.functions.times import to_site_time, video_age_hours
from trendrank.operators.growth import get_latest_counters, with_deltas
from trendrank.operators.ordered import with_row_number
from trendrank.operators.steps import steps
from trendrank.plans.common import read_usable_snapshots
from trendrank.schemas import COUNTERS, DELTA_COLUMNS
from trendrank.sources.inputs import read_table
from trendrank.sources.scratch import materialize

__all__ = [
    "growth_rollup",
    "listing_churn",
    "category_overlap",
    "growth_by_video_age",
    "engagement_by_duration",
]

# Lower bounds of the age bands, in hours since publication.
AGE_BANDS = (0, 1, 6, 24, 72, 168, 720)

# Lower bounds of the duration bands, in seconds.
DURATION_BANDS = {"short": 1, "medium": 60, "long": 600, "very_long": 3600}


def growth_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counter deltas by local day, hour and category, excluding first snapshots."""
    local_time = to_site_time("collect_time")
    delta_sums = [F.try_sum(column).alias(column) for column in DELTA_COLUMNS]
    video_totals = (
        with_deltas(read_usable_snapshots(spark, data_dir))
        .filter("NOT first_sighting")
        .withColumns(
            {"local_day": local_time.cast("date"), "local_hour": F.hour(local_time)}
        )
        .groupBy("bvid", "local_day", "local_hour", "category")
        .agg(F.count("*").alias("snapshots"), *delta_sums)
    )
    time_grains = (["local_day", "local_hour"], ["local_day"], [])
    grouping_sets = [
        grain + dims for grain in time_grains for dims in (["category"], [])
    ]
    video_count = F.count_distinct("bvid").alias("videos")
    grouped = video_totals.groupingSets(
        grouping_sets, "local_day", "local_hour", "category"
    )
    return grouped.agg(F.sum("snapshots").alias("snapshots"), video_count, *delta_sums)


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning, retained and departed videos per category and round."""
    listed = (
        read_usable_snapshots(spark, data_dir)
        .select("category", "bvid", "round_id")
        .distinct()
    )
    last_listed = F.lag("round_id").over(
        Window.partitionBy("category", "bvid").orderBy("round_id")
    )
    # Retained videos were last listed in the previous round, so they form the most recent cohort.
    listing_counts = (
        listed.withColumn("last_listed", last_listed)
        .groupBy("category", "round_id", "last_listed")
        .count()
        .groupBy("round_id", "category")
        .agg(
            F.sum("count").alias("listed"),
            F.sum(F.when(F.isnull("last_listed"), F.col("count")).otherwise(0)).alias(
                "entered"
            ),
            F.max(F.struct("last_listed", "count")).alias("newest"),
        )
    )
    category_window = Window.partitionBy("category").orderBy("round_id")
    previous_round = F.lag("round_id").over(category_window)
    retained_count = F.when(
        F.col("newest.last_listed") == previous_round, F.col("newest.count")
    )
    retained_count = retained_count.otherwise(0)
    return listing_counts.select(
        "round_id",
        "category",
        previous_round.alias("previous_round"),
        "listed",
        retained_count.alias("stayed"),
        "entered",
        (F.col("listed") - F.col("entered") - retained_count).alias("returned"),
        (F.lag("listed", default=0).over(category_window) - retained_count).alias(
            "departed"
        ),
    )


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos shared by each pair of categories, overall and within the same round.

    To avoid exploding every video into category pairs, videos are first aggregated by pattern
    (their distinct per-round category sets). Only the distinct patterns are exploded.
    """
    patterns = (
        read_usable_snapshots(spark, data_dir)
        .groupBy("bvid", "round_id")
        .agg(F.sort_array(F.collect_set("category")).alias("together"))
        .groupBy("bvid")
        .agg(F.sort_array(F.collect_set("together")).alias("pattern"))
        .groupBy("pattern")
        .agg(F.count("*").alias("videos"))
        .withColumn("ever", F.array_distinct(F.flatten("pattern")))
    )
    exploded = materialize(patterns).withColumn("category_a", F.explode("ever"))
    category_sizes = exploded.groupBy("category_a").agg(F.sum("videos").alias("size_a"))

    category_a = F.col("category_a")
    co_listed = F.flatten(
        F.filter("pattern", lambda group: F.array_contains(group, category_a))
    )
    same_round = F.when(
        F.array_contains(co_listed, F.col("category_b")), F.col("videos")
    ).otherwise(0)
    pair_counts = (
        exploded.withColumn(
            "category_b", F.explode(F.filter("ever", lambda x: x > category_a))
        )
        .groupBy("category_a", "category_b")
        .agg(
            F.sum("videos").alias("shared_videos"),
            F.sum(same_round).alias("same_round_videos"),
        )
    )
    return (
        pair_counts.join(category_sizes, "category_a")
        .join(category_sizes.toDF("category_b", "size_b"), "category_b")
        .selectExpr(
            *pair_counts.columns,
            "shared_videos / (size_a + size_b - shared_videos) AS jaccard",
        )
    )


def growth_by_video_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median views gained per hour by category and video age band.

    The median is exact. It uses distributed row numbering, so no task holds an entire group.
    """
    age = F.col("age")
    band = F.coalesce(*(F.when(age >= bound, bound) for bound in reversed(AGE_BANDS)))
    rate = F.col("view_gain") / F.col("step_hours")
    rates = materialize(
        steps(
            read_table(spark, data_dir, "video_snapshots"),
            carry=["category", "pubdate"],
        )
        .withColumn("age", video_age_hours())
        .filter(age >= 0)
        .select(
            "category",
            band.alias("age_from_hours"),
            rate.alias("rate"),
            "bvid",
            "round_id",
        )
    )
    group_keys = ["category", "age_from_hours"]
    summary = rates.groupBy(*group_keys).agg(
        F.count("*").alias("steps"),
        F.count_distinct("bvid").alias("videos"),
        F.avg("rate").alias("avg_rate"),
    )
    return (
        with_row_number(rates, group_keys, ["rate", "bvid", "round_id"], "nth")
        .join(materialize(summary), group_keys)
        .filter("nth * 2 BETWEEN steps AND steps + 2")
        .groupBy(*summary.columns)
        .agg(F.avg("rate").alias("median_rate"))
    )


def engagement_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interactions per view by category and duration band."""
    bands_desc = reversed(DURATION_BANDS.items())
    band_cases = (
        F.when(F.col("duration") >= bound, name) for name, bound in bands_desc
    )
    total_views = F.try_sum("view_count")
    rates = (
        F.try_divide(F.try_sum(f"{counter}_count"), total_views).alias(
            f"{counter}_rate"
        )
        for counter in COUNTERS
        if counter != "view"
    )
    return (
        get_latest_counters(
            read_usable_snapshots(spark, data_dir), "category", "duration"
        )
        .groupBy(
            "category", F.coalesce(*band_cases, F.lit("unknown")).alias("duration_band")
        )
        .agg(F.count("*").alias("videos"), total_views.alias("total_views"), *rates)
    )
