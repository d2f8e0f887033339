"""Data quality checks for the completeness, timeliness and consistency of stored snapshots."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.times import (
    HOUR,
    duration_micros,
    micros_between,
    period_start,
)
from trendrank.operators.growth import is_data
from trendrank.operators.ordered import (
    first_per_key,
    with_previous,
    with_running_aggregates,
)
from trendrank.plans.common import read_usable_snapshots
from trendrank.schemas import COUNT_COLUMNS, COUNTERS, MARKER_CATEGORY
from trendrank.sources.inputs import read_table
from trendrank.sources.scratch import materialize

__all__ = [
    "round_totals",
    "round_completeness",
    "arrival_lag_profile",
    "counter_regressions",
]

_LAG_THRESHOLDS = {
    "over_5_minutes": timedelta(minutes=5),
    "over_24_hours": timedelta(hours=24),
    "over_25_hours": timedelta(hours=25),
}


def round_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows before and after first-seen deduplication per round, by category and overall."""
    snapshots = read_usable_snapshots(spark, data_dir).select(
        "bvid", "round_id", "seq", "category"
    )
    deduped = first_per_key(snapshots, ["bvid"], ["round_id", "seq"])
    raw_counts = snapshots.groupBy("round_id", "category").agg(
        F.count("*").alias("total_raw")
    )
    deduped_counts = deduped.groupBy("round_id", "category").agg(
        F.count("*").alias("sent")
    )
    return (
        raw_counts.withColumn("sent", F.lit(0))
        .unionByName(deduped_counts.withColumn("total_raw", F.lit(0)))
        .groupingSets([["round_id", "category"], ["round_id"]], "round_id", "category")
        .agg(F.sum("total_raw").alias("total_raw"), F.sum("sent").alias("sent"))
    )


def round_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each round for missing markers or categories, and rows arriving after its marker."""
    snapshots = read_table(spark, data_dir, "video_snapshots").filter(
        "round_id IS NOT NULL"
    )
    expected_categories = (
        read_table(spark, data_dir, "categories").select("category").distinct()
    )
    is_marker = F.col("category") == MARKER_CATEGORY
    round_ends = (
        snapshots.filter(is_marker)
        .groupBy("round_id")
        .agg(F.min("seq").alias("marker_seq"))
    )

    arrival_minute = F.when(is_data(), period_start("arrived_at", timedelta(minutes=1)))
    partial_counts = (
        snapshots.join(materialize(round_ends), "round_id", "left")
        .groupBy("round_id", "category", arrival_minute.alias("minute"))
        .agg(
            F.count_if(is_marker).alias("markers"),
            F.count_if(is_data()).alias("data_rows"),
            F.count_if(is_data() & (F.col("seq") > F.col("marker_seq"))).alias(
                "after_marker"
            ),
        )
        .join(
            expected_categories.withColumn("polled", F.col("category")),
            "category",
            "left",
        )
    )
    missing = expected_categories.count() - F.count_distinct(
        F.when(is_data(), F.col("polled"))
    )
    round_stats = partial_counts.groupBy("round_id").agg(
        F.sum("markers").alias("markers"),
        F.sum("data_rows").alias("data_rows"),
        missing.alias("missing_categories"),
        F.sum("after_marker").alias("after_marker"),
        F.count_distinct("minute").alias("arrival_minutes"),
    )
    return round_stats.withColumn(
        "is_complete", F.expr("markers > 0 AND missing_categories = 0")
    )


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise arrival lag and count out-of-order snapshots per arrival hour."""
    snapshots = read_usable_snapshots(spark, data_dir)
    # A row is out of order if it arrives after the first row of any later round.
    starts = snapshots.groupBy("round_id").agg(F.min("seq").alias("first_seq"))
    starts = materialize(starts.withColumn("falling", F.bitwise_not("round_id")))
    cutoffs = with_running_aggregates(
        starts, [], ["falling"], {"overtaken_at": (F.min, F.col("first_seq"))}
    )

    lag = micros_between("collect_time", "arrived_at")
    return (
        snapshots.join(cutoffs, "round_id")
        .groupBy(period_start("arrived_at", HOUR).alias("arrival_hour"))
        .agg(
            F.count("*").alias("snapshots"),
            F.count_if(lag < 0).alias("from_future"),
            *(
                F.count_if(lag > duration_micros(limit)).alias(name)
                for name, limit in _LAG_THRESHOLDS.items()
            ),
            F.max(lag).alias("max_lag_micros"),
            F.count_if(F.col("seq") > F.col("overtaken_at")).alias(
                "behind_newer_round"
            ),
        )
    )


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter regression with its cause: a ``missing`` value, an ``out_of_order``
    arrival or an actual ``decrease``."""
    lag_columns = ["seq", "collect_time", *COUNT_COLUMNS]
    lagged = with_previous(
        read_usable_snapshots(spark, data_dir), ["bvid"], ["seq"], lag_columns
    )
    stack_args = ", ".join(
        f"'{name}', {name}_count, previous_{name}_count" for name in COUNTERS
    )
    unpivoted = lagged.filter("previous_seq IS NOT NULL").selectExpr(
        "*",
        f"stack({len(COUNTERS)}, {stack_args}) AS (counter_name, value, previous_value)",
    )
    current = F.coalesce("value", F.lit(0))
    previous = F.coalesce("previous_value", F.lit(0))
    cause = (
        F.when(F.isnull("value"), "missing")
        .when(F.col("collect_time") < F.col("previous_collect_time"), "out_of_order")
        .otherwise("decrease")
    )
    decrease = F.try_subtract(previous, current).alias("fall")
    return unpivoted.filter(current < previous).select(
        "seq", "counter_name", "bvid", "previous_seq", decrease, cause.alias("cause")
    )
