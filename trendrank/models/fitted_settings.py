"""Estimates from historical data of the hand-tuned decay and weights, and of hourly effects."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.times import video_age_hours, to_local_time
from trendrank.operators.steps import video_round_window, log_gain, steps
from trendrank.schemas import COUNTERS
from trendrank.sources.inputs import create_literal_table, read_table
from trendrank.sources.scratch import materialize

__all__ = ["fit_decay_rates", "fit_engagement_weights", "video_and_hour_effects"]

_HOURS_PER_DAY = 24
_SLOWEST_DECAY = 1e-6


def fit_decay_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    min_age_hours: float = 1.0,
    max_age_hours: float = 72.0,
) -> DataFrame:
    """Estimate the exponential decay rate of view growth with video age, per category.

    Regresses log hourly gain on age with per-video fixed effects to control for differences in
    popularity. The slope is then computed from per-video moments.
    """
    log_rate = F.log(F.col("view_gain") / F.col("step_hours"))
    age_varies = F.max("age") > F.min("age")
    video_moments = (
        steps(
            read_table(spark, data_dir, "video_snapshots"),
            carry=["category", "pubdate"],
        )
        .withColumn("age", video_age_hours())
        .filter(
            (F.col("view_gain") > 0)
            & F.col("age").between(min_age_hours, max_age_hours)
        )
        .groupBy("category", "bvid")
        .agg(
            F.count("*").alias("steps"),
            F.when(age_varies, F.regr_sxy(log_rate, "age")).alias("co_moment"),
            F.when(age_varies, F.regr_sxx(log_rate, "age")).alias("age_moment"),
        )
    )
    rate = F.col("decay_lambda")
    fitted = video_moments.groupBy("category").agg(
        F.sum("steps").alias("steps"),
        F.try_divide(0 - F.sum("co_moment"), F.sum("age_moment")).alias("decay_lambda"),
    )
    return fitted.withColumn(
        "half_life_hours", F.when(rate > _SLOWEST_DECAY, math.log(2) / rate)
    )


def fit_engagement_weights(
    spark: SparkSession, data_dir: str, *, penalty: float = 1.0
) -> DataFrame:
    """Estimate how strongly each counter's gain predicts the next round's view gain.

    Uses ridge regression on log gains. A single aggregation builds the normal equations, leaving a
    system of eight unknowns to solve on the driver.
    """
    window = video_round_window()
    examples = (
        steps(read_table(spark, data_dir, "video_snapshots"), COUNTERS)
        .select(
            F.lit(1.0).alias("x_intercept"),
            *(
                log_gain(f"{counter}_gain").alias(f"x_{counter}")
                for counter in COUNTERS
            ),
            log_gain(F.lead("view_gain").over(window)).alias("target"),
            (F.lead("round_id").over(window) - 1 == F.col("round_id")).alias(
                "has_next"
            ),
        )
        .filter("has_next")
    )
    terms = ["intercept", *COUNTERS]
    features = [f"x_{term}" for term in terms]
    row_exprs = (
        ", ".join(f"sum({a} * {b})" for b in [*features, "target"]) for a in features
    )
    count, *sums = examples.selectExpr(
        "count(*)", *(f"array({row})" for row in row_exprs)
    ).first()

    coefficients = {}
    if count:
        system = np.array(sums)
        ridge = np.diag([0.0] + [penalty] * len(COUNTERS))
        coefficients = dict(
            zip(terms, np.linalg.solve(system[:, :-1] + ridge, system[:, -1]).tolist())
        )
    model_rows = [
        (term, coefficient, count) for term, coefficient in coefficients.items()
    ]
    return create_literal_table(
        spark, model_rows, "term string, coefficient double, examples bigint"
    )


def video_and_hour_effects(
    spark: SparkSession, data_dir: str, *, passes: int = 10
) -> DataFrame:
    """Estimate each video's effect (``pull``), controlling for the hour of day it was listed.

    Gain is modelled as the video effect times an hourly factor, and the two are fitted alternately.
    Each video is pre-aggregated to at most 24 cells, so an iteration is one scan for 24 factors.
    """
    cell = F.struct("hour", "steps", "gain")
    videos = materialize(
        steps(read_table(spark, data_dir, "video_snapshots"))
        .filter("view_gain > 0")
        .groupBy("bvid", F.hour(to_local_time("collect_time")).alias("hour"))
        .agg(
            F.count("*").alias("steps"),
            F.sum(F.col("view_gain").cast("double")).alias("gain"),
        )
        .groupBy("bvid")
        .agg(
            F.sum("steps").alias("all_steps"),
            F.sum("gain").alias("all_gain"),
            F.collect_list(cell).alias("cells"),
        )
    )
    factors = {}
    for _ in range(passes - 1):
        cells = videos.withColumn("pull", _video_effect(factors)).select(
            "pull", F.inline("cells")
        )
        refitted = cells.groupBy("hour").agg(
            F.sum("gain") / F.sum(F.col("steps") * F.col("pull"))
        )
        factors = dict(refitted.collect())
    return videos.select(
        "bvid",
        F.col("all_steps").alias("steps"),
        (F.col("all_gain") / F.col("all_steps")).alias("avg_gain"),
        _video_effect(factors).alias("pull"),
    )


def _video_effect(factors: dict[int, float]) -> Column:
    factors_sql = ", ".join(
        f"{factors.get(hour, 1.0)!r}D" for hour in range(_HOURS_PER_DAY)
    )
    weight_sql = f"cell.steps * array({factors_sql})[cell.hour]"
    exposure_sql = f"aggregate(cells, 0D, (sum, cell) -> sum + {weight_sql})"
    return F.expr(f"all_gain / {exposure_sql}")
