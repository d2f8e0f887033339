"""Next-round forecasts, trained and evaluated on a time-based split."""

import logging
from datetime import datetime, timedelta

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendrank.functions.times import epoch_micros, instant
from trendrank.operators.ordered import with_running_aggregates
from trendrank.operators.steps import (
    video_round_window,
    follows_previous_round,
    log_gain,
    steps,
)
from trendrank.settings import DEFAULT_AS_OF
from trendrank.sources.folders import Folder
from trendrank.sources.inputs import read_table
from trendrank.sources.scratch import materialize
from trendrank.sources.tables import save

__all__ = ["forecast_view_growth", "predict_next_top_videos"]

log = logging.getLogger(__name__)

DEFAULT_TRAIN_BEFORE = DEFAULT_AS_OF - timedelta(hours=12)

GAIN_FEATURES = ("last_gain", "recent_gain", "usual_gain", "lowest_gain", "reach")
RIVAL_FEATURES = ("was_top", "last_lead", "usual_lead", "crowd")

# Cap on log-scale predictions: roughly the log of the largest gain a 64-bit counter can hold.
_MAX_LOG_GAIN = 43.0


def forecast_view_growth(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: datetime = DEFAULT_TRAIN_BEFORE,
    output: str | None = None,
) -> DataFrame:
    """Forecast each video's view gain in the next round, for the rounds after the training period.

    The RMSE on ln(1 + gain), for the model and a previous-gain baseline, is logged and written to
    ``forecast_error``. The model is saved to ``forecast_model``. If the training set is empty, the
    forecast falls back to the video's moving average (``usual_gain``).
    """
    snapshots = read_table(spark, data_dir, "video_snapshots")
    is_train = _is_collected_before(train_before)
    label = log_gain("view_gain").alias("label")
    train_examples = _build_examples(steps(snapshots.filter(is_train)))
    train_df = materialize(train_examples.select(*GAIN_FEATURES, label))
    test_df = _build_examples(steps(snapshots)).filter(~is_train)

    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", F.col("usual_gain"))
    else:
        regression = LinearRegression(regParam=1e-3, solver="normal")
        predictions = _train(regression, train_df, "forecast_model", output).transform(
            test_df
        )

    clipped = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_GAIN))
    forecasts = materialize(
        predictions.select(
            "bvid",
            "round_id",
            F.greatest("view_gain", F.lit(0)).alias("actual_gain"),
            F.greatest("previous_gain", F.lit(0)).alias("previous_gain"),
            F.expm1(clipped).alias("predicted_gain"),
        )
    )
    metrics = forecasts.agg(
        F.count("*").alias("rows"),
        _rmsle("predicted_gain").alias("model_rmse"),
        _rmsle("previous_gain").alias("baseline_rmse"),
    )
    _report(metrics, "forecast_error", output)
    return forecasts


def predict_next_top_videos(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = 3,
    train_before: datetime = DEFAULT_TRAIN_BEFORE,
    output: str | None = None,
) -> DataFrame:
    """Predict each video's probability of being in its category's top N by view gain next round.

    The ROC AUC, for the model and a previous-gain baseline, is logged and written to
    ``ranking_quality``. The model is saved to ``ranking_model``. If the training set does not
    contain both classes, the probability falls back to the sigmoid of ``usual_lead``.
    """
    snapshots = read_table(spark, data_dir, "video_snapshots")
    is_train = _is_collected_before(train_before)
    features = [*GAIN_FEATURES, *RIVAL_FEATURES]
    label = F.col("is_top").cast("double").alias("label")
    train_df = materialize(
        _build_ranking_examples(snapshots.filter(is_train), top_n).select(
            *features, label
        )
    )
    test_df = _build_ranking_examples(snapshots, top_n).filter(~is_train)

    if train_df.select("label").distinct().count() < 2:
        predictions = test_df.withColumn(
            "chance", 1 / (1 + F.exp(-F.col("usual_lead")))
        )
    else:
        regression = LogisticRegression(regParam=1e-5, maxIter=20)
        predictions = _train(regression, train_df, "ranking_model", output).transform(
            test_df
        )
        predictions = predictions.withColumn(
            "chance", vector_to_array(F.col("probability"))[1]
        )

    probs = materialize(
        predictions.select("bvid", "round_id", "is_top", "chance", "previous_gain")
    )
    scores = probs.selectExpr(
        "is_top",
        "stack(2, 'model', chance, 'baseline', double(previous_gain)) AS (ranker, score)",
    )
    _report(
        area_under_roc(scores, "ranker", "score", "is_top"), "ranking_quality", output
    )
    return probs.drop("previous_gain")


def area_under_roc(rows: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """Compute the exact ROC AUC per group, counting tied positive-negative pairs as half."""
    label_counts = rows.groupBy(group, score).agg(
        F.count_if(label).alias("positives"),
        F.count_if(~F.col(label)).alias("negatives"),
    )
    cumulative = with_running_aggregates(
        label_counts, [group], [score], {"below": (F.sum, F.col("negatives"))}, rows
    )
    concordant_pairs = F.sum(F.expr("positives * (coalesce(below, 0) + negatives / 2)"))
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return cumulative.groupBy(group).agg(
        F.try_divide(concordant_pairs, total_pairs).alias("auc")
    )


def _build_examples(gains: DataFrame) -> DataFrame:
    """Return steps that directly follow another, with features from earlier steps only."""
    return _with_history_features(gains).filter("has_history")


def _with_history_features(gains: DataFrame) -> DataFrame:
    window = video_round_window()
    features = {
        "previous_gain": F.lag("view_gain").over(window),
        "last_gain": F.lag("log_gain").over(window),
        "recent_gain": F.avg("log_gain").over(window.rowsBetween(-3, -1)),
        "usual_gain": F.avg("log_gain").over(window.rowsBetween(-12, -1)),
        "lowest_gain": F.min("log_gain").over(window.rowsBetween(-3, -1)),
        "reach": F.lag(log_gain("view_count")).over(window),
        "has_history": follows_previous_round(),
    }
    log_gains = gains.withColumn("log_gain", log_gain("view_gain"))
    return log_gains.withColumns(features)


def _build_ranking_examples(snapshots: DataFrame, top_n: int) -> DataFrame:
    """Build examples as in ``_build_examples``, plus ``is_top`` and prior-round rank features."""
    featurized = _with_history_features(steps(snapshots, carry=["category"]))
    last_category = F.lag("category").over(video_round_window()).alias("last_category")
    group_keys = ["round_id", "category"]
    video_cols = ["bvid", "collect_time", "view_gain", "previous_gain"]
    gains = materialize(
        featurized.select(
            *group_keys, *video_cols, *GAIN_FEATURES, "has_history", last_category
        )
    )

    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("view_gain"), "bvid")
    )
    top_videos = (
        gains.withColumn("rank", rank)
        .filter(F.col("rank") <= top_n)
        .groupBy(*group_keys)
    )
    # With fewer than top_n videos in the group, any gain qualifies, so the cutoff is 0.
    cutoff = F.when(F.count("*") == top_n, F.min(log_gain("view_gain"))).otherwise(0.0)
    group_stats = top_videos.agg(
        F.collect_list("bvid").alias("leaders"), cutoff.alias("bar")
    )
    group_stats = materialize(
        group_stats.join(gains.groupBy(*group_keys).count(), group_keys)
    )
    previous_stats = group_stats.selectExpr(
        "try_add(round_id, 1) AS round_id",
        "category AS last_category",
        "struct(leaders, bar, count) AS last",
    )
    ranking_cols = {
        "is_top": F.expr("array_contains(leaders, bvid)"),
        "was_top": F.expr("double(array_contains(last.leaders, bvid))"),
        "last_lead": F.expr("last_gain - last.bar"),
        "usual_lead": F.expr("usual_gain - last.bar"),
        "crowd": F.log("last.count"),
    }
    return (
        gains.filter("has_history")
        .join(group_stats, group_keys)
        .join(previous_stats, ["round_id", "last_category"])
        .withColumns(ranking_cols)
    )


def _train(
    estimator: Estimator, examples: DataFrame, name: str, output: str | None
) -> PipelineModel:
    """Fit a model that predicts ``label`` from all other columns; save it if ``output`` is set."""
    assembler = VectorAssembler(
        inputCols=examples.drop("label").columns, outputCol="features"
    )
    model = Pipeline(stages=[assembler, estimator]).fit(examples)
    if output is not None:
        model.save(Folder(examples.sparkSession, f"{output}/{name}").next_run())
    return model


def _is_collected_before(cutoff: datetime) -> Column:
    return F.col("collect_time") < instant(epoch_micros(cutoff))


def _rmsle(prediction_col: str) -> Column:
    return F.sqrt(F.avg((F.log1p(prediction_col) - F.log1p("actual_gain")) ** 2))


def _report(metrics: DataFrame, name: str, output: str | None) -> None:
    if output is not None:
        metrics = save(metrics, f"{output}/{name}")
    for row in metrics.collect():
        log.info("%s: %s", name, row.asDict())
