"""Engagement mix clustering and detection of anomalous engagement."""

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.scoring import is_retained, unweighted_sum, score
from trendrank.operators.growth import is_usable, get_latest_counters, with_deltas
from trendrank.operators.ranking import build_leaderboard
from trendrank.operators.steps import steps
from trendrank.plans.common import read_usable_snapshots
from trendrank.schemas import COUNT_COLUMNS, COUNTERS
from trendrank.settings import Scoring
from trendrank.sources.inputs import read_table
from trendrank.sources.scratch import materialize

__all__ = [
    "cluster_engagement_mix",
    "detect_inflated_engagement",
    "screened_leaderboard",
]

INTERACTIONS = tuple(counter for counter in COUNTERS if counter != "view")

Point = list[float]

# About one k-means initialization in ten converges to a poor local optimum, so keep the best of two.
_STARTS = 2

# Variance floor: assume interactions per view vary by at least 10% among legitimate videos.
_LEAST_VARIANCE = 0.1**2


def cluster_engagement_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 5,
    min_interactions: int = 100,
) -> DataFrame:
    """Cluster videos by proportion of likes, coins, favourites, danmaku, replies and shares."""
    count_cols = [f"{counter}_count" for counter in INTERACTIONS]
    mix = F.array(*(F.col(name) / F.col("interactions") for name in count_cols))
    videos = materialize(
        get_latest_counters(read_usable_snapshots(spark, data_dir))
        .withColumn("interactions", unweighted_sum(count_cols).try_cast("bigint"))
        .filter(F.col("interactions") >= max(min_interactions, 1))
        .select("bvid", "interactions", mix.alias("mix"))
    )
    cluster_id = _nearest_centroid(_fit_centroids(videos, clusters))["centre"]
    return videos.select("bvid", "interactions", cluster_id.alias("cluster_id"))


def detect_inflated_engagement(
    spark: SparkSession, data_dir: str, *, threshold: float = 5.0
) -> DataFrame:
    """Flag videos whose interaction gain is inconsistent with their view gain.

    Returns every video with measured growth, its expected interactions given its views, and its
    ``deviation`` from that expectation in standard deviations. Videos beyond ``threshold`` are
    ``flagged`` for ``excess_interactions`` or ``hollow_views``. A viral spike raises views and
    interactions together, so it is not flagged.
    """
    return score_engagement(read_table(spark, data_dir, "video_snapshots"), threshold)


def screened_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    scoring: Scoring = Scoring(),
    threshold: float = 5.0,
) -> DataFrame:
    """Rank the categories of every retained round, excluding videos with flagged engagement."""
    snapshots = read_table(spark, data_dir, "video_snapshots")
    flagged = materialize(
        score_engagement(snapshots, threshold).filter("flagged").select("bvid")
    )
    scoring_cols = [
        "seq",
        "bvid",
        "round_id",
        "category",
        "collect_time",
        *COUNT_COLUMNS,
    ]
    unflagged = (
        snapshots.filter(is_usable()).select(scoring_cols).join(flagged, "bvid", "anti")
    )
    retained = with_deltas(unflagged, census=snapshots).filter(is_retained(scoring))
    return build_leaderboard(retained.withColumn("score", score(scoring)))


def score_engagement(snapshots: DataFrame, threshold: float) -> DataFrame:
    """Score each video's deviation from a power-law fit of interactions against views."""
    gains = {name: F.greatest(F.try_sum(f"{name}_gain"), F.lit(0)) for name in COUNTERS}
    interactions = reduce(F.try_add, (gains[name] for name in INTERACTIONS))
    named_gains = (
        F.struct(gains[c].alias("gain"), F.lit(c).alias("name")) for c in INTERACTIONS
    )
    videos = materialize(
        steps(snapshots, COUNTERS, carry=["category"])
        .groupBy("bvid")
        .agg(
            F.max_by("category", "round_id").alias("category"),
            F.count("*").alias("steps"),
            gains["view"].alias("view_gain"),
            interactions.alias("interaction_gain"),
            F.when(interactions > 0, F.greatest(*named_gains)["name"]).alias(
                "main_interaction"
            ),
        )
    )
    intercept, slope, variance = _fit_power_law(videos)
    expected = F.exp(intercept + slope * F.log1p("view_gain"))
    metric_cols = {
        "expected_interactions": expected,
        "deviation": _deviance_residual(
            F.col("interaction_gain"), expected, 1 / variance
        ),
    }
    deviation = F.col("deviation")
    reason = F.when(deviation > threshold, "excess_interactions")
    reason = reason.when(deviation < -threshold, "hollow_views")
    flag_cols = {"flagged": reason.isNotNull(), "reason": reason}
    return videos.withColumns(metric_cols).withColumns(flag_cols)


def _deviance_residual(count: Column, expected: Column, shape: float) -> Column:
    """Return the negative binomial deviance residual, which is approximately standard normal.

    Unlike a plain ratio, it accounts for the much higher relative variance of small counts.
    """
    log_term = F.coalesce(count * F.log(count / expected), F.lit(0.0))
    deviance = 2 * (
        log_term - (count + shape) * F.log((count + shape) / (expected + shape))
    )
    return F.signum(count - expected) * F.sqrt(F.greatest(deviance, F.lit(0.0)))


def _fit_power_law(videos: DataFrame) -> tuple[float, float, float]:
    """Regress log interactions on log views and return the intercept, slope and residual variance.

    The fit uses the top half of videos by view gain and drops log-ratio outliers (3 IQRs beyond
    the quartiles), so that neither low-count noise nor the inflated videos themselves bias it.
    """
    x = F.log1p("view_gain")
    y = F.log1p("interaction_gain")
    viewed = videos.filter("view_gain > 0")
    median = viewed.approxQuantile("view_gain", [0.5], 0.001)
    if not median:
        return 0.0, 1.0, _LEAST_VARIANCE
    top_half = viewed.filter(F.col("view_gain") >= median[0]).withColumn("ratio", y - x)
    q1, q3 = top_half.approxQuantile("ratio", [0.25, 0.75], 0.001)
    inliers = top_half.filter(
        F.col("ratio").between(q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1))
    )
    slope = F.coalesce(F.regr_slope(y, x), F.lit(1.0))
    residual_variance = F.var_pop(y) - slope * F.covar_pop(y, x)
    fit = inliers.agg(F.avg(y) - slope * F.avg(x), slope, residual_variance).first()
    return fit[0], fit[1], max(fit[2], _LEAST_VARIANCE)


def _fit_centroids(videos: DataFrame, clusters: int) -> list[Point]:
    """Fit k-means centroids with no empty clusters; return fewer only if distinct mixes are few."""
    distinct_mixes = [
        row.mix for row in videos.select("mix").distinct().head(clusters + 1)
    ]
    if len(distinct_mixes) <= clusters or clusters == 1:
        return sorted(distinct_mixes)[:clusters] or [[0.0] * len(INTERACTIONS)]

    features = videos.select(array_to_vector("mix").alias("features"))
    models = (
        KMeans(k=clusters, seed=seed, maxIter=50).fit(features)
        for seed in range(_STARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_sizes = zip(best_model.clusterCenters(), best_model.summary.clusterSizes)
    centroids = [centroid.tolist() for centroid, size in centroid_sizes if size]
    # Many duplicate mixes can leave clusters empty. Reseed with the point farthest from a centroid.
    while len(centroids) < clusters:
        centroids.append(
            videos.agg(
                F.max_by("mix", _nearest_centroid(centroids)["distance"])
            ).first()[0]
        )
    return sorted(centroids)


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return the index (``centre``) and squared ``distance`` of the centroid nearest to ``mix``."""
    distances = (
        " + ".join(
            f"pow(mix[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    structs = (
        f"struct({d} AS distance, {index} AS centre)"
        for index, d in enumerate(distances)
    )
    return F.expr(f"array_min(array({', '.join(structs)}))")
