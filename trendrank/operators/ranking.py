"""Rank categories by mean score and select the top videos in each category.

``scope`` lists the columns that partition a ranking, such as the round or trigger.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendrank.functions.scoring import unweighted_sum, stable_score_sum


def place(scope: Sequence[str], metric: Column) -> Column:
    """Return a category's rank by descending ``metric``, with nulls last and ties broken by name.

    Expects input already aggregated to one row per category within each scope.
    """
    return F.row_number().over(
        Window.partitionBy(*scope).orderBy(metric.desc(), "category")
    )


def compute_category_totals(
    deltas: DataFrame, scope: Sequence[Column | str], total: Column
) -> DataFrame:
    """Compute additive aggregates per scope and category that can be merged later.

    Outputs ``total`` (the given sum of growth or scores), ``sum_delta`` (the unweighted sum of all
    seven deltas), ``cnt`` and ``first_sightings``.
    """
    return deltas.groupBy(*scope, "category").agg(
        total.alias("total"),
        F.sum(unweighted_sum()).alias("sum_delta"),
        F.count("*").alias("cnt"),
        F.count_if("first_sighting").alias("first_sightings"),
    )


def totals_ddl(total_type: str) -> str:
    """Return the DDL schema of ``compute_category_totals`` output, excluding the scope columns."""
    return (
        f"category string, total {total_type}, sum_delta decimal(38,0), cnt bigint, "
        "first_sightings bigint"
    )


def merge_totals(
    totals: DataFrame, scope: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum rows from ``compute_category_totals`` by scope and category."""
    sums = (
        F.sum(name).alias(name)
        for name in ("total", "sum_delta", "cnt", "first_sightings")
    )
    return totals.groupBy(*scope, "category").agg(*sums, *extra_aggs)


def rank_totals(
    totals: DataFrame,
    scope: Sequence[str],
    mean: Column,
    output_col: str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Rank rows from ``compute_category_totals`` by ``mean``, which is returned as ``output_col``."""
    return totals.select(
        *scope,
        "category",
        place(scope, mean).alias("place"),
        mean.cast("double").alias(output_col),
        F.col("sum_delta").try_cast("bigint"),
        "cnt",
        *extra_cols,
    )


def rank_by_score(
    totals: DataFrame, scope: Sequence[str], *extra_cols: Column | str
) -> DataFrame:
    """Rank category totals by average score. ``total`` must be a sum of scores."""
    return rank_totals(
        totals, scope, F.col("total") / F.col("cnt"), "avg_score", *extra_cols
    )


def build_leaderboard(
    scored: DataFrame, scope: Sequence[str] = ("round_id",)
) -> DataFrame:
    """Build the category leaderboard from snapshots that have deltas and a ``score``."""
    return rank_by_score(
        compute_category_totals(scored, scope, stable_score_sum(F.col("score"))), scope
    )


def top_videos(
    scored: DataFrame, top_n: int, scope: Sequence[str] = ("round_id",)
) -> DataFrame:
    """Return the ``top_n`` snapshots by ``score`` in each category, numbered by ``rn``.

    Ties are broken by lowest video ID, then earliest message. Spark keeps only ``top_n`` rows
    per category in each task before the shuffle, so a skewed category is not a bottleneck.
    """
    order_by = (F.desc("score"), F.asc_nulls_last("bvid"), "seq")
    rn = F.row_number().over(Window.partitionBy(*scope, "category").orderBy(*order_by))
    return scored.withColumn("rn", rn).filter(F.col("rn") <= top_n)
