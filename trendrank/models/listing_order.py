"""PageRank scores for videos, based on their order in the site's listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.operators.items import extract_entry_bvids
from trendrank.operators.ordered import with_previous
from trendrank.operators.pagerank import pagerank
from trendrank.sources.inputs import read_table
from trendrank.sources.scratch import materialize

__all__ = ["listing_order_rank"]


def listing_order_rank(
    spark: SparkSession, data_dir: str, *, passes: int = 20, damping: float = 0.85
) -> DataFrame:
    """Aggregate the order of all listings into one PageRank score (``standing``) per video.

    Each listed video has an edge to the one directly above it. Scores sum to 1.
    """
    entries = extract_entry_bvids(read_table(spark, data_dir, "listing_entries"))
    entries = materialize(entries.select("listing_id", "pos", "entry_id", "bvid"))
    lagged = with_previous(entries, ["listing_id"], ["pos", "entry_id"], ["bvid"])
    # Rows without an outgoing edge keep a null target, so that their videos are still nodes.
    pairs = lagged.selectExpr("bvid AS source", "nullif(previous_bvid, bvid) AS target")
    pair_counts = materialize(
        pairs.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )

    edges = pair_counts.filter("target IS NOT NULL")
    ranks = pagerank(
        pair_counts.selectExpr("source AS node").distinct(), edges, passes, damping
    )
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("votes")
    )
    return ranks.join(in_degrees, "node", "left").selectExpr(
        "node AS bvid", "coalesce(votes, 0) AS votes_received", "rank AS standing"
    )
