"""Weighted PageRank with a fixed number of iterations."""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.operators.hot_keys import find_hot_keys, get_shuffle_partitions
from trendrank.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 4


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the ``rank`` of each ``node`` from ``edges`` (``source``, ``target``, ``weight``).

    Ranks are initialized uniformly, and dangling nodes distribute their rank across all nodes.

    Rank mass that does not follow an edge is redistributed uniformly (teleported), and has made
    k hops k iterations later. It is therefore enough to propagate one unit of mass per node and
    take a weighted sum of the per-hop results, which avoids a global aggregation per iteration.
    """
    propagated = _propagate_rank(nodes, edges, iterations, damping)
    mass_by_hop = dict(propagated.groupBy("hops").sum("amount").collect())
    teleport_weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            w * mass_by_hop.get(hops, 0.0)
            for hops, w in enumerate(teleport_weights, start=1)
        )
        teleport_weights.insert(0, (1.0 - propagated_mass) / mass_by_hop.get(0, 1.0))
    rank = F.sum(F.col("amount") * F.get(F.lit(teleport_weights), "hops"))
    return propagated.groupBy("node").agg(rank.alias("rank"))


def _propagate_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return the rank mass (``amount``) per ``node`` and ``hops``, starting from 1 at every node."""
    out_weights = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("total"))
    )
    share = (damping * F.col("weight") / F.col("total")).alias("share")
    links = edges.join(out_weights, "source").select(
        F.col("source").alias("node"), "target", share
    )
    links = materialize(links)

    # Salt the join to avoid skew: shard each hot node's links and replicate its mass to every shard.
    hot_nodes = find_hot_keys(links, ["node"])
    num_shards = get_shuffle_partitions(links)
    join_keys = ["node"]
    if hot_nodes is not None:
        join_keys.append("shard")
        shard = F.when(
            hot_nodes.is_hot, F.pmod(F.hash("target"), num_shards)
        ).otherwise(0)
        links = links.withColumn("shard", shard)

    mass_df = nodes.select("node", F.lit(1.0).alias("amount"), F.lit(0).alias("hops"))
    checkpoints = [mass_df]
    for batch in batched(range(1, iterations + 1), _CHECKPOINT_INTERVAL):
        batch_dfs = []
        for hops in batch:
            if hot_nodes is not None:
                last_shard = F.when(hot_nodes.is_hot, num_shards - 1).otherwise(0)
                mass_df = mass_df.withColumn(
                    "shard", F.explode(F.sequence(F.lit(0), last_shard))
                )
            mass_df = (
                links.join(mass_df.hint("shuffle_hash"), join_keys)
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(F.col("amount") * F.col("share")).alias("amount"))
                .withColumn("hops", F.lit(hops))
            )
            batch_dfs.append(mass_df)
        checkpoints.append(materialize(reduce(DataFrame.unionByName, batch_dfs)))
        mass_df = checkpoints[-1].filter(F.col("hops") == batch[-1])
    return reduce(DataFrame.unionByName, checkpoints)
