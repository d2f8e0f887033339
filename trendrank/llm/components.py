"""Find the connected components of a graph of any size by iterative contraction."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, a member node's id.

    Each step relabels a node with the minimum of itself and its neighbours, then drops self-loops.
    Nodes are initially ordered by value, which collapses a star immediately. The order is then
    randomised every second step, so that a chain shrinks by a constant factor
    (Bögeholz et al., "In-database connected component analysis", 2020). Edges of high-degree nodes
    are aggregated before the shuffle, and every step is materialised. ``edges`` should be cheap
    to scan.
    """
    label_history = []
    for step in count():
        candidate_labels = edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(_ranked("a", step), _ranked("b", step)).alias("least"),
        )
        min_label = F.min("least")["node"].alias("component")
        labels = materialize(candidate_labels.groupBy("node").agg(min_label))
        label_history.append(labels)
        for endpoint in ("a", "b"):
            labelled_edges = edges.join(
                labels.withColumnRenamed("node", endpoint), endpoint
            )
            edges = labelled_edges.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        sorted_endpoints = (
            F.least("a", "b").alias("a"),
            F.greatest("a", "b").alias("b"),
        )
        edges = materialize(edges.filter("a != b").select(*sorted_endpoints).distinct())
        if edges.isEmpty():
            break

    components = label_history.pop()
    for labels in reversed(label_history):
        resolved_labels = components.selectExpr(
            "node AS component", "component AS last"
        )
        final_label = F.coalesce("last", "component").alias("component")
        components = labels.join(resolved_labels, "component", "left").select(
            "node", final_label
        )
    return components


def _ranked(endpoint: str, step: int) -> Column:
    rank = F.xxhash64(endpoint, F.lit(step // 2)) if step >= 2 else F.lit(0)
    return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))
