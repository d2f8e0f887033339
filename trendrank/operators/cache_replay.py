"""Replay of a fixed-TTL cache to determine which responses it would have stored.

A video's first successful response is cached. Each later cache entry is the first response at or
after the previous entry's expiry, so the cached responses form a chain.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.functions.times import duration_micros
from trendrank.operators.joins import as_of_join
from trendrank.sources.scratch import materialize

# Videos with at most this many responses have their chain built from an array in a single row.
MAX_ANSWERS_PER_ROW = 200_000


def find_cached_responses(
    successes: DataFrame, ttl: timedelta, max_answers_per_row: int = MAX_ANSWERS_PER_ROW
) -> DataFrame:
    """Return ``bvid``, ``requested_at`` and ``request_id`` of responses that would be cached."""
    response = F.struct(
        F.unix_micros("requested_at").alias("at"), F.col("request_id").alias("id")
    )
    responses = successes.select("bvid", response.alias("answer"))
    key_counts = responses.groupBy("bvid").count()
    hot_keys = materialize(
        key_counts.filter(F.col("count") > max_answers_per_row).select("bvid")
    )
    if hot_keys.isEmpty():
        chains = _build_chains_by_folding(responses, duration_micros(ttl))
    else:
        regular_chains = _build_chains_by_folding(
            responses.join(hot_keys, "bvid", "left_anti"), duration_micros(ttl)
        )
        hot_chains = _build_chains_by_pointer_jumping(
            responses.join(hot_keys, "bvid", "left_semi"), duration_micros(ttl)
        )
        chains = regular_chains.unionByName(hot_chains)
    requested_at = F.timestamp_micros("answer.at").alias("requested_at")
    return chains.select("bvid", requested_at, F.col("answer.id").alias("request_id"))


def _build_chains_by_folding(responses: DataFrame, ttl_micros: int) -> DataFrame:
    def append_if_expired(chain: Column, response: Column) -> Column:
        has_expired = response["at"] - F.element_at(chain, -1)["at"] >= ttl_micros
        return F.when(has_expired, F.array_append(chain, response)).otherwise(chain)

    grouped = responses.groupBy("bvid").agg(
        F.sort_array(F.collect_list("answer")).alias("answers")
    )
    tail = F.slice("answers", 2, F.size("answers"))
    chain = F.aggregate(tail, F.slice("answers", 1, 1), append_if_expired)
    return grouped.select("bvid", F.explode(chain).alias("answer"))


def _build_chains_by_pointer_jumping(
    responses: DataFrame, ttl_micros: int
) -> DataFrame:
    """Link each response to its successor, then traverse the links by pointer jumping.

    Each iteration doubles both the resolved chain length and the distance a link spans, so a chain
    of n responses takes log2(n) iterations.
    """
    links = materialize(_find_successors(responses, ttl_micros))
    chain = responses.groupBy("bvid").agg(F.min("answer").alias("answer"))
    while True:
        frontier = chain.join(links, ["bvid", "answer"]).selectExpr(
            "bvid", "target AS answer"
        )
        if frontier.isEmpty():
            return chain
        chain = materialize(chain.unionByName(frontier))
        # Only responses already in the chain or targeted by a link are still reachable.
        reachable = (
            links.selectExpr("bvid", "target AS answer").unionByName(chain).distinct()
        )
        next_hops = links.selectExpr("bvid", "answer AS target", "target AS beyond")
        two_hops = links.join(reachable, ["bvid", "answer"]).join(
            next_hops, ["bvid", "target"]
        )
        links = materialize(two_hops.selectExpr("bvid", "answer", "beyond AS target"))


def _find_successors(responses: DataFrame, ttl_micros: int) -> DataFrame:
    """Add ``target``, the first response at or after expiry, using a time-reversed as-of join."""

    def invert_sort_key(response: Column) -> Column:
        return F.struct(
            *(F.bitwise_not(response[field]).alias(field) for field in ("at", "id"))
        )

    joined = as_of_join(
        responses,
        responses.withColumn("target", invert_sort_key(F.col("answer"))),
        ["bvid"],
        row_time=-(F.col("answer.at") + ttl_micros),
        fact_time=-F.col("answer.at"),
        row_id=["answer"],
        fact="target",
    )
    return joined.filter(F.isnotnull("target")).withColumn(
        "target", invert_sort_key(F.col("target"))
    )
