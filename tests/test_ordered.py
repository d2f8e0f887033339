"""Test operators that split hot keys against sequential reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import at, collect_sorted_rows
from trendrank.operators import joins
from trendrank.operators.cache_replay import find_cached_responses
from trendrank.operators.hot_keys import find_hot_keys
from trendrank.operators.ordered import (
    with_previous,
    with_row_number,
    with_running_aggregates,
)
from trendrank.operators.pagerank import pagerank

pytestmark = pytest.mark.usefixtures("split_hot_keys")

KEYS = st.sampled_from(["hot", "hot", "hot", None, None, "", "cold"])
VALUES = st.none() | st.integers(-9, 9)
ROWS = st.dictionaries(
    st.integers(-(2**63), 2**63 - 1), st.tuples(KEYS, VALUES), min_size=25
)


def create_df(spark, rows, schema):
    column_names = [column.split()[0] for column in schema.split(",")]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names), schema
    )


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(ROWS)
def test_lag_and_running_aggregates_match_sequential_reference(spark, rows_by_seq):
    initial_state = {"hot": 100, None: 200, "cold": 300, "absent": 400}
    last_values = dict(initial_state)
    totals = dict(initial_state)
    expected = []
    for seq, (key, value) in sorted(rows_by_seq.items()):
        expected.append((seq, last_values.get(key), totals.get(key)))
        last_values[key] = value
        if value is not None:
            totals[key] = totals.get(key, 0) + value

    df = create_df(
        spark,
        [(n, *row) for n, row in rows_by_seq.items()],
        "seq long, key string, n long",
    )
    state_df = create_df(spark, initial_state.items(), "key string, n long")
    previous_df = with_previous(df, ["key"], ["seq"], ["n"], earlier=state_df)
    running_df = with_running_aggregates(
        df, ["key"], ["seq"], {"sum": (F.sum, F.col("n"))}, earlier=state_df
    )
    assert (
        collect_sorted_rows(
            previous_df.join(running_df, "seq"), "seq", "previous_n", "sum"
        )
        == expected
    )


def test_hot_key_is_split_across_partitions_despite_tied_timestamps(spark):
    df = spark.range(40_000).select(
        "id",
        F.when(F.col("id") % 5 == 0, F.col("id")).otherwise(-1).alias("key"),
        F.timestamp_micros(F.lit(1_709_467_200_000_457)).alias("time"),
    )
    numbered_df = with_row_number(df, ["key"], ["time", "id"], "nth")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with_partition_id_df = numbered_df.withColumn("task", F.spark_partition_id())
        hot_rows = collect_sorted_rows(with_partition_id_df, "key", "id", "nth", "task")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    hot_rows = [row for row in hot_rows if row[0] == -1]
    assert [row[2] for row in hot_rows] == list(range(1, 32_001))
    assert max(Counter(row[3] for row in hot_rows).values()) < len(hot_rows) / 2


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert (
        find_hot_keys(spark.range(10_000).selectExpr("id % 100 AS key"), ["key"])
        is None
    )


def test_prefilter_uses_bloom_filter_above_broadcast_key_limit(spark):
    df, keys_df = spark.range(10), spark.range(3)
    assert joins.prefilter_by_keys(df, keys_df, ["id"], 3).count() == 3
    filtered_df = joins.prefilter_by_keys(
        df, keys_df, ["id"], joins.MAX_BROADCAST_KEYS + 1
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    (broadcast_plan,) = plan.split("BroadcastExchange")[1:]
    # Only the Bloom filter's fixed-size bit array is broadcast, not the keys.
    assert (
        "bit_or" in broadcast_plan
        and f", {joins.MAX_BROADCAST_KEYS})" in broadcast_plan
    )


def test_cache_replay_matches_sequential_reference_for_hot_and_cold_keys(spark):
    rng = random.Random(3)
    ttl = timedelta(seconds=600)
    bvids = ["busy"] * 150 + ["also busy"] * 40 + ["quiet"] * 8 + [""]
    responses = [
        (bvid, at(seconds=50 * rng.randrange(150)), n) for n, bvid in enumerate(bvids)
    ]
    cached_at, expected = {}, []
    for bvid, requested_at, request_id in sorted(responses):
        if bvid not in cached_at or requested_at - cached_at[bvid] >= ttl:
            cached_at[bvid] = requested_at
            expected.append((bvid, request_id))

    responses_df = create_df(
        spark, responses, "bvid string, requested_at timestamp, request_id long"
    )
    cached_responses_df = find_cached_responses(
        responses_df, ttl, max_answers_per_row=10
    )
    assert collect_sorted_rows(cached_responses_df, "bvid", "request_id") == sorted(
        expected
    )


def test_pagerank_with_hub_and_dangling_nodes_matches_power_iteration(spark):
    rng = random.Random(5)
    num_nodes = 30
    weights = defaultdict(int)
    for _ in range(90):
        weights[rng.choice([0, rng.randrange(20)]), rng.randrange(25)] += 1
    adjacency = np.zeros((num_nodes, num_nodes))
    for edge, weight in weights.items():
        adjacency[edge] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(5):
        expected = 0.2 / num_nodes + 0.8 * expected @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_df(spark, rows, "source long, target long, weight long")
    ranks = collect_sorted_rows(
        pagerank(spark.range(num_nodes).toDF("node"), edges_df, 5, 0.8), "node", "rank"
    )
    assert [rank for _, rank in ranks] == pytest.approx(expected)
