"""Partition a corpus into shards, minimising the size of the largest shard.

Identical texts form a group that is never split. Groups are ordered by text digest, which also
randomises their order, and each shard is a contiguous digest range. A binary search with a greedy
feasibility check finds the minimum capacity that fits all groups into the shards. Split points
are then spaced as evenly as that capacity allows.

The groups are never collected to the driver. The search uses a histogram of total size by digest
prefix, and Spark refines only the buckets around split points until each lies between two groups.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.llm.corpus import select_id_and_text, read_corpus, unique_column_name
from trendrank.operators.ordered import with_row_number
from trendrank.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 16

# Hex digits per prefix in the initial histogram, and digits added by each refinement.
_INITIAL_PREFIX_LENGTH = 3
_PREFIX_LENGTH_STEP = 2


@dataclass(frozen=True)
class ShardPlan:
    """The minimum feasible ``capacity`` and starting digest prefix of each shard but the first."""

    capacity: int
    bounds: tuple[str, ...]

    def shard_of(self, digest: Column) -> Column:
        """Binary search for the shard index: the number of bounds at or below the digest."""
        bounds = F.split(F.lit(",".join(self.bounds)), ",")
        steps = [2**bit for bit in reversed(range(len(self.bounds).bit_length()))]

        def advance(shard: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, shard + step - 1) <= digest, shard + step
            ).otherwise(shard)

        return F.aggregate(F.lit(steps).cast("array<int>"), F.lit(0), advance)


@dataclass(frozen=True, order=True)
class _PrefixBucket:
    """A histogram bucket covering all groups whose digest begins with ``prefix``."""

    prefix: str
    size: int
    is_one_group: bool


class _BucketHistogram:
    """Cumulative bucket sizes, assuming that a multi-group bucket can be split at any offset.

    This relaxation can only make packing easier, so the resulting capacity is a lower bound. It is
    exact once no split point relies on splitting a bucket. ``guessed`` tracks the split buckets.
    """

    def __init__(self, buckets: Collection[_PrefixBucket]) -> None:
        self.cells = sorted(buckets)
        self.starts = list(
            accumulate((bucket.size for bucket in self.cells), initial=0)
        )
        self.total = self.starts[-1]
        self.guessed: set[int] = set()

    def smallest_capacity(self, num_shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            end = 0
            for _ in range(num_shards):
                end = self._around(end + capacity)[0]
            return end == self.total

        return bisect_left(range(self.total), True, key=is_feasible)

    def even_cuts(self, num_shards: int, capacity: int) -> list[int]:
        """Return split points that balance the shards while keeping each within ``capacity``."""
        self.guessed = set()
        min_splits = [self.total]
        for _ in range(num_shards - 1):
            min_splits.append(self._around(min_splits[-1] - capacity)[1])
        splits = [0]
        for remaining_shards in reversed(range(1, num_shards)):
            start = splits[-1]
            target = start + -(-(self.total - start) // (remaining_shards + 1))
            lower, upper = self._around(target)
            prefer_upper = lower == start or upper - target < target - lower
            nearest = upper if prefer_upper and upper - start <= capacity else lower
            splits.append(max(min_splits[remaining_shards], nearest))
        return splits[1:]

    def prefix_at(self, split: int) -> str:
        """Return the first prefix after a split point, or a sentinel above all digests if none."""
        return (
            self.cells[bisect_left(self.starts, split)].prefix
            if split < self.total
            else "g"
        )

    def _around(self, position: int) -> tuple[int, int]:
        """Return the nearest allowed split points at or below, and at or above, ``position``."""
        position = min(max(position, 0), self.total)
        index = bisect_right(self.starts, position) - 1
        if self.starts[index] != position:
            if self.cells[index].is_one_group:
                return self.starts[index], self.starts[index + 1]
            self.guessed.add(index)
        return position, position


def plan_shards(df: DataFrame, num_shards: int) -> ShardPlan:
    """Compute shard boundaries for rows with a hex ``digest`` and a positive ``size``.

    The input is scanned a few times. The first scan collects at most 4,096 bucket totals, and each
    later scan at most 1,536 per shard.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    buckets = set(_sum_by_prefix(df, F.substring("digest", 1, _INITIAL_PREFIX_LENGTH)))
    while True:
        histogram = _BucketHistogram(buckets)
        capacity = histogram.smallest_capacity(num_shards)
        splits = histogram.even_cuts(num_shards, capacity)
        if not histogram.guessed:
            return ShardPlan(capacity, tuple(map(histogram.prefix_at, splits)))
        # Split points shift when aligned to group boundaries, so refine adjacent buckets too.
        windows = (
            histogram.cells[max(index - 1, 0) : index + 2]
            for index in histogram.guessed
        )
        to_refine = {
            bucket for window in windows for bucket in window if not bucket.is_one_group
        }
        buckets = (buckets - to_refine).union(
            _sum_by_prefix(df, _extend_prefix(to_refine))
        )


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Assign each row a ``shard`` and a zero-based ``slot`` within it, without shuffling text.

    A row's ``size`` is the UTF-8 byte length of its text plus ``ROW_OVERHEAD_BYTES``. Null text is
    treated as empty. Identical texts always share a shard, regardless of length or frequency. Their
    slots are ordered by ``doc_id``, nulls first, and duplicate rows each get a slot. Some shards
    stay empty if there are fewer distinct texts than shards. Other columns are ignored, and empty
    input returns no rows.
    """
    digests = _compute_digests_and_sizes(docs)
    sharded = digests.withColumn(
        "shard", plan_shards(digests, num_shards).shard_of(F.col("digest"))
    )
    numbered = with_row_number(sharded, ["shard"], ["digest", "doc_id"], "slot")
    slot = (F.col("slot") - 1).alias("slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", slot)


def write_shards(docs: DataFrame, path: str, num_shards: int) -> ShardPlan:
    """Write all document columns to Parquet, with one new ``shard=N`` partition per shard.

    A large shard is written by multiple tasks. If the input already has a ``shard`` column, an
    underscore is added to the partition column's name.
    """
    plan = plan_shards(_compute_digests_and_sizes(docs), num_shards)
    shard_col = unique_column_name(docs, "shard")
    digest = F.md5(F.coalesce("text", F.lit("")))
    ordered = docs.repartitionByRange(digest, "doc_id").withColumn(
        shard_col, plan.shard_of(digest)
    )
    ordered.sortWithinPartitions(shard_col, digest, "doc_id").write.partitionBy(
        shard_col
    ).parquet(path)
    return plan


def minimax_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign all documents to shards of similar byte size, keeping identical texts together."""
    return assign_shards(read_corpus(spark, data_dir), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _compute_digests_and_sizes(docs: DataFrame) -> DataFrame:
    return materialize(
        select_id_and_text(docs).select(
            "doc_id",
            F.md5("text").alias("digest"),
            (F.octet_length("text").cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
            F.crc32("text").alias("text_crc32"),
        )
    )


def _extend_prefix(buckets: Collection[_PrefixBucket]) -> Column:
    """Return a longer prefix for digests in the given buckets, and null for all other digests."""
    prefixes_by_length: dict[int, list[str]] = {}
    for bucket in buckets:
        prefixes_by_length.setdefault(len(bucket.prefix), []).append(
            f"'{bucket.prefix}'"
        )
    branches = (
        f"WHEN left(digest, {length}) IN ({', '.join(prefixes)}) "
        f"THEN left(digest, {length + _PREFIX_LENGTH_STEP})"
        for length, prefixes in prefixes_by_length.items()
    )
    return F.expr(f"CASE {' '.join(branches)} END")


def _sum_by_prefix(df: DataFrame, prefix: Column) -> Sequence[_PrefixBucket]:
    totals = (
        df.withColumn("prefix", prefix)
        .filter(F.isnotnull("prefix"))
        .groupBy("prefix")
        .agg(F.sum("size"), F.min("digest") == F.max("digest"))
    )
    return [_PrefixBucket(*row) for row in totals.collect()]
