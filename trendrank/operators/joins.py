"""Skew-resistant joins that check a table's size before broadcasting it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.operators.ordered import with_running_aggregates

# Maximum number of keys to broadcast, each with at most a few numeric columns.
MAX_BROADCAST_KEYS = 2_000_000
_BLOOM_WORDS = MAX_BROADCAST_KEYS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is within the broadcast limit."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_KEYS else df


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], wanted_rows: int
) -> DataFrame:
    """Filter out rows whose key is not in ``lookup_df`` before a shuffle.

    This is only an optimization: false positives may remain. ``wanted_rows`` is the row count of
    ``lookup_df``. If it is too large to broadcast, its keys are aggregated into a Bloom filter,
    stored as a table with a fixed number of 64-bit words.
    """
    key_hash = F.xxhash64(*keys)
    if wanted_rows <= MAX_BROADCAST_KEYS:
        lookup_hashes = F.broadcast(lookup_df.select(key_hash.alias("_wanted")))
        return df.join(lookup_hashes, key_hash == F.col("_wanted"), "left_semi")
    word_index = F.pmod(key_hash, _BLOOM_WORDS)
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, hash({n}, {', '.join(keys)}))" for n in range(3))
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def as_of_join(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    *,
    row_time: Column,
    fact_time: Column,
    row_id: Sequence[str],
    fact: str,
) -> DataFrame:
    """Join each row to the maximum ``fact`` for its key at or before its time, or null if none.

    ``fact`` is a struct column of ``facts`` whose leading fields determine precedence.
    Both sides are unioned into one timeline per key, which avoids a many-to-many join. Both are
    read more than once and should be cheap to scan.
    """
    probes = df.withColumns(
        {"_at": row_time, "_asks": F.lit(True), "_id": F.xxhash64(*row_id)}
    )
    fact_events = facts.select(
        *keys,
        fact,
        fact_time.alias("_at"),
        F.lit(False).alias("_asks"),
        F.xxhash64(fact).alias("_id"),
    )
    timeline = probes.unionByName(fact_events, allowMissingColumns=True)
    joined = with_running_aggregates(
        timeline, keys, ["_at", "_asks", "_id"], {fact: (F.max, F.col(fact))}
    )
    return joined.filter("_asks").drop("_at", "_asks", "_id")
