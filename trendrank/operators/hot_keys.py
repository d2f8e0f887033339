"""Detect hot keys and split their rows into range buckets to mitigate data skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# A key with fewer rows than this session setting is never split.
HOT_KEY_ROWS_SETTING = "spark.trendrank.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 25_000

_MAX_HOT_KEYS = 32_768
_MAX_BUCKETS = 32_768
_SAMPLES_PER_HOT_KEY = 100
_SAMPLES_PER_BUCKET = 8
_JSON_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class HotKeys:
    """A predicate matching the hot keys, and their estimated total row count."""

    is_hot: Column
    rows: float


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Sample the key columns to find keys larger than a quarter of an average shuffle partition.

    Sampling only affects partitioning, never the results.
    """
    conf = df.sparkSession.conf
    min_rows = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    max_keys = min(4 * get_shuffle_partitions(df), _MAX_HOT_KEYS)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    hash_expr = f"xxhash64({', '.join(keys) or 0})"
    frequent_keys = (
        df.selectExpr(f"{hash_expr} AS key")
        .sample(fraction, seed=0)
        .rollup("key")
        .agg((F.count("*") / fraction).alias("rows"))
        .filter(F.col("rows") > min_rows)
        .orderBy(F.desc("rows"))
        .limit(max_keys + 1)
    )
    key_counts = dict(frequent_keys.collect())
    total_rows = key_counts.pop(None, 0)
    hot_counts = {
        key_hash: count
        for key_hash, count in key_counts.items()
        if count > total_rows / max_keys
    }
    if not hot_counts:
        return None
    return HotKeys(
        F.expr(f"{hash_expr} IN ({', '.join(map(str, hot_counts))})"),
        sum(hot_counts.values()),
    )


def with_range_buckets(
    df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str], bucket_col: str
) -> DataFrame:
    """Add a bucket ID that is non-decreasing in ``order_by`` for hot keys and null for other keys.

    Bucket bounds are sampled quantiles over all sort columns combined, so buckets stay balanced
    even when values are skewed, and ties in the first column can be split across buckets.
    """
    bucketed = df.withColumn(
        "_position", F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    )
    bounds = _sample_range_bounds(
        bucketed.filter(hot_keys.is_hot).select("_position"), hot_keys.rows
    )
    bounds_type = ArrayType(bucketed.schema["_position"].dataType)

    # Binary search with one projection per level, which compiles to straight-line code. Each
    # level embeds only the bounds it can compare against, so each bound appears once in the plan.
    bucketed = bucketed.withColumn(bucket_col, F.when(hot_keys.is_hot, 0))
    for step in (2**bit for bit in reversed(range(len(bounds).bit_length()))):
        level_bounds = F.lit(f"[{','.join(bounds[step - 1 :: 2 * step])}]")
        in_upper_half = F.get(
            F.from_json(level_bounds, bounds_type, _JSON_TIMESTAMP_OPTIONS), bucket_col
        ) <= F.col("_position")
        bucketed = bucketed.withColumn(
            bucket_col,
            F.expr(f"2 * {bucket_col}") + F.when(in_upper_half, 1).otherwise(0),
        )
    return bucketed.drop("_position")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sample_range_bounds(positions: DataFrame, estimated_rows: float) -> list[str]:
    """Return ascending, JSON-encoded bounds that give about 16 buckets per shuffle partition."""
    num_buckets = min(16 * get_shuffle_partitions(positions), _MAX_BUCKETS)
    sample_size = num_buckets * _SAMPLES_PER_BUCKET
    sample = (
        positions.sample(min(1.0, sample_size / estimated_rows), seed=0)
        .limit(2 * sample_size)
        .sortWithinPartitions("_position")
        .select(F.to_json(F.array("_position"), _JSON_TIMESTAMP_OPTIONS))
        .collect()
    )
    return [
        json_array[1:-1]
        for (json_array,) in sample[:: max(1, len(sample) // num_buckets)]
    ]
