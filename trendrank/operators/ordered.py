"""Order-dependent per-key operations that stay parallel on heavily skewed data.

A plain window sends all rows of a key to one task. Here a hot key is split into range buckets,
each bucket is partially aggregated, and a seed row with the state of the preceding buckets is
prepended to each bucket. A single window over (key, bucket) then gives the exact result, with one
shuffle of the rows and no join. Without hot keys the plan is a plain window.

The ``order_by`` columns sort ascending, must not all be null and must uniquely identify a row
within its key. Null keys are treated like any other key. The ``with_`` functions eagerly sample the
key columns. If ``df`` is expensive to compute, pass a cheap DataFrame with a similar key
distribution as ``census`` to be sampled instead; ``df`` is then computed only once.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendrank.operators.hot_keys import find_hot_keys, with_range_buckets
from trendrank.sources.scratch import materialize

AggregateFn = Callable[[str], Column]

_BUCKET_COLUMN = "_piece"
_IS_ROW_COLUMN = "_is_row"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, using partial aggregation before the shuffle."""
    return _select_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, using partial aggregation before the shuffle."""
    return _select_per_key(df, keys, order_by, F.max_by)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    census: DataFrame | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous_<column>`` with each column's value in the key's previous row, or null.

    ``earlier`` provides the initial state: one row per key with the values preceding ``df``.
    """

    def aggregate_buckets(hot_df: DataFrame, hot_seeds: DataFrame | None) -> DataFrame:
        projected = hot_df.select(
            *dict.fromkeys([*keys, _BUCKET_COLUMN, *order_by, *columns])
        )
        last_rows = last_per_key(projected, [*keys, _BUCKET_COLUMN], order_by).select(
            *keys, _BUCKET_COLUMN, *columns
        )
        return _union_optional(last_rows, hot_seeds)

    def build_window_cols(window: WindowSpec) -> dict[str, Column]:
        return {f"previous_{column}": F.lag(column).over(window) for column in columns}

    seeds = None if earlier is None else earlier.select(*keys, *columns)
    return _scan(
        df, keys, order_by, aggregate_buckets, build_window_cols, census, seeds
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[AggregateFn, Column]],
    census: DataFrame | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per key, excluding the current row; null if no rows precede it.

    ``aggregates`` maps each output column to ``F.sum``, ``F.min`` or ``F.max`` and its input value.
    ``earlier`` provides the initial state: one row per key, aggregated before the rows of ``df``.
    """

    def aggregate_over(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: agg_fn(name).over(frame) for name, (agg_fn, _) in aggregates.items()
        }

    def aggregate_buckets(hot_df: DataFrame, hot_seeds: DataFrame | None) -> DataFrame:
        agg_exprs = (
            agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()
        )
        totals = _union_optional(
            hot_df.groupBy(*keys, _BUCKET_COLUMN).agg(*agg_exprs), hot_seeds
        )
        return totals.withColumns(
            aggregate_over(Window.partitionBy(*keys).orderBy(_BUCKET_COLUMN), 0)
        )

    def build_window_cols(window: WindowSpec) -> dict[str, Column]:
        return aggregate_over(window, -1)

    values = {name: value for name, (_, value) in aggregates.items()}
    seeds = (
        None
        if earlier is None
        else earlier.withColumns(values).select(*keys, *aggregates)
    )
    return _scan(
        df.withColumns(values),
        keys,
        order_by,
        aggregate_buckets,
        build_window_cols,
        census,
        seeds,
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number per key, or across the whole table if ``keys`` is empty."""
    counted = with_running_aggregates(
        df, keys, order_by, {output_col: (F.sum, F.lit(1))}, census
    )
    return counted.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + 1)


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregate_buckets: Callable[[DataFrame, DataFrame | None], DataFrame],
    build_window_cols: Callable[[WindowSpec], dict[str, Column]],
    census: DataFrame | None,
    seeds: DataFrame | None = None,
) -> DataFrame:
    hot_keys = find_hot_keys(df if census is None else census, keys)
    if hot_keys is None:
        return _apply_window(df, seeds, keys, order_by, build_window_cols)
    if census is not None:
        df = materialize(df)

    hot_seeds = non_hot_seeds = None
    if seeds is not None:
        hot_seeds = seeds.filter(hot_keys.is_hot).withColumn(_BUCKET_COLUMN, F.lit(-1))
        non_hot_seeds = seeds.filter(~hot_keys.is_hot)
    bucketed = with_range_buckets(df, hot_keys, order_by, _BUCKET_COLUMN)
    next_bucket = F.lead(_BUCKET_COLUMN).over(
        Window.partitionBy(*keys).orderBy(_BUCKET_COLUMN)
    )
    bucket_seeds = aggregate_buckets(
        bucketed.filter(hot_keys.is_hot), hot_seeds
    ).withColumn(_BUCKET_COLUMN, next_bucket)
    seeds = _union_optional(
        bucket_seeds.filter(F.isnotnull(_BUCKET_COLUMN)), non_hot_seeds
    )
    return _apply_window(
        bucketed, seeds, [*keys, _BUCKET_COLUMN], order_by, build_window_cols
    ).drop(_BUCKET_COLUMN)


def _apply_window(
    df: DataFrame,
    seeds: DataFrame | None,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_window_cols: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Prepend each key's seed row, compute the window columns, then drop the seed rows."""
    if seeds is None:
        return df.withColumns(
            build_window_cols(Window.partitionBy(*keys).orderBy(*order_by))
        )
    combined = _union_optional(df.withColumn(_IS_ROW_COLUMN, F.lit(True)), seeds)
    window = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_first(_IS_ROW_COLUMN), *order_by
    )
    return (
        combined.withColumns(build_window_cols(window))
        .filter(_IS_ROW_COLUMN)
        .drop(_IS_ROW_COLUMN)
    )


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_fn: Callable[[Column | str, Column | str], Column],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    if len(order_by) == 1:
        # Keeping structs out of the buffer allows hash aggregation instead of sort aggregation.
        return df.groupBy(*keys).agg(
            *(agg_fn(name, order_by[0]).alias(name) for name in value_cols)
        )
    selected_row = agg_fn(F.struct(*value_cols), F.struct(*order_by)).alias("chosen")
    return df.groupBy(*keys).agg(selected_row).select(*keys, "chosen.*")


def _union_optional(df: DataFrame, other: DataFrame | None) -> DataFrame:
    return df if other is None else df.unionByName(other, allowMissingColumns=True)
