"""Rolling sums over a trailing time window.

Spark recomputes a sliding frame for every row, which is quadratic for a hot key. Computing each
trailing sum as the difference of two running sums makes the cost linear.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendrank.functions.times import duration_micros
from trendrank.operators.hot_keys import find_hot_keys
from trendrank.operators.ordered import with_running_aggregates
from trendrank.sources.scratch import materialize


def compute_trailing_sums(
    df: DataFrame, columns: Sequence[str], lookback: timedelta, census: DataFrame
) -> DataFrame:
    """Replace ``columns`` with their per-video sums over the trailing ``lookback`` window.

    The window is (``collect_time - lookback``, ``collect_time``], including ties. ``census``
    is a cheap DataFrame with the same videos, sampled to detect hot keys.
    """
    hot_keys = find_hot_keys(census, ["bvid"])
    if hot_keys is None:
        return _sum_by_window(df, columns, lookback)
    df = materialize(df)
    non_hot_sums = _sum_by_window(df.filter(~hot_keys.is_hot), columns, lookback)
    return non_hot_sums.unionByName(
        _sum_by_events(df.filter(hot_keys.is_hot), columns, lookback)
    )


def _sum_by_window(
    df: DataFrame, columns: Sequence[str], lookback: timedelta
) -> DataFrame:
    window = Window.partitionBy("bvid").orderBy("_at")

    def sum_until(column: str, offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(column).over(frame), F.lit(0))

    sums = {
        name: sum_until(name, 0) - sum_until(name, -duration_micros(lookback))
        for name in columns
    }
    return (
        df.withColumn("_at", F.unix_micros("collect_time"))
        .withColumns(sums)
        .drop("_at")
    )


def _sum_by_events(
    df: DataFrame, columns: Sequence[str], lookback: timedelta
) -> DataFrame:
    """Expand rows into add, read and retract events, whose running sum can be split across tasks."""
    event_time = F.unix_micros("collect_time")
    values = [F.col(name) for name in columns]
    add_event = [event_time, F.lit(False), *values]
    read_event = [event_time, F.lit(True), *(F.lit(None) for _ in values)]
    retract_event = [
        event_time + duration_micros(lookback),
        F.lit(False),
        *(-value for value in values),
    ]
    stacked = F.stack(F.lit(3), *add_event, *read_event, *retract_event).alias(
        "_at", "_reads", *columns
    )
    events = df.select(*(name for name in df.columns if name not in columns), stacked)
    sums = {name: (F.sum, F.col(name)) for name in columns}
    running_sums = with_running_aggregates(
        events, ["bvid"], ["_at", "_reads", "seq"], sums
    )
    return running_sums.filter("_reads").drop("_at", "_reads")
