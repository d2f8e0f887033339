"""Pane-based sliding window aggregation.

With a one-day window and a five-minute slide, each row falls into 288 windows. Rows are therefore
pre-aggregated into five-minute panes, and only the panes are replicated across windows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.functions.times import duration_micros


def explode_to_windows(
    panes: DataFrame, length: timedelta, slide: timedelta
) -> DataFrame:
    """Explode each pane (category, ``pane_end``) into one ``window_end`` row per enclosing window."""
    if length % slide:
        raise ValueError("the window length must be a multiple of its slide")
    offsets = F.sequence(
        F.lit(0),
        F.lit(duration_micros(length - slide)),
        F.lit(duration_micros(slide)).cast("long"),
    )
    # The input is small, so without a repartition Spark would explode all panes in one task.
    num_partitions = panes.sparkSession.sparkContext.defaultParallelism
    return (
        panes.repartition(num_partitions, "category")
        .withColumn("offset", F.explode(offsets))
        .withColumn(
            "window_end",
            F.timestamp_micros(F.unix_micros("pane_end") + F.col("offset")),
        )
        .drop("offset")
    )
