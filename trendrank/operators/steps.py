"""Compute cleaned round-to-round counter gains, the input to the statistics and models."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendrank.functions.times import HOUR, duration_micros, micros_between
from trendrank.operators.growth import is_usable
from trendrank.operators.ordered import first_per_key
from trendrank.schemas import COUNT_COLUMNS

# Rounds are five minutes apart; much shorter or longer steps are excluded as irregular.
MIN_STEP_DURATION = timedelta(seconds=200)
MAX_STEP_DURATION = timedelta(seconds=400)


def video_round_window() -> WindowSpec:
    """Return a window partitioned by video and ordered by round.

    A video has at most one reading per round regardless of its listings, so no partition is hot.
    """
    return Window.partitionBy("bvid").orderBy("round_id")


def steps(
    snapshots: DataFrame, counters: Sequence[str] = ("view",), carry: Sequence[str] = ()
) -> DataFrame:
    """Return one step per video and pair of regularly spaced readings from consecutive rounds.

    A reading is the video's first complete snapshot in a round. Each step has the later reading's
    ``collect_time``, ``*_count`` and pass-through ``carry`` columns, plus ``step_hours`` and a
    ``*_gain`` for each of ``counters``.
    """
    count_cols = [f"{counter}_count" for counter in counters]
    complete = snapshots.filter(is_usable()).dropna(subset=list(COUNT_COLUMNS))
    projected = complete.select(
        "bvid", "round_id", "seq", "collect_time", *count_cols, *carry
    )
    readings = first_per_key(projected, ["bvid", "round_id"], ["seq"])

    window = video_round_window()
    elapsed = micros_between(F.lag("collect_time").over(window), "collect_time")
    is_regular = elapsed.between(
        duration_micros(MIN_STEP_DURATION), duration_micros(MAX_STEP_DURATION)
    )
    is_step = follows_previous_round() & is_regular
    gains = {
        f"{counter}_gain": F.try_subtract(count_col, F.lag(count_col).over(window))
        for counter, count_col in zip(counters, count_cols)
    }
    step_cols = {
        "is_step": is_step,
        "step_hours": elapsed / duration_micros(HOUR),
        **gains,
    }
    return readings.withColumns(step_cols).filter("is_step").drop("is_step", "seq")


def follows_previous_round() -> Column:
    """Return whether the video also has a row for the immediately preceding round."""
    return F.lag("round_id").over(video_round_window()) + 1 == F.col("round_id")


def log_gain(gain: Column | str) -> Column:
    """Return ln(1 + gain), clamping negative gains to zero."""
    return F.log1p(F.greatest(gain, F.lit(0)))
