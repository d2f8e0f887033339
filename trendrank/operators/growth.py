"""Conversion of cumulative counters to deltas since each video's previous snapshot."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.functions.scoring import is_retained
from trendrank.functions.times import duration_micros, micros_between
from trendrank.operators.joins import prefilter_by_keys
from trendrank.operators.ordered import last_per_key, with_previous
from trendrank.schemas import COUNT_COLUMNS, COUNTERS, MARKER_CATEGORY
from trendrank.settings import Scoring


def is_data() -> Column:
    """Check whether a snapshot has a category and is not a round marker."""
    return F.col("category") != MARKER_CATEGORY


def is_usable() -> Column:
    """Check whether a snapshot can be ranked: a data row with a round and a collection time."""
    return is_data() & F.isnotnull("round_id") & F.isnotnull("collect_time")


def is_timely(max_delay: timedelta) -> Column:
    """Check whether a snapshot is a data row that arrived between 0 and ``max_delay`` after its
    collection time."""
    return is_data() & micros_between("collect_time", "arrived_at").between(
        0, duration_micros(max_delay)
    )


def with_deltas(
    snapshots: DataFrame,
    keys: Sequence[str] = ("bvid",),
    order: Sequence[str] = ("seq",),
    earlier: DataFrame | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add the seven ``*_delta`` columns, each counter minus its previous value.

    Null counters are treated as 0 and negative deltas are kept. A ``first_sighting`` has no
    previous row, so its deltas are its lifetime totals. ``earlier`` holds the last known counters
    before these snapshots, one row per key. See ``with_previous`` for ``census``.
    """
    current = snapshots.withColumn("seen", F.lit(True))
    initial_state = None if earlier is None else earlier.withColumn("seen", F.lit(True))
    deltas = (
        f"try_subtract(coalesce({c}_count, 0), coalesce(previous_{c}_count, 0)) AS {c}_delta"
        for c in COUNTERS
    )
    lagged = with_previous(
        current, keys, order, ["seen", *COUNT_COLUMNS], census, initial_state
    )
    is_first_snapshot = "previous_seen IS NULL AS first_sighting"
    return lagged.selectExpr(*snapshots.columns, is_first_snapshot, *deltas)


def compute_latest_round_deltas(snapshots: DataFrame, scoring: Scoring) -> DataFrame:
    """Return the latest retained round's retained snapshots, with deltas against all history.

    Only the round's ``seq`` range of the topic is sorted. Earlier rows are reduced to each video's
    latest counters, and later rows are skipped.
    """
    usable = snapshots.filter(is_usable())
    round_stats = usable.filter(is_retained(scoring)).groupBy("round_id")
    round_stats = round_stats.agg(F.min("seq"), F.max("seq"), F.count("*"))
    latest_round = round_stats.orderBy(F.desc("round_id")).first()
    if latest_round is None:
        return with_deltas(usable.limit(0))

    round_id, first_seq, last_seq, row_count = latest_round
    in_round = is_retained(scoring) & (F.col("round_id") == round_id)
    range_rows = usable.filter(F.col("seq").between(first_seq, last_seq))
    round_rows = range_rows.filter(in_round)
    history = usable.filter(F.col("seq") < first_seq).select(
        "bvid", "seq", *COUNT_COLUMNS
    )
    initial_state = last_per_key(
        prefilter_by_keys(history, round_rows, ["bvid"], row_count), ["bvid"], ["seq"]
    )
    return with_deltas(range_rows, earlier=initial_state).filter(in_round)


def get_latest_counters(snapshots: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each video's most recently collected snapshot, zeroing null and negative counters."""
    counts = (f"greatest({column}, 0) AS {column}" for column in COUNT_COLUMNS)
    clipped = snapshots.selectExpr("bvid", "collect_time", "seq", *extra_cols, *counts)
    return last_per_key(clipped, ["bvid"], ["collect_time", "seq"])
