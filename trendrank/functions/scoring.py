"""Column expressions for computing growth and scores.

Growth uses exact arithmetic, so equal values tie and totals are independent of summation order.
It is cast to double only for decay or reporting. High-precision decimals are slow, so each row is
computed with 64-bit integers first and falls back to decimals only on overflow.
"""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendrank.functions.times import epoch_micros, hours_between, instant, add_duration
from trendrank.schemas import COUNTERS, DELTA_COLUMNS
from trendrank.settings import Scoring

# Base of the exponential decay. Published scores use this rounded value rather than e.
DECAY_BASE = 2.71828

EXACT_SUM_TYPE = "decimal(38,14)"


def weighted_sum(
    weights: Mapping[str, float], columns: Sequence[str] = DELTA_COLUMNS
) -> Column:
    """Return the exact decimal weighted sum of seven integer columns in ``COUNTERS`` order."""
    unscaled_sql, scale, decimal_sql = _build_weighted_sum_sql(weights, columns)
    return F.expr(
        f"coalesce({unscaled_sql} * {Decimal(1).scaleb(-scale):f}BD, {decimal_sql})"
    )


def weighted_sum_as_double(
    weights: Mapping[str, float], columns: Sequence[str] = DELTA_COLUMNS
) -> Column:
    """Return ``weighted_sum`` rounded to the nearest double."""
    unscaled_sql, scale, decimal_sql = _build_weighted_sum_sql(weights, columns)
    # Above 53 bits the division would round twice. Multiplying by 2^10 makes those sums overflow
    # and use the decimal fallback.
    fast_path_sql = f"try_multiply({unscaled_sql}, 1024) / 1024e{scale}D"
    return F.expr(f"coalesce({fast_path_sql}, double({decimal_sql}))")


def unweighted_sum(columns: Sequence[str] = DELTA_COLUMNS) -> Column:
    """Sum integer columns, returning a decimal to avoid overflow."""
    return F.expr(
        f"coalesce({_build_try_add_sql(columns)}, {' + '.join(['0BD', *columns])})"
    )


def exact_mean(total_col: str, count_col: str) -> Column:
    """Divide a decimal total by a count so equal fractions tie; return null if the count is 0."""
    return F.try_divide(F.col(total_col).cast(EXACT_SUM_TYPE), count_col)


def decay_factor(
    event_time: Column | str, now: Column | str, decay_lambda: float
) -> Column:
    """Return the decay factor from ``event_time`` to ``now``, which exceeds 1 for future events."""
    return F.pow(DECAY_BASE, hours_between(event_time, now) * -decay_lambda)


def score(scoring: Scoring, now: Column | str | None = None) -> Column:
    """Return the weighted sum of a snapshot's deltas, decayed from ``collect_time`` to ``now``."""
    factor = decay_factor(
        "collect_time",
        as_of_time(scoring) if now is None else now,
        scoring.decay_lambda,
    )
    return weighted_sum_as_double(scoring.weights) * factor


def stable_score_sum(scores: Column) -> Column:
    """Sum scores without losing small values to catastrophic cancellation.

    A counter missing from one snapshot produces a pair of large scores with opposite signs.
    Integer multiples of 2^20, which doubles can add exactly, are therefore summed separately from
    the remainders.
    """
    high_part = F.rint(scores / 2**20) * 2**20
    return F.sum(high_part) + F.nanvl(F.sum(scores - high_part), F.lit(0.0))


def as_of_time(scoring: Scoring) -> Column:
    """Return ``scoring.as_of``, or the current time if unset (micro-batch start when streaming)."""
    return (
        F.current_timestamp()
        if scoring.as_of is None
        else instant(epoch_micros(scoring.as_of))
    )


def is_retained(scoring: Scoring, now: Column | str | None = None) -> Column:
    """Check whether ``collect_time`` is at or after ``now`` minus the retention period."""
    now = as_of_time(scoring) if now is None else now
    return F.col("collect_time") >= add_duration(now, -scoring.retention)


def _build_weighted_sum_sql(
    weights: Mapping[str, float], columns: Sequence[str]
) -> tuple[str, int, str]:
    """Return SQL for the integer sum in units of 10^-scale, the scale, and decimal fallback SQL."""
    terms = [
        (Decimal(str(weights[c])), name)
        for c, name in zip(COUNTERS, columns, strict=True)
    ]
    scale = max(0, *(-weight.as_tuple().exponent for weight, _ in terms))
    integer_terms = [(int(weight.scaleb(scale)), name) for weight, name in terms]
    unscaled_sql = _build_try_add_sql(
        f"try_multiply(try_cast({n}BD AS bigint), {name})" for n, name in integer_terms
    )
    return (
        unscaled_sql,
        scale,
        " + ".join(f"{weight:f}BD * {name}" for weight, name in terms),
    )


def _build_try_add_sql(terms: Iterable[str]) -> str:
    return reduce(lambda acc, term: f"try_add({acc}, {term})", terms)
