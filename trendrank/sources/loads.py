"""Split a stored table into consecutive loads, for backfills through incremental jobs."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def split_into_loads(df: DataFrame, column: str, num_loads: int) -> list[DataFrame]:
    """Split on equal ranges of a non-null integer or timestamp column, omitting empty loads."""
    if num_loads < 1:
        raise ValueError("loads must be at least 1")
    min_value, max_value = _get_column_range(df, column)
    if min_value is None:
        return []
    boundaries = [
        min_value + (max_value + 1 - min_value) * i // num_loads
        for i in range(num_loads + 1)
    ]
    ranges = [(start, end - 1) for start, end in pairwise(boundaries) if start < end]
    loads = [
        df.filter(
            F.col(column).between(
                _bound_literal(df, column, low), _bound_literal(df, column, high)
            )
        )
        for low, high in ranges
    ]
    edge_indices = (0, len(loads) - 1)
    return [
        load for i, load in enumerate(loads) if i in edge_indices or not load.isEmpty()
    ]


def is_after_max(df: DataFrame, column: str) -> Column:
    """Return a predicate for ``column`` above its maximum in ``df``; true if ``df`` is empty."""
    _, max_value = _get_column_range(df, column)
    return (
        F.lit(True)
        if max_value is None
        else F.col(column) > _bound_literal(df, column, max_value)
    )


def is_before_max(df: DataFrame, column: str) -> Column:
    """Return a predicate for ``column`` below its maximum in ``df``; false if ``df`` is empty."""
    _, max_value = _get_column_range(df, column)
    return (
        F.lit(False)
        if max_value is None
        else F.col(column) < _bound_literal(df, column, max_value)
    )


def _get_column_range(df: DataFrame, column: str) -> tuple[int | None, int | None]:
    value = F.unix_micros(column) if _is_timestamp_column(df, column) else F.col(column)
    return tuple(df.agg(F.min(value), F.max(value)).first())


def _bound_literal(df: DataFrame, column: str, value: int) -> Column:
    """Return a literal of the column's type, so predicate pushdown can skip Parquet row groups."""
    return (
        F.timestamp_micros(F.lit(value))
        if _is_timestamp_column(df, column)
        else F.lit(value)
    )


def _is_timestamp_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, TimestampType)
