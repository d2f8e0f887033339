"""Building blocks for column expressions that work on arrays within a row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimiser inlines a plain expression into every lambda that references it, where it would
    be re-evaluated for each element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of ``values`` using ``combine``.

    Doubling the stride on each pass takes O(n log n). Appending to an array would take O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, idx: F.when(idx < stride, x).otherwise(
                combine(acc[idx - stride], x)
            ),
        )

    def scan(array: Column) -> Column:
        bits = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(
            F.transform(bits, lambda bit: F.pow(2, bit).cast("int")), array, scan_step
        )

    return let(values, scan)


def count_characters(text: Column, char_class: str) -> Column:
    """Count the code points in ``text`` that match the regex character class ``[char_class]``."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]++", ""))
