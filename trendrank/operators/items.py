"""Clean, repair and validate listing items.

An item's seven counters are stored in the ``counts`` array until it is converted to a snapshot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.functions.item_fields import (
    ITEM_SCHEMA,
    alias_counts,
    parse_duration_seconds,
    epoch_to_local_time,
    parse_stat_counts,
    sums_to_zero,
)
from trendrank.functions.loose_json import as_string, is_blank, is_object, read
from trendrank.functions.times import SECOND, period_start, to_local_time
from trendrank.operators.parsing import evaluate_once, with_json
from trendrank.schemas import COUNTERS
from trendrank.settings import Collecting

# Default for a missing title ("untitled").
UNTITLED = "无题"

# A negative value in these counters invalidates the item. Other counters may be negative.
NON_NEGATIVE_COUNTERS = ("view", "like", "coin", "favorite")


def parse_entries(entries: DataFrame) -> DataFrame:
    """Parse each entry's raw ``item`` into ``parsed``, which is null unless it is a JSON object."""
    documents = with_json(entries, "item", "parsed")
    return evaluate_once(documents, "parsed", read("parsed", kind=ITEM_SCHEMA))


def clean_items(items: DataFrame, settings: Collecting) -> DataFrame:
    """Extract the counters and other fields from ``parsed`` items."""
    return with_fields(with_counts(items, settings), settings)


def with_counts(items: DataFrame, settings: Collecting) -> DataFrame:
    """Add ``counts`` and, where they sum to zero, the fallback ``alias_counts``."""
    item = F.col("parsed")
    needs_aliases = F.lit(settings.aliases) & sums_to_zero("counts")
    aliases = F.when(needs_aliases, alias_counts(item, settings.number_suffixes))
    items_with_counts = evaluate_once(
        items, "counts", parse_stat_counts(item, settings.number_suffixes)
    )
    return items_with_counts.withColumn("alias_counts", aliases)


def with_fields(items: DataFrame, settings: Collecting) -> DataFrame:
    """Add ``bvid``, ``title``, ``duration`` and ``pubdate``, with null for invalid values.

    An item is ``readable`` if it is a JSON object. ``faults`` lists the validation errors that
    repairing its counters cannot fix. A missing publication time defaults to ``fetched_at``.
    """
    item = F.col("parsed")
    stat = item["stat"]
    title = item["title"]
    pubdate = item["pubdate"]
    published_at = epoch_to_local_time(pubdate, settings.time_zone)
    fetched_at = to_local_time(period_start("fetched_at", SECOND), settings.time_zone)
    fields = {
        "readable": item.isNotNull(),
        "bvid": as_string(item["bvid"]),
        "title": F.when(is_blank(title), UNTITLED).otherwise(as_string(title)),
        "duration": parse_duration_seconds(item["duration"]),
        "pubdate": F.when(pubdate.isNotNull(), published_at).when(
            item.isNotNull(), fetched_at
        ),
    }
    field_errors = _matching_condition_names(
        bad_stat=~(is_object(stat) | is_blank(stat)),
        bad_bvid=F.isnull("bvid"),
        bad_title=F.isnull("title"),
        bad_pubdate=F.isnull("pubdate"),
    )
    errors = F.when(F.col("readable"), field_errors).otherwise(F.lit(["not_object"]))
    return items.withColumns(fields).withColumn("faults", errors)


def extract_entry_bvids(entries: DataFrame) -> DataFrame:
    """Replace each entry's raw ``item`` with its ``bvid``, dropping entries without one."""
    parsed = with_json(entries, "item", "document")
    entries_with_bvid = evaluate_once(
        parsed, "bvid", as_string(read("document", ".bvid"))
    )
    return entries_with_bvid.filter(F.isnotnull("bvid")).drop("item", "document")


def apply_aliases(items: DataFrame) -> DataFrame:
    """Fall back to alias values for items whose counters still sum to zero.

    Positive counters are left unchanged. Adds ``used_alias`` and the final ``is_zero``.
    """

    def fill_from_alias(count: Column, alias: Column) -> Column:
        return F.when(count > 0, count).otherwise(F.coalesce(alias, count))

    can_fill = F.isnotnull("alias_counts") & sums_to_zero("counts")
    filled = F.when(
        can_fill, F.zip_with("counts", "alias_counts", fill_from_alias)
    ).otherwise(F.col("counts"))
    output_cols = {
        "used_alias": F.col("filled") != F.col("counts"),
        "is_zero": sums_to_zero("filled"),
        "counts": F.col("filled"),
    }
    repaired = evaluate_once(items, "filled", filled)
    return repaired.withColumns(output_cols).drop("filled", "alias_counts")


def validate(items: DataFrame) -> DataFrame:
    """Replace ``faults`` with ``reasons``, an array of all validation errors (empty if valid)."""
    counts = F.col("counts")
    negative_checks = {
        f"negative_{name}": counts[COUNTERS.index(name)] < 0
        for name in NON_NEGATIVE_COUNTERS
    }
    reasons = F.concat("faults", _matching_condition_names(**negative_checks))
    return evaluate_once(items, "reasons", reasons).drop("faults")


def is_valid() -> Column:
    """Return whether a row produced by ``validate`` has no validation errors."""
    return F.size("reasons") == 0


def _matching_condition_names(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
