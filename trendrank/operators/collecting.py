"""Collector pipeline that transforms raw responses into publishable snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.functions.item_fields import count_columns, sums_to_zero
from trendrank.operators.details import repair_from_details, parse_successful_responses
from trendrank.operators.items import apply_aliases, clean_items, is_valid, validate
from trendrank.operators.listings import extract_items
from trendrank.operators.messages import (
    encode_messages,
    build_round_markers,
    with_offsets,
)
from trendrank.operators.ordered import first_per_key
from trendrank.settings import Collecting
from trendrank.sources.scratch import materialize


@dataclass(frozen=True)
class CollectorResult:
    """Outputs of a single collector run.

    Attributes:
        snapshots: the items to publish, with the repair method that made each non-zero.
        markers: one control snapshot per round.
        rejected: invalid items, with their JSON text and ``reasons``.
        tallies: counts of zero, non-zero, valid (``total_raw``) and published (``sent``) items
            per round and category. Rows with a null category hold the round totals.
    """

    snapshots: DataFrame
    markers: DataFrame
    rejected: DataFrame
    tallies: DataFrame


def collect(
    responses: DataFrame,
    categories: DataFrame,
    settings: Collecting,
    details: DataFrame | None = None,
) -> CollectorResult:
    """Run the collector over stored responses. Each body is parsed once for all four outputs."""
    items = extract_clean_items(responses, categories, settings)
    if details is None:
        validated = materialize(apply_aliases_and_validate(items))
    else:
        validated = _repair_and_validate_items(
            items, parse_successful_responses(details, settings), settings
        )
    snapshots = to_snapshots(validated.filter(is_publishable(settings)), "repaired_by")
    if settings.dedup:
        snapshots = materialize(
            first_per_key(snapshots, ["bvid"], ["response_id", "pos"])
        )
    item_counts = _compute_item_counts(validated, snapshots, settings)
    return CollectorResult(
        snapshots,
        build_round_markers(responses),
        rejected_items(validated),
        item_counts,
    )


def extract_clean_items(
    responses: DataFrame, categories: DataFrame, settings: Collecting
) -> DataFrame:
    """Flatten and clean batch or streaming listing responses."""
    items = clean_items(
        extract_items(responses, categories, settings.item_limit), settings
    )
    items = items.withColumns({"item": F.col("element"), "repaired_by": F.lit("none")})
    return items.drop("element", "parsed")


def repair_zero_items(
    items: DataFrame,
    details: DataFrame,
    settings: Collecting,
    stat_join_keys: Sequence[str] = ("round_id", "bvid"),
) -> DataFrame:
    """Repair cleaned items whose counters sum to zero, with a lookup budget per response."""
    repaired = repair_from_details(
        items, details, "response_id", ["pos"], settings, stat_join_keys
    )
    source = F.when(sums_to_zero("counts"), "none").when(F.col("used_view"), "view")
    return repaired.withColumn("repaired_by", source.otherwise("stat")).select(
        *items.columns
    )


def apply_aliases_and_validate(items: DataFrame) -> DataFrame:
    """Apply aliases to cleaned items and validate them. Invalid items keep their JSON ``item``."""
    audit_cols = {
        "item": F.when(~is_valid(), F.to_json("item")),
        "repaired_by": F.when(F.col("used_alias"), "alias").otherwise(
            F.col("repaired_by")
        ),
    }
    return validate(apply_aliases(items)).withColumns(audit_cols)


def rejected_items(validated: DataFrame) -> DataFrame:
    """Return the items that failed validation, with their source listing and position."""
    source_cols = ["round_id", "response_id", "pos", "category"]
    return validated.filter(~is_valid()).select(*source_cols, "item", "reasons")


def is_publishable(settings: Collecting) -> Column:
    """Check whether a validated item should be published as a snapshot."""
    return is_valid() & ~(F.lit(settings.drop_zero) & F.col("is_zero"))


def to_snapshots(items: DataFrame, *extra_cols: str) -> DataFrame:
    """Project validated response items to the snapshot schema."""
    return items.select(
        "round_id",
        "response_id",
        "pos",
        "bvid",
        "title",
        "pubdate",
        "category",
        "duration",
        *count_columns("counts"),
        F.lit(0).cast("bigint").alias("engagement"),
        F.col("fetched_at").alias("collect_time"),
        F.lit(None).cast("string").alias("marker"),
        *extra_cols,
    )


def build_outgoing_messages(snapshots: DataFrame, markers: DataFrame) -> DataFrame:
    """Encode snapshots and markers with offsets in collection order, markers after their round."""
    data = snapshots.withColumns(
        {"arrived_at": F.col("collect_time"), "closes": F.lit(False)}
    )
    control = markers.withColumns(
        {"arrived_at": F.col("closed_at"), "closes": F.lit(True)}
    )
    combined = data.unionByName(control, allowMissingColumns=True)
    order_cols = ["arrived_at", "closes", "response_id", "pos", "round_id"]
    return encode_messages(with_offsets(combined, order_cols))


def _repair_and_validate_items(
    items: DataFrame, details: DataFrame, settings: Collecting
) -> DataFrame:
    """Validate and materialize all items once; shuffle, repair and revalidate only zero items."""
    modified_cols = ("counts", "alias_counts", "faults", "item", "repaired_by")
    original_values = F.when(sums_to_zero("counts"), F.struct(*modified_cols))
    validated = materialize(
        apply_aliases_and_validate(items.withColumn("cleaned", original_values))
    )
    restored_cols = {name: F.col("cleaned")[name] for name in modified_cols}
    zero_items = (
        validated.filter("cleaned IS NOT NULL")
        .withColumns(restored_cols)
        .select(*items.columns)
    )
    repaired = materialize(
        apply_aliases_and_validate(repair_zero_items(zero_items, details, settings))
    )
    return repaired.unionByName(validated.filter("cleaned IS NULL").drop("cleaned"))


def _compute_item_counts(
    validated: DataFrame, snapshots: DataFrame, settings: Collecting
) -> DataFrame:
    item_flags = validated.filter("readable").select(
        "round_id",
        "category",
        (~F.col("is_zero")).alias("nonzero_items"),
        F.col("is_zero").alias("zero_items"),
        is_publishable(settings).alias("total_raw"),
    )
    sent_flags = snapshots.select("round_id", "category", F.lit(True).alias("sent"))
    counts = (
        F.count_if(n).alias(n)
        for n in ("nonzero_items", "zero_items", "total_raw", "sent")
    )
    return (
        item_flags.unionByName(sent_flags, allowMissingColumns=True)
        .groupingSets([["round_id", "category"], ["round_id"]], "round_id", "category")
        .agg(*counts)
    )
