"""Normalise and validate raw listing entries, with one job per cleaning rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.item_fields import count_columns, sums_to_zero
from trendrank.operators.items import (
    apply_aliases,
    clean_items,
    is_valid,
    validate,
    with_counts,
    with_fields,
)
from trendrank.plans.common import read_parsed_entries
from trendrank.settings import Collecting
from trendrank.sources.scratch import materialize, create_scratch_folder
from trendrank.sources.tables import save

__all__ = [
    "normalize_counters",
    "alias_fallback",
    "normalize_durations",
    "normalize_pubdates",
    "rejected_entries",
]


def normalize_counters(
    spark: SparkSession, data_dir: str, *, collecting: Collecting = Collecting()
) -> DataFrame:
    """Parse each entry's loosely typed counters as integers and flag entries that sum to zero."""
    entries = with_counts(read_parsed_entries(spark, data_dir), collecting)
    is_zero = sums_to_zero("counts").alias("is_zero")
    return entries.select("entry_id", *count_columns("counts"), is_zero)


def alias_fallback(
    spark: SparkSession, data_dir: str, *, collecting: Collecting = Collecting()
) -> DataFrame:
    """Fall back to alias fields when counters sum to zero, and flag entries that remain zero."""
    entries = apply_aliases(
        with_counts(read_parsed_entries(spark, data_dir), collecting)
    )
    repaired = F.col("used_alias").alias("repaired")
    return entries.select("entry_id", *count_columns("counts"), repaired, "is_zero")


def normalize_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entry's duration (an integer or ``[HH:]MM:SS``) as seconds, defaulting to 0."""
    return with_fields(read_parsed_entries(spark, data_dir), Collecting()).select(
        "entry_id", "duration"
    )


def normalize_pubdates(
    spark: SparkSession, data_dir: str, *, collecting: Collecting = Collecting()
) -> DataFrame:
    """Convert each entry's epoch publication time to a local timestamp.

    The ``outcome`` is ``given``, ``defaulted`` (the key is missing, so the collection time is used)
    or ``unusable``.
    """
    outcome = (
        F.when(F.isnull("pubdate"), "unusable")
        .when(F.isnull("parsed.pubdate"), "defaulted")
        .otherwise("given")
    )
    entries = with_fields(read_parsed_entries(spark, data_dir), collecting)
    return entries.select("entry_id", "pubdate", outcome.alias("outcome"))


def rejected_entries(
    spark: SparkSession,
    data_dir: str,
    *,
    collecting: Collecting = Collecting(),
    output: str | None = None,
) -> DataFrame:
    """Write ``valid_entries`` and ``rejected_entries``; return one row per validation failure."""
    output = output or create_scratch_folder(spark)
    entries = validate(
        apply_aliases(clean_items(read_parsed_entries(spark, data_dir), collecting))
    )
    lineage_columns = ["entry_id", "listing_id", "pos", "round_id", "rid", "fetched_at"]
    raw_item = F.when(~is_valid(), F.col("item")).alias("item")
    cleaned_columns = ["bvid", "title", "pubdate", "duration", *count_columns("counts")]
    validated = materialize(
        entries.select(*lineage_columns, *cleaned_columns, raw_item, "reasons")
    )

    save(
        validated.filter(is_valid()).drop("item", "reasons"), f"{output}/valid_entries"
    )
    invalid = validated.filter(~is_valid()).select(*lineage_columns, "item", "reasons")
    rejected = save(invalid, f"{output}/rejected_entries")
    return rejected.select(
        "entry_id", F.explode("reasons").alias("reason"), "round_id", "rid"
    )
