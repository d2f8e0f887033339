"""Data quality metrics for listing API responses and the ingestion pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendrank.functions.loose_json import is_success, json_type, read
from trendrank.operators.items import (
    apply_aliases,
    clean_items,
    is_valid,
    validate,
    with_counts,
)
from trendrank.operators.listings import parse_responses
from trendrank.operators.ordered import with_row_number
from trendrank.operators.parsing import with_json
from trendrank.plans.common import read_parsed_entries
from trendrank.settings import NON_ZERO_ONLY, Collecting
from trendrank.sources.inputs import read_table
from trendrank.sources.scratch import materialize

__all__ = ["zero_tally", "response_health", "ingest_funnel", "entry_field_census"]


def zero_tally(
    spark: SparkSession, data_dir: str, *, collecting: Collecting = Collecting()
) -> DataFrame:
    """Count videos with zero and non-zero counters per round and category, with running totals.

    Once a category has been counted, it has a row in every later round, even with no items.
    """
    items = apply_aliases(with_counts(read_parsed_entries(spark, data_dir), collecting))
    is_counted = (F.col("pos") < collecting.item_limit) & F.isnotnull("parsed")
    round_counts = materialize(
        items.groupBy("round_id", "rid").agg(
            F.count_if(is_counted & ~F.col("is_zero")).alias("nonzero"),
            F.count_if(is_counted & F.col("is_zero")).alias("zero"),
        )
    )
    rounds = round_counts.select("round_id").distinct()
    round_index = with_row_number(rounds, [], ["round_id"], "nth", census=round_counts)

    # Forward-fill the running totals across empty rounds until the category's next active round.
    category_window = Window.partitionBy("rid").orderBy("nth")
    fill_end = F.lead("nth", default=rounds.count() + 1).over(category_window) - 1
    window_columns = {
        "nonzero_total": F.sum("nonzero").over(category_window),
        "zero_total": F.sum("zero").over(category_window),
        "covered": F.sequence("nth", fill_end),
    }
    active = (
        round_counts.filter("nonzero + zero > 0")
        .join(round_index, "round_id")
        .withColumns(window_columns)
    )
    exploded_rounds = F.posexplode("covered").alias("idle", "nth")
    filled = active.drop("round_id", "nth").select("*", exploded_rounds)
    return (
        filled.join(round_index, "nth")
        .join(read_table(spark, data_dir, "categories"), "rid")
        .selectExpr(
            "round_id",
            "category",
            "ord",
            "if(idle = 0, nonzero, 0) AS nonzero_items",
            "if(idle = 0, zero, 0) AS zero_items",
            "nonzero_total",
            "zero_total",
        )
    )


def response_health(
    spark: SparkSession, data_dir: str, *, collecting: Collecting = Collecting()
) -> DataFrame:
    """Count listing response outcomes and items within and over the limit, by round and category."""
    item_count = F.array_size("items")
    outcomes = {
        "no_body": F.isnull("body"),
        "unparsable": read("envelope", kind="struct<>").isNull(),
        "bad_code": ~is_success("envelope"),
        "no_items": item_count.isNull() | (item_count == 0),
        "with_items": F.lit(True),
    }
    listed_count = F.when(F.col("outcome") == "with_items", item_count).otherwise(0)
    capped_count = F.least(listed_count, F.lit(collecting.item_limit))
    return _count_outcomes(
        parse_responses(read_table(spark, data_dir, "listing_responses")),
        read_table(spark, data_dir, "categories"),
        "responses",
        outcomes,
        F.sum(capped_count).alias("items_taken"),
        F.sum(listed_count - capped_count).alias("items_cut"),
    )


def ingest_funnel(
    spark: SparkSession, data_dir: str, *, collecting: Collecting = NON_ZERO_ONLY
) -> DataFrame:
    """Count all ingested items by outcome: published, or the first check that excluded them."""
    outcomes = {
        "unknown_category": F.isnull("category"),
        "over_limit": F.col("pos") >= collecting.item_limit,
        "unreadable": ~F.col("readable"),
        "dropped_zero": F.col("is_zero") & F.lit(collecting.drop_zero),
        "rejected": ~is_valid(),
        "published": F.lit(True),
    }
    items = validate(
        apply_aliases(clean_items(read_parsed_entries(spark, data_dir), collecting))
    )
    return _count_outcomes(
        items, read_table(spark, data_dir, "categories"), "entries", outcomes
    )


def entry_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile listing entry fields and JSON types to detect schema drift and missing aliases."""
    item, stat = (
        read("document", path, "map<string, variant>") for path in ("", ".stat")
    )
    parents = F.create_map(F.lit("item"), item, F.lit("stat"), stat)
    fields = F.explode("object").alias("field_name", "value")
    return (
        with_json(read_table(spark, data_dir, "listing_entries"), "item", "document")
        .select("fetched_at", F.explode(parents).alias("parent", "object"))
        .select("fetched_at", "parent", fields)
        .groupBy("parent", "field_name", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("entries"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _count_outcomes(
    rows: DataFrame,
    categories: DataFrame,
    total_column: str,
    outcomes: dict[str, Column],
    *extra: Column
) -> DataFrame:
    """Count rows per round and requested category, assigning each to its first matching outcome."""
    outcome = F.coalesce(
        *(F.when(condition, name) for name, condition in outcomes.items())
    )
    counts = (F.count_if(F.col("outcome") == name).alias(name) for name in outcomes)
    return (
        rows.join(categories, "rid", "left")
        .withColumn("outcome", outcome)
        .groupBy("round_id", "rid", "category")
        .agg(F.count("*").alias(total_column), *counts, *extra)
    )
