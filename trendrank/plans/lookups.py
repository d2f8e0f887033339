"""Detail API lookups: response parsing, TTL caching and counter enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.functions.item_fields import count_columns
from trendrank.functions.loose_json import as_string
from trendrank.functions.times import duration_micros, micros_between
from trendrank.operators.cache_replay import find_cached_responses
from trendrank.operators.details import (
    parse_details,
    repair_from_details,
    parse_successful_responses,
    with_cached_response,
)
from trendrank.operators.items import extract_entry_bvids, with_counts
from trendrank.operators.ordered import with_running_aggregates
from trendrank.plans.common import read_parsed_entries
from trendrank.settings import WITH_LOOKUPS, Collecting
from trendrank.sources.inputs import read_table
from trendrank.sources.scratch import materialize

__all__ = [
    "detail_counters",
    "detail_ttl_lookup",
    "enrichment_budget",
    "detail_cache_savings",
]


def detail_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract per-video counters from the successful detail responses that contain them."""
    responses = parse_details(read_table(spark, data_dir, "detail_responses"))
    request_columns = ["request_id", "round_id", "requested_at", "kind", "bvid"]
    valid_responses = responses.filter("succeeded AND has_counters")
    return valid_responses.select(*request_columns, *count_columns("counts")).distinct()


def detail_ttl_lookup(
    spark: SparkSession, data_dir: str, *, collecting: Collecting = Collecting()
) -> DataFrame:
    """Match each listing entry to its unexpired cached detail response, if any."""
    entries = extract_entry_bvids(read_table(spark, data_dir, "listing_entries"))
    responses = read_table(spark, data_dir, "detail_responses").filter("kind = 'view'")
    joined = with_cached_response(
        materialize(entries.select("entry_id", "bvid", "fetched_at")),
        materialize(parse_details(responses).filter("succeeded")),
        ["entry_id"],
        collecting.cache_lifetime,
    )
    age = micros_between("answer.requested_at", "fetched_at").alias("age_micros")
    return joined.select(
        "entry_id", "bvid", "answer.request_id", age, "answer.has_counters"
    )


def enrichment_budget(
    spark: SparkSession, data_dir: str, *, collecting: Collecting = WITH_LOOKUPS
) -> DataFrame:
    """Enrich zero-count entries from detail responses and report lookup budget usage per listing."""
    bvid = as_string(F.col("parsed.bvid")).alias("bvid")
    entries = with_counts(read_parsed_entries(spark, data_dir), collecting).select(
        "entry_id", "listing_id", "pos", "round_id", "fetched_at", bvid, "counts"
    )
    responses = parse_successful_responses(
        read_table(spark, data_dir, "detail_responses"), collecting
    )
    enriched = repair_from_details(
        materialize(entries), responses, "listing_id", ["pos", "entry_id"], collecting
    )
    budget_columns = ["used_stat", "used_view", "budget_left"]
    return enriched.select(
        "entry_id", "listing_id", *budget_columns, *count_columns("counts")
    )


def detail_cache_savings(
    spark: SparkSession, data_dir: str, *, collecting: Collecting = Collecting()
) -> DataFrame:
    """Flag the ``view`` requests that would have hit a cache shared by all collectors.

    On a hit, ``served_by`` is the cached response's request ID and the TTL is not refreshed.
    Failed responses are not cached.
    """
    responses = read_table(spark, data_dir, "detail_responses")
    lookups = parse_details(responses.filter("kind = 'view' AND bvid IS NOT NULL"))
    requests = materialize(
        lookups.select("request_id", "bvid", "requested_at", "succeeded").distinct()
    )
    cache_writes = find_cached_responses(
        requests.filter("succeeded"), collecting.cache_lifetime
    )

    # Each cache write sorts just after the request that fetched it, so that request is a miss.
    events = requests.withColumn("stores", F.lit(False)).unionByName(
        cache_writes.withColumn("stores", F.lit(True)), allowMissingColumns=True
    )
    cache_entry = F.when(F.col("stores"), F.struct("requested_at", "request_id"))
    order_by = ["requested_at", "request_id", "stores"]
    replayed = with_running_aggregates(
        events, ["bvid"], order_by, {"cached": (F.max, cache_entry)}, census=requests
    )

    age = micros_between("cached.requested_at", "requested_at")
    served_by = F.when(
        age < duration_micros(collecting.cache_lifetime), F.col("cached.request_id")
    )
    return replayed.filter("NOT stores").select(
        "request_id",
        "bvid",
        served_by.isNotNull().alias("cache_hit"),
        served_by.alias("served_by"),
    )
