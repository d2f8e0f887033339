"""Parsing of per-video detail responses, and their use to repair items with zero counts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.functions.item_fields import extract_counters, sums_to_zero
from trendrank.functions.loose_json import as_long, is_success, read
from trendrank.functions.times import duration_micros, micros_between
from trendrank.operators.joins import as_of_join
from trendrank.operators.ordered import with_running_aggregates
from trendrank.operators.parsing import evaluate_once, with_json
from trendrank.settings import Collecting
from trendrank.sources.scratch import materialize


def parse_details(responses: DataFrame) -> DataFrame:
    """Replace each response's ``body`` with ``succeeded``, ``has_counters`` and ``counts``.

    Counters are read from ``data`` for ``stat`` responses and from ``data.stat`` for ``view``
    responses. Counters that are not JSON numbers become null.
    """
    kind = F.col("kind")
    payload = F.when(kind == "stat", read("envelope", ".data"))
    payload = payload.when(kind == "view", read("envelope", ".data.stat"))
    key_count = F.size(F.col("holder").try_cast("map<string, variant>"))
    parsed_cols = {
        "succeeded": is_success("envelope"),
        "has_counters": F.coalesce(key_count > 0, F.lit(False)),
        "counts": F.transform(extract_counters(F.col("holder")), as_long),
    }
    decoded = evaluate_once(with_json(responses, "body", "envelope"), "holder", payload)
    return decoded.withColumns(parsed_cols).drop("body", "envelope", "holder")


def with_cached_response(
    items: DataFrame, details: DataFrame, id_cols: Sequence[str], ttl: timedelta
) -> DataFrame:
    """Add ``answer``: the video's latest response as of ``fetched_at``, if newer than ``ttl``.

    ``details`` holds successful rows from ``parse_details``. Cache hits do not refresh the TTL.
    """
    response = F.struct("requested_at", "request_id", "has_counters", "counts")
    joined = as_of_join(
        items,
        details.withColumn("answer", response),
        ["bvid"],
        row_time=F.col("fetched_at"),
        fact_time=F.col("requested_at"),
        row_id=id_cols,
        fact="answer",
    )
    is_fresh = micros_between("answer.requested_at", "fetched_at") < duration_micros(
        ttl
    )
    return joined.withColumn("answer", F.when(is_fresh, F.col("answer")))


def is_lookup_enabled(settings: Collecting) -> Column:
    """Check whether a detail response's lookup kind is enabled."""
    lookup_flags = {"stat": settings.stat_lookup, "view": settings.view_lookup}
    return F.col("kind").isin(
        [kind for kind, enabled in lookup_flags.items() if enabled]
    )


def parse_successful_responses(responses: DataFrame, settings: Collecting) -> DataFrame:
    """Return successful responses of the enabled kinds, materialized to avoid reparsing."""
    return materialize(
        parse_details(responses.filter(is_lookup_enabled(settings))).filter("succeeded")
    )


def repair_from_details(
    items: DataFrame,
    details: DataFrame,
    listing_col: str,
    order_cols: Sequence[str],
    settings: Collecting,
    stat_join_keys: Sequence[str] = ("round_id", "bvid"),
) -> DataFrame:
    """Overlay the ``counts`` of zero items with detail responses, within each listing's budget.

    An item uses its round's ``stat`` response and then, if still zero, the cached ``view`` one.
    Each response used costs 1, even if it repairs nothing. Adds ``used_stat``, ``used_view`` and
    ``budget_left``. ``items`` is scanned several times and should be materialized. ``stat``
    responses are joined to items on ``stat_join_keys``, which may include ``fetched_at``.

    Budget usage can be computed as a running sum rather than sequentially: each item incurs its
    full cost until the budget is exhausted, and no cost after that.
    """
    needs_repair = sums_to_zero("counts") & F.isnotnull("bvid")
    zero_items = items.filter(needs_repair)
    id_cols = [listing_col, *order_cols]
    candidates = _with_candidate_counts(
        zero_items, details, id_cols, stat_join_keys, settings.cache_lifetime
    )
    request_flags = {
        "wants_stat": F.isnotnull("stat_offer"),
        "wants_view": F.isnotnull("view_offer")
        & sums_to_zero(_overlay_counts("stat_offer")),
    }
    all_items = candidates.unionByName(
        items.filter(~needs_repair), allowMissingColumns=True
    )
    all_items = all_items.withColumns(request_flags)

    stat_cost = F.col("wants_stat").cast("int")
    view_cost = F.col("wants_view").cast("int")
    aggregates = {"spent": (F.sum, stat_cost + view_cost)}
    remaining = settings.lookup_budget - F.coalesce("spent", F.lit(0))
    usage_cols = {
        "used_stat": F.col("wants_stat") & (remaining > 0),
        "used_view": F.col("wants_view") & (remaining - stat_cost > 0),
        "budget_left": F.greatest(remaining - stat_cost - view_cost, F.lit(0)).cast(
            "int"
        ),
    }
    return (
        with_running_aggregates(
            all_items, [listing_col], order_cols, aggregates, census=items
        )
        .withColumns(usage_cols)
        .withColumn("counts", _overlay_counts("stat_offer", only_if="used_stat"))
        .withColumn("counts", _overlay_counts("view_offer", only_if="used_view"))
        .drop("stat_offer", "view_offer", "spent", *request_flags)
    )


def _with_candidate_counts(
    items: DataFrame,
    details: DataFrame,
    id_cols: Sequence[str],
    stat_join_keys: Sequence[str],
    ttl: timedelta,
) -> DataFrame:
    """Add each item's candidate ``stat`` and ``view`` counters, or null where none match."""
    # Materialize so that Spark can broadcast it if it is small, or else split skewed join keys.
    stat_counts = materialize(
        details.filter("kind = 'stat' AND has_counters")
        .withColumn("fetched_at", F.col("requested_at"))
        .groupBy(*stat_join_keys)
        .agg(F.max_by("counts", "request_id").alias("stat_offer"))
    )
    joined = with_cached_response(items, details.filter("kind = 'view'"), id_cols, ttl)
    view_counts = F.when(F.col("answer.has_counters"), F.col("answer.counts"))
    candidates = joined.withColumn("view_offer", view_counts).drop("answer")
    return candidates.join(stat_counts, list(stat_join_keys), "left")


def _overlay_counts(candidate_col: str, only_if: str | None = None) -> Column:
    should_apply = F.isnotnull(candidate_col) if only_if is None else F.col(only_if)
    merged = F.zip_with(
        candidate_col, "counts", lambda new, current: F.coalesce(new, current)
    )
    return F.when(should_apply, merged).otherwise(F.col("counts"))
