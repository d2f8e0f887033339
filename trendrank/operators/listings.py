"""Extract items from raw listing responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.functions.item_fields import ITEM_SCHEMA
from trendrank.functions.loose_json import is_success, read
from trendrank.operators.parsing import evaluate_once, with_json


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed ``envelope`` and its ``items`` array, which is null if there is no such array.

    Items are under ``data`` for rankings (mode ``hot``) and ``data.archives`` for latest uploads.
    """
    items = F.when(_is_ranking(), read("envelope", ".data", "array<variant>"))
    items = items.otherwise(read("envelope", ".data.archives", "array<variant>"))
    return with_json(responses, "body", "envelope").withColumn("items", items)


def extract_items(responses: DataFrame, categories: DataFrame, limit: int) -> DataFrame:
    """Explode the first ``limit`` items of each successful response into one row per item.

    The category comes from the request, not from the item. Each row has the item's ``pos`` in the
    listing, its variant ``element`` and, if it is a JSON object, the ``parsed`` struct.
    """
    return _explode_items(_filter_successful_responses(responses, categories), limit)


def extract_items_with_text(
    responses: DataFrame, categories: DataFrame, limit: int
) -> DataFrame:
    """Return the output of ``extract_items`` with each item's JSON text added as ``item``.

    A variant serializes ``90.0`` as ``90``, which the cleaning rules treat differently, so the text
    of objects, arrays and numbers is read directly from the response body.
    """
    ranking = F.from_json("body", "data array<string>")["data"]
    uploads = F.from_json("body", "data struct<archives: array<string>>")["data"][
        "archives"
    ]
    texts = F.when(_is_ranking(), ranking).otherwise(uploads)
    parsed_responses = evaluate_once(
        _filter_successful_responses(responses, categories), "texts", texts
    )
    variant_json = F.to_json("element")
    raw_json = F.when(~variant_json.startswith('"'), F.get("texts", "pos"))
    items = _explode_items(parsed_responses, limit, "texts")
    return items.withColumn("item", F.coalesce(raw_json, variant_json)).drop("texts")


def _filter_successful_responses(
    responses: DataFrame, categories: DataFrame
) -> DataFrame:
    categorized = responses.join(categories.select("rid", "category"), "rid")
    return parse_responses(categorized).filter(is_success("envelope"))


def _explode_items(
    parsed_responses: DataFrame, limit: int, *extra_cols: str
) -> DataFrame:
    item = F.posexplode(F.slice("items", 1, limit)).alias("pos", "element")
    items = parsed_responses.select(
        "response_id", "round_id", "fetched_at", "category", *extra_cols, item
    )
    return items.withColumn("parsed", F.col("element").try_cast(ITEM_SCHEMA))


def _is_ranking() -> Column:
    return F.lower("fetch_mode") == "hot"
