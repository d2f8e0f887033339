"""Serialize and deserialize snapshots as JSON messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.functions.loose_json import END_TOKEN, parse_document, read
from trendrank.functions.times import (
    SECOND,
    format_timestamp_micros,
    parse_iso_time,
    period_start,
    format_timestamp_seconds,
    to_local_time,
)
from trendrank.operators.parsing import evaluate_once
from trendrank.schemas import (
    COUNT_COLUMNS,
    MARKER_CATEGORY,
    MESSAGE_SCHEMA,
    ROUND_END,
    get_column_name,
)

# The parser ignores trailing content, so each payload is wrapped in an array before a sentinel
# message. The sentinel is the second element only if the payload is exactly one JSON value.
_FIELDS = ", ".join(f"`{name}`: {dtype}" for name, dtype in MESSAGE_SCHEMA.items())
_PAYLOAD_TYPE = f"struct<{END_TOKEN}: array<struct<{_FIELDS}>>, complaint: string>"
_OPENING = f'{{"{END_TOKEN}":['
_CLOSING = f',{{"marker":"{END_TOKEN}"}}]}}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse the 16 schema fields of each ``payload``, setting ``malformed`` if not a JSON object.

    Missing fields and type mismatches become null without affecting other fields. Invalid
    payloads never fail the job.
    """
    wrapped = F.concat(F.lit(_OPENING), "payload", F.lit(_CLOSING))
    parsed = evaluate_once(
        messages, "wire", F.from_json(wrapped, _PAYLOAD_TYPE, _STRICT_JSON_OPTIONS)
    )

    # The fast parser reports both type mismatches and invalid JSON as corrupt records, so
    # re-parse those few payloads to tell the two apart.
    records = F.col("wire")[END_TOKEN]
    is_single_value = F.get(records, 1)["marker"] == END_TOKEN
    is_valid_json = (
        F.isnull("wire.complaint") | read(parse_document("payload")).isNotNull()
    )
    message = F.when(is_single_value & is_valid_json, F.get(records, 0))
    fields = {get_column_name(name): F.col(f"wire.{name}") for name in MESSAGE_SCHEMA}
    decoded = evaluate_once(parsed, "wire", message)
    decoded = decoded.withColumns({"malformed": F.isnull("wire"), **fields}).drop(
        "wire"
    )
    return evaluate_once(decoded, "collect_time", parse_iso_time(F.col("collect_time")))


def encode_messages(snapshots: DataFrame) -> DataFrame:
    """Add each snapshot's ``message_key``, two formatted timestamps and JSON ``payload``.

    Messages are keyed by video ID, so a partitioned topic preserves per-video ordering.
    Marker timestamps have second precision and no UTC offset.
    """
    is_marker = F.col("category") == MARKER_CATEGORY
    timestamp_strings = {
        "pubdate_text": F.col("pubdate").cast("string"),
        "collect_time_text": to_local_time("collect_time").cast("string"),
    }
    pubdate, collect_time = map(F.col, timestamp_strings)
    message_cols = {
        "message_key": F.col("bvid"),
        "pubdate_text": F.when(is_marker, format_timestamp_seconds(pubdate)).otherwise(
            format_timestamp_micros(pubdate)
        ),
        "collect_time_text": F.when(
            is_marker, format_timestamp_seconds(collect_time)
        ).otherwise(F.concat(format_timestamp_micros(collect_time), F.lit("+00:00"))),
    }
    source_cols = {"pubdate": "pubdate_text", "collect_time": "collect_time_text"}
    fields = (
        F.col(source_cols.get(name, get_column_name(name))).alias(name)
        for name in MESSAGE_SCHEMA
    )
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    return (
        snapshots.withColumns(timestamp_strings)
        .withColumns(message_cols)
        .withColumn("payload", payload)
    )


def with_offsets(snapshots: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort snapshots for publishing and add a monotonically increasing ``seq``, which may have gaps.

    ``order_by`` must uniquely identify a row so that numbering is deterministic across task retries.
    """
    return snapshots.orderBy(*order_by).withColumn(
        "seq", F.monotonically_increasing_id()
    )


def build_round_markers(responses: DataFrame, *extra_keys: str) -> DataFrame:
    """Build an end-of-round marker snapshot for each round, even if all its requests failed.

    ``closed_at`` is the time of the round's last response. With ``extra_keys``, each round gets
    one marker per distinct combination of those columns.
    """
    round_id_str = F.col("round_id").cast("string")
    closed_at = period_start("closed_at", SECOND)
    zeros = dict.fromkeys(
        ["duration", *COUNT_COLUMNS, "engagement"], F.lit(0).cast("bigint")
    )
    fields = {
        "bvid": F.concat(F.lit(f"{MARKER_CATEGORY}-"), round_id_str),
        "title": F.concat(F.lit(f"{ROUND_END} "), round_id_str),
        "pubdate": to_local_time(closed_at),
        "category": F.lit(MARKER_CATEGORY),
        **zeros,
        "collect_time": closed_at,
        "marker": F.lit(ROUND_END),
    }
    rounds = responses.groupBy("round_id", *extra_keys).agg(
        F.max("fetched_at").alias("closed_at")
    )
    return rounds.withColumns(fields)
