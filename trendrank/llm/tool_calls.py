"""Convert chat logs with tool use into ordered, validated, canonically serialised training records.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may also have ``tool_calls``, each
with an ``id``, a tool ``name``, JSON ``arguments`` and the ids that it ``depends_on``. A message
with the role ``tool`` is the result of the call referenced by its ``tool_call_id``. Logs store
results in arrival order. In the output, each result directly follows its call, and each call
follows its dependencies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.functions.loose_json import parse_document, read
from trendrank.llm.expressions import let
from trendrank.llm.json_schema import schema_violations
from trendrank.operators.ordered import with_row_number
from trendrank.sources.scratch import materialize

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
TOOL_SCHEMA = "name string, parameters string"

MAX_RECORD_ITEMS = 512

_SORT_COLUMNS = ("turn", "message", "rank", "is_result", "content_hash")


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one item per message, call and result, with its ``position`` in the conversation.

    ``json`` is the item as compact JSON with sorted keys, including in the arguments. ``problems``
    lists ``unknown_tool``, ``bad_json``, violations of the tool's ``parameters`` schema,
    ``cyclic_dependency``, ``repeated_id``, ``unanswered``, ``repeated_result``, ``orphan_result``.

    No items are dropped. Calls that are part of a cycle or depend on one follow the message's
    other calls. Dependencies across messages cause no reordering, and an orphan result stays at
    its own turn. If calls share an id, results are matched to the first. Null ids never match,
    null turns sort first, rows with a null ``conv_id`` form one conversation, and other nulls are
    written as JSON null. Ties on ``turn`` are broken by content hash, and duplicate rows are kept.
    Texts are not truncated, other columns are ignored, and empty input returns no rows. If a tool
    is listed more than once, the schema that sorts first is used.

    Only calls and results are materialised. Other texts are read from ``messages`` again, so it
    should be a table or another deterministic source.
    """
    normalized = _normalize_messages(messages)
    validated = _validate_tool_calls(
        _match_results_to_calls(_extract_calls_and_results(normalized)), tools
    )
    tool_items = validated.select(
        "conv_id", *_SORT_COLUMNS, "type", "call_id", "problems", _build_tool_json()
    )
    message_items = (
        normalized.filter(~F.col("role").eqNullSafe("tool"))
        .withColumns(
            {"rank": F.lit(0), "type": F.lit("message"), "content": F.col("text")}
        )
        .select(
            "conv_id",
            "turn",
            "message",
            "rank",
            "type",
            _build_json_object("content", "role"),
        )
    )
    items = materialize(tool_items).unionByName(message_items, allowMissingColumns=True)
    return with_row_number(items, ["conv_id"], _SORT_COLUMNS, "position").select(
        "conv_id",
        (F.col("position") - 1).alias("position"),
        "type",
        "call_id",
        F.coalesce("problems", F.array()).alias("problems"),
        "json",
    )


def build_chat_records(
    items: DataFrame, max_items: int = MAX_RECORD_ITEMS
) -> DataFrame:
    """Aggregate the items from ``link_tool_calls`` into one canonical JSON record per conversation.

    A conversation longer than ``max_items`` is split into multiple records, numbered by ``part``.
    """
    part = F.floor(F.col("position") / max_items).alias("part")
    grouped = items.groupBy("conv_id", part).agg(
        F.count("*").alias("n_items"),
        F.count_if(F.col("type") == "tool_call").alias("n_calls"),
        F.sort_array(F.collect_list(F.struct("position", "problems", "json"))).alias(
            "items"
        ),
    )
    template = '{"conv_id":%s,"items":[%s],"part":%s}'
    conv_id = F.regexp_replace(F.to_json(F.array("conv_id")), r"\A\[|\]\z", "")
    return grouped.select(
        "conv_id",
        "part",
        "n_items",
        "n_calls",
        F.array_join(F.array_distinct(F.flatten("items.problems")), ",").alias(
            "problems"
        ),
        F.format_string(
            template, conv_id, F.array_join("items.json", ","), "part"
        ).alias("json"),
    )


def _topological_sort(calls: Column) -> Column:
    """Sort each row's calls by dependency using Kahn's algorithm.

    Returns a struct of the sorted calls (``ordered``) and those blocked by cycles (``waiting``).
    Calls that become ready in the same step keep their input order.
    """

    def make_state(ordered: Column, waiting: Column) -> Column:
        return F.struct(ordered.alias("ordered"), waiting.alias("waiting"))

    def advance(acc: Column, _step: Column) -> Column:
        def append_ready_calls(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return F.arrays_overlap(call.depends_on, pending_ids).eqNullSafe(True)

            ready = F.filter(acc.waiting, lambda call: ~is_blocked(call))
            return make_state(
                F.concat(acc.ordered, ready), F.filter(acc.waiting, is_blocked)
            )

        is_done = F.size(acc.waiting) == 0
        return F.when(is_done, acc).otherwise(let(acc.waiting.id, append_ready_calls))

    return F.aggregate(calls, make_state(F.slice(calls, 1, 0), calls), advance)


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Select the message columns, fill missing optional ones with null and add a content hash."""
    optional_cols = {"tool_calls": TOOL_CALLS_TYPE, "tool_call_id": "string"}
    defaults = {
        name: F.lit(None).cast(data_type) for name, data_type in optional_cols.items()
    }
    df = messages.withColumns(
        {name: defaults[name] for name in defaults.keys() - messages.columns}
    )
    content_cols = ("role", "text", *optional_cols)
    return df.select(
        "conv_id", "turn", *content_cols, F.xxhash64(*content_cols).alias("message")
    )


def _extract_calls_and_results(messages: DataFrame) -> DataFrame:
    """Return one row per result (``rank`` 0) and per call (one-based ``rank`` in its message)."""
    is_tool_message = F.col("role").eqNullSafe("tool")
    df = messages.filter(is_tool_message | F.isnotnull("tool_calls"))
    df = df.withColumn("calls", _topological_sort(F.coalesce("tool_calls", F.array())))
    calls_by_rank = F.concat(F.array(F.lit(None)), "calls.ordered", "calls.waiting")
    df = df.select("*", F.size("calls.ordered").alias("n_ordered"))
    df = df.select("*", F.posexplode(calls_by_rank).alias("rank", "call"))

    is_call = F.col("rank") > 0
    return df.filter(is_call | is_tool_message).select(
        "conv_id",
        "turn",
        "message",
        "rank",
        (~is_call).alias("is_result"),
        F.when(~is_call, F.col("message")).alias("content_hash"),
        F.when(is_call, "tool_call").otherwise("tool_result").alias("type"),
        F.when(~is_call, F.col("text")).alias("content"),
        F.when(is_call, F.col("call.id"))
        .otherwise(F.col("tool_call_id"))
        .alias("call_id"),
        "call.name",
        "call.arguments",
        (F.col("rank") > F.col("n_ordered")).alias("is_cyclic"),
    )


def _match_results_to_calls(items: DataFrame) -> DataFrame:
    """Copy each call's sort keys and name to its results, and count calls and results per id.

    The hash join's build side has one small row per id, so even an id reused throughout a
    conversation causes no fan-out. It is materialised so that Spark can split skewed keys.
    """
    call_cols = ("turn", "message", "rank", "name")
    keyed = items.withColumn("key", F.struct("conv_id", "call_id"))
    is_result = F.col("is_result")
    call_stats = materialize(
        keyed.filter(F.isnotnull("call_id"))
        .groupBy("key")
        .agg(
            F.min(F.when(~is_result, F.struct(*call_cols))).alias("call"),
            F.count_if(~is_result).alias("n_calls"),
            F.count_if(is_result).alias("n_results"),
        )
    )
    is_matched = is_result & F.isnotnull("call")
    updates = {
        name: F.when(is_matched, F.col("call")[name]).otherwise(F.col(name))
        for name in call_cols
    }
    joined = keyed.join(call_stats.hint("shuffle_hash"), "key", "left")
    return joined.withColumns(updates).fillna(0, ["n_calls", "n_results"])


def _validate_tool_calls(items: DataFrame, tools: DataFrame) -> DataFrame:
    """Add ``problems``. Tool schemas are materialised so Spark broadcasts them only if small."""
    schemas = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))
    schemas = materialize(schemas.withColumn("is_known", F.lit(True)))
    arguments = read(parse_document("arguments"))

    def list_problems(**checks: Column) -> Column:
        return F.array_compact(
            F.array(*(F.when(condition, name) for name, condition in checks.items()))
        )

    result_problems = list_problems(
        orphan_result=F.col("n_calls") == 0, repeated_result=F.col("n_results") > 1
    )
    call_problems = list_problems(
        unknown_tool=F.isnull("is_known"),
        bad_json=arguments.isNull(),
        cyclic_dependency=F.col("is_cyclic"),
        repeated_id=F.col("n_calls") > 1,
        unanswered=F.col("n_results") == 0,
    )
    violations = schema_violations(arguments, F.try_parse_json("parameters"))
    problems = F.when(F.col("is_result"), result_problems).otherwise(
        F.concat(call_problems, violations)
    )
    return items.join(schemas, "name", "left").withColumn("problems", problems)


def _build_json_object(*fields: Column | str) -> Column:
    """Serialise ``fields`` and ``type`` as a JSON object. Pass the fields sorted by name."""
    return F.to_json(F.struct(*fields, "type"), {"ignoreNullFields": "false"}).alias(
        "json"
    )


def _build_tool_json() -> Column:
    """Serialise a tool call or result as canonical JSON.

    Arguments are parsed to a variant, which sorts their keys. Invalid JSON is written as a string.
    """
    arguments = read(parse_document("arguments"))
    return (
        F.when(F.col("is_result"), _build_json_object("call_id", "content", "name"))
        .when(arguments.isNull(), _build_json_object("arguments", "call_id", "name"))
        .otherwise(_build_json_object(arguments.alias("arguments"), "call_id", "name"))
        .alias("json")
    )
