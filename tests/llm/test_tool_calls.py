"""Tests for tool call linking and validation. All chat turns, tools and results are synthetic."""

import json
import random
from graphlib import TopologicalSorter

from pyspark.sql import functions as F

from tests.llm.building import create_df, make_text, with_conflicting_columns
from trendrank.llm.json_schema import schema_violations
from trendrank.llm.tool_calls import (
    TOOL_CALLS_TYPE,
    TOOL_SCHEMA,
    build_chat_records,
    link_tool_calls,
)

BASE_MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGE_SCHEMA = (
    f"{BASE_MESSAGE_SCHEMA}, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
)
STOP_SCHEMA = {
    "type": "object",
    "properties": {"hours": {"type": "number"}},
    "required": ["hours"],
}
TRIP_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string"},
        "days": {"type": "integer", "minimum": 1, "maximum": 9},
        "unit": {"enum": ["C", 1, None]},
        "note": {"type": ["string", "null"]},
        "stops": {"type": "array", "items": STOP_SCHEMA},
    },
    "required": ["city"],
    "additionalProperties": False,
}


def call(call_id, depends_on=(), name="trip", arguments='{"city":"X"}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": depends_on,
    }


def link(spark, messages, schema=MESSAGE_SCHEMA):
    tools_df = create_df(
        spark, [("trip", json.dumps(TRIP_SCHEMA))] * 2 + [("free", None)], TOOL_SCHEMA
    )
    return link_tool_calls(
        with_conflicting_columns(create_df(spark, messages, schema)), tools_df
    )


def test_reports_top_level_and_nested_schema_violations(spark):
    cases = {
        '{"city":"X","days":2.0,"unit":null,"note":null,"stops":[{"hours":1.5,"more":1}]}': [],
        "{}": ["missing:$.city"],
        '["X"]': ["wrong_type:$"],
        '{"city":5,"days":"2"}': ["wrong_type:$.city", "wrong_type:$.days"],
        '{"city":null,"note":true}': ["wrong_type:$.city", "wrong_type:$.note"],
        '{"city":"X","days":0.5}': ["wrong_type:$.days", "below_minimum:$.days"],
        '{"city":"X","days":10,"unit":"1"}': [
            "above_maximum:$.days",
            "not_in_enum:$.unit",
        ],
        '{"city":"X","pets":1}': ["unexpected:$.pets"],
        '{"city":"X","stops":[{},{"hours":"1"}]}': [
            "missing:$.stops[0].hours",
            "wrong_type:$.stops[1].hours",
        ],
    }
    violations = schema_violations(
        F.parse_json("text"), F.parse_json(F.lit(json.dumps(TRIP_SCHEMA)))
    )
    assert (
        dict(create_df(spark, enumerate(cases)).select("text", violations).collect())
        == cases
    )


def test_record_is_ordered_linked_and_canonical(spark):
    noncanonical_json = '{ "stops": [{"hours": 1.50}], "city": "Z\\u00fcrich" }'
    messages = [
        (1, 4, "assistant", "Done."),
        (1, 2, "tool", "second", None, "b"),
        (1, 3, "tool", 'first "one"\n', None, "a"),
        (
            1,
            1,
            "assistant",
            None,
            [call("b", ["a"]), call("a", None, arguments=noncanonical_json)],
        ),
        (1, 0, "user", "Plan 😀"),
    ]
    expected_arguments = {"city": "Zürich", "stops": [{"hours": 1.5}]}
    items = [
        {"type": "message", "role": "user", "content": "Plan 😀"},
        {"type": "message", "role": "assistant", "content": None},
        {
            "type": "tool_call",
            "call_id": "a",
            "name": "trip",
            "arguments": expected_arguments,
        },
        {
            "type": "tool_result",
            "call_id": "a",
            "name": "trip",
            "content": 'first "one"\n',
        },
        {
            "type": "tool_call",
            "call_id": "b",
            "name": "trip",
            "arguments": {"city": "X"},
        },
        {"type": "tool_result", "call_id": "b", "name": "trip", "content": "second"},
        {"type": "message", "role": "assistant", "content": "Done."},
    ]
    record = {"conv_id": 1, "part": 0, "items": items}
    canonical_json = json.dumps(
        record, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert build_chat_records(link(spark, messages)).collect() == [
        (1, 0, 7, 2, "", canonical_json)
    ]


def test_call_order_matches_topological_sort(spark):
    rng = random.Random(0)
    messages, expected = [], []
    for conv_id in range(25):
        call_ids = [f"c{i}" for i in range(rng.randint(1, 12))]
        dependencies = [
            rng.sample(call_ids[:i], min(i, rng.randint(0, 2)))
            for i in range(len(call_ids))
        ]
        graph = list(zip(call_ids, dependencies))
        rng.shuffle(graph)
        messages.append((conv_id, 0, "assistant", "", [call(*node) for node in graph]))
        messages += [
            (conv_id, rng.randint(1, 5), "tool", "", None, call_id)
            for call_id in call_ids
        ]
        sorter = TopologicalSorter(dict(graph))
        sorter.prepare()
        expected.append(None)
        while ready := sorter.get_ready():
            expected += [
                call_id
                for call_id, _ in graph
                if call_id in ready
                for _ in ("call", "result")
            ]
            sorter.done(*ready)
    items = link(spark, messages).orderBy("conv_id", "position").collect()
    assert [item.call_id for item in items] == expected
    assert not any(item.problems for item in items)


def test_invalid_calls_and_results_are_flagged_and_retained(spark):
    calls = [
        call("x", ["y"]),
        call("y", ["x"], name="free"),
        call("u", ["earlier"], name="nope"),
        call("j", arguments='{"city":"X"} junk'),
        call(None, name=None, arguments=None),
    ]
    messages = [(1, 0, "assistant", "", calls), (1, 8, "assistant", "", [call("u")])]
    messages += [
        (1, 1 + i, "tool", "", None, call_id)
        for i, call_id in enumerate([*"ujjxz", None])
    ]
    messages.append((2, 0, "tool", "", None, "y"))
    items_df = (
        link(spark, messages).filter("type != 'message'").orderBy("conv_id", "position")
    )
    assert [(item.call_id, item.problems) for item in items_df.collect()] == [
        ("u", ["unknown_tool", "repeated_id"]),
        ("u", []),
        ("j", ["bad_json"]),
        ("j", ["repeated_result"]),
        ("j", ["repeated_result"]),
        (None, ["unknown_tool", "bad_json", "unanswered"]),
        ("x", ["cyclic_dependency"]),
        ("x", []),
        ("y", ["cyclic_dependency", "unanswered"]),
        ("z", ["orphan_result"]),
        (None, ["orphan_result"]),
        ("u", ["repeated_id"]),
        ("y", ["orphan_result"]),
    ]


def test_preserves_long_and_edge_case_conversations_without_tool_columns(
    spark, split_hot_keys
):
    long_conversation = [(1, turn, "user", f"turn {turn}") for turn in range(95)]
    edge_cases = [(None, None, None, None), (None, 0, "user", make_text(30_000, 1))]
    edge_cases += [(None, 1, "user", "")] * 2
    records_df = build_chat_records(
        link(spark, (long_conversation + edge_cases)[::-1], BASE_MESSAGE_SCHEMA),
        max_items=10,
    )
    records = [
        json.loads(row.json) for row in records_df.orderBy("conv_id", "part").collect()
    ]
    parts = [(record["conv_id"], record["part"]) for record in records]
    assert parts == [(None, 0), *((1, part) for part in range(10))]
    output_messages = [
        (item["role"], item["content"])
        for record in records
        for item in record["items"]
    ]
    assert output_messages == [
        message[2:] for message in edge_cases + long_conversation
    ]


def test_supports_string_conversation_ids(spark):
    ids = ["", '[a "quoted" id]', "chat-7"]
    messages = [(conv_id, 0, "user", "Hello") for conv_id in ids]
    items_df = link(
        spark, messages, BASE_MESSAGE_SCHEMA.replace("conv_id bigint", "conv_id string")
    )
    assert (
        sorted(
            json.loads(row.json)["conv_id"]
            for row in build_chat_records(items_df).collect()
        )
        == ids
    )


def test_empty_input_produces_no_records(spark):
    assert build_chat_records(link(spark, [])).collect() == []
