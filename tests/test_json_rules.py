"""Test Spark's parsing of malformed JSON against Python's parser and reference implementations.

The payloads and numeric strings are synthetic and randomly fuzzed.
"""

import json
import random
import re
from fractions import Fraction

from tests.building import START, make_entry, collect_sorted_rows, write_tables
from trendrank.plans import cleaning, topic

VALID_PAYLOAD = '{"bvid":"A","view":12,"tags":[1,{"like":2}],"title":"x\\"y","like":-3,"round_id":7}'


def make_corrupted_payload(rng):
    payload = VALID_PAYLOAD
    for _ in range(rng.randint(1, 3)):
        pos = rng.randrange(len(payload) + 1)
        replacement = rng.choice([*'{}[]",:\\ .e0-x\n', ""])
        payload = payload[:pos] + replacement + payload[pos + rng.randrange(3) :]
    return payload


def reference_decode(payload):
    try:
        fields = json.loads(payload)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return (True, None, None, None)
    values = (fields.get(name) for name in ("view", "like", "round_id"))
    return (False, *(value if type(value) is int else None for value in values))


def reference_counter_value(text):
    match = re.fullmatch(
        r"(?P<plain>[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?)|(?P<scaled>\d+\.?\d*|\.\d+)(?P<unit>[万亿])",
        text.strip().replace(",", ""),
    )
    if not match:
        return 0
    if match["plain"]:
        number = int(Fraction(match["plain"]))
    else:
        number = int(float(match["scaled"]) * (1e4 if match["unit"] == "万" else 1e8))
    return number if abs(number) < 2**63 else 0


def test_corrupted_payload_decoding_matches_python_parser(spark, tmp_path):
    rng = random.Random(1)
    payloads = [make_corrupted_payload(rng) for _ in range(4_000)]
    messages = [
        {"seq": n, "arrived_at": START, "payload": text}
        for n, text in enumerate(payloads)
    ]
    archive_df = topic.archive_topic_messages(
        spark, write_tables(tmp_path, topic_messages=messages)
    )
    rows = collect_sorted_rows(
        archive_df, "seq", "malformed", "view_count", "like_count", "round_id"
    )
    expected = {payload: reference_decode(payload) for payload in payloads}
    assert {payloads[seq]: tuple(fields) for seq, *fields in rows} == expected


def test_counter_parsing_matches_reference_on_random_strings(spark, tmp_path):
    rng = random.Random(2)
    alphabet = "0123456789" * 2 + "..,+-e万亿 　\nd"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(9_000)]
    entries = [make_entry(n, {"stat": {"view": text}}) for n, text in enumerate(texts)]
    counts_df = cleaning.normalize_counters(
        spark, write_tables(tmp_path, listing_entries=entries)
    )
    actual = {
        texts[n]: views
        for n, views in collect_sorted_rows(counts_df, "entry_id", "view_count")
    }
    assert actual == {text: reference_counter_value(text) for text in texts}


def test_payload_that_closes_parser_wrapper_is_malformed(spark, tmp_path):
    item = '{"bvid":"A","view":5,"stat":{"view":5}}'
    suffixes = [
        '],"complete":true} junk',
        '],"x":[1',
        ',"end of text"] junk',
        ',{"marker":"end"}]}',
    ]
    payloads = [item + suffix for suffix in suffixes]
    messages = [
        {"seq": seq, "arrived_at": START, "payload": payload}
        for seq, payload in enumerate(payloads)
    ]
    high_precision_item = {"stat": {"view": "9007199254740993e0"}}
    entries = [
        make_entry(entry_id, payload)
        for entry_id, payload in enumerate([*payloads, high_precision_item])
    ]
    data_dir = write_tables(tmp_path, topic_messages=messages, listing_entries=entries)
    assert (
        collect_sorted_rows(topic.archive_topic_messages(spark, data_dir), "malformed")
        == [(True,)] * 4
    )
    views = collect_sorted_rows(
        cleaning.normalize_counters(spark, data_dir), "view_count"
    )
    assert views == [(0,)] * 4 + [(9007199254740993,)]
