"""Generate small edge-case tables with nulls, ties, duplicates, boundary values and skew toward one video.

All IDs, titles and malformed JSON are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from tests.building import at, message
from trendrank.functions.item_fields import COUNTER_ALIASES
from trendrank.schemas import COUNT_COLUMNS, COUNTERS

VIDEOS = ["pinned"] * 6 + ["a", "A", "", "b ", "ｚ", "😀", "c", "d", "e", "f"]
CATEGORIES = ["music", "music", "music", "Music", "games", "", "ｚ", "😀"]
TITLES = ["one", "one", "one", "One", "", 'a "quote"\tand\na break', "🎐" * 45, None]

# Raw JSON literals.
NUMBERS = [
    *[
        "0",
        "7",
        "12",
        "-5",
        "12.9",
        "-5.9",
        "1e3",
        "1e30",
        "9007199254740993",
        "true",
        "false",
    ],
    *[
        "null",
        "[]",
        "[3]",
        "{}",
        "18446744073709551616",
        '"12"',
        '" 12 "',
        '"\\t7\\u3000"',
        '"+4"',
    ],
    *[
        '"-5"',
        '"1,234"',
        '"1e3"',
        '"2.5E-1"',
        '".5"',
        '"5."',
        '"1.2万"',
        '"1.13万"',
        '"3.5亿"',
    ],
    *[
        '"1,2.5万"',
        '"-1.5万"',
        '"10万+"',
        '"1 万"',
        '"1e2万"',
        '"万"',
        '",万"',
        '""',
        '"--"',
    ],
    *[
        '"1.2.3"',
        '"1d"',
        '"NaN"',
        '"true"',
        '"１２"',
        '"1_0"',
        '"99999999999999999999"',
        '"1e999"',
    ],
]
DURATIONS = [
    *[
        "90",
        "-3",
        "90.0",
        "9e1",
        "true",
        "false",
        "null",
        "[]",
        "99999999999999999999",
        '"90"',
    ],
    *[
        '"3:25"',
        '"1:02:03"',
        '"75:99"',
        '" 3 : 4 "',
        '"-1:+30"',
        '"3.5"',
        '"12:"',
        '"1:2:3:4"',
    ],
    *['""', '"a:b"', '"true"', '"999999999999999999:0"', '"1\\n"'],
]
PUBDATES = [
    *[
        "1704067200",
        "1704067200",
        "1704067200.25",
        "1.7e9",
        "0",
        "-1",
        "650000000",
        "1710009000",
    ],
    *[
        "1704067200000",
        "253402271999",
        "253402272000",
        "-62135700000",
        "1e300",
        "null",
        "true",
    ],
    *['"1704067200"', "[]"],
]
BLANK_AND_NON_BLANK_VALUES = [
    "null",
    "false",
    "0",
    "0.0",
    '""',
    "[]",
    "{}",
    "true",
    "3",
    '" "',
    "[1]",
]
NON_OBJECT_JSON = ["null", "42", '"removed"', "[]", '[{"bvid":"a"}]']
INVALID_JSON = [
    None,
    "",
    " ",
    '{"bvid":"a',
    "<html>",
    '{"code":0} more',
    "{}{}",
    "{},{}",
    "{'code':0}",
]
CODES = ["0"] * 10 + ["0.0", "-0", '"0"', "-404", "null", "false"]


def make_edge_case_tables(seed):
    rng = random.Random(seed)
    snapshots = _random_snapshots(rng)
    category_names = ["music", "games", "ｚ", "never listed"]
    profiles = [("plain", 0.05, 1.0), ("", 0.0, 0.125), ("a/b=c %*{}", 0.5, -1e-07)]
    return {
        "categories": [
            {"rid": i + 1, "category": name, "ord": i}
            for i, name in enumerate(category_names)
        ],
        "score_profiles": [
            {"profile_name": name, "decay_lambda": decay_rate}
            | {f"{counter}_weight": weight * 2**i for i, counter in enumerate(COUNTERS)}
            for name, decay_rate, weight in profiles
        ],
        "saved_counters": [
            {"bvid": bvid, "saved_at": at(hours=9)} | dict.fromkeys(COUNT_COLUMNS, 3)
            for bvid in ("pinned", "a", "", "gone")
        ],
        "video_snapshots": snapshots,
        "topic_messages": _random_messages(rng, snapshots),
        "listing_entries": [_random_entry(rng, i) for i in range(500)],
        "listing_responses": [_random_response(rng, i) for i in range(50)],
        "detail_responses": _random_details(rng),
    }


def _random_snapshots(rng):
    round_starts = {
        round_id: at(hours=-55, minutes=5 * round_id) for round_id in range(1, 4)
    }
    round_starts |= {
        round_id: at(hours=-12, minutes=5 * (round_id - 6)) for round_id in range(4, 14)
    }
    round_starts |= {
        round_id: at(hours=13, minutes=15 * (round_id - 15))
        for round_id in range(15, 18)
    }
    lag_seconds = (0, 0, 0, 20, 59, 60, 300, 301, -1, 86_400, 90_000, 90_001)
    lags = [timedelta(seconds=lag) for lag in lag_seconds]
    rows = []
    for round_id, start in round_starts.items():
        for _ in range(40):
            jitter = rng.choice([0, 0, 0, 1, -1, 457_000, 100_000_000])
            collect_time = start + timedelta(microseconds=jitter)
            age = timedelta(hours=rng.choice([-1, 0, 1, 5, 6, 30, 72, 720, 721]))
            base_count = round_id * rng.choice([10, 10, 10, 11, 9, 3_000])
            row = {
                "arrived_at": collect_time + rng.choice(lags),
                "bvid": rng.choice(VIDEOS),
                "title": rng.choice(TITLES),
                "pubdate": (start + timedelta(hours=8) - age).replace(tzinfo=None),
                "category": rng.choice(CATEGORIES),
                "duration": rng.choice([None, -1, 0, 1, 59, 60, 599, 600, 3599, 3600]),
                **{column: base_count + rng.randrange(20) for column in COUNT_COLUMNS},
                "engagement": 0,
                "collect_time": collect_time,
                "round_id": round_id if rng.random() < 0.95 else rng.choice([0, 1, 12]),
            }
            if rng.random() < 0.2:
                row[rng.choice(["pubdate", "category", "collect_time", "round_id"])] = (
                    None
                )
            if rng.random() < 0.15:
                row[rng.choice(COUNT_COLUMNS[:3])] = rng.choice(
                    [None, None, -1, 0, 2**33]
                )
            if rng.random() < 0.04:
                row |= {
                    "category": "__MARKER__",
                    "marker": rng.choice(["ROUND_END", None]),
                }
            rows += [row] * rng.choice([1] * 12 + [2, 3])
    rows.append(rows[0] | {"category": "__MARKER__", "round_id": 99})
    # This local time falls in a DST gap in New York, the test session's time zone.
    rows.append(rows[1] | {"pubdate": datetime(2024, 3, 10, 2, 30, 0, 500)})
    rows += rng.sample(rows, 10)
    rows_with_seq = [row | {"seq": 7 * index} for index, row in enumerate(rows)]
    return rng.sample(rows_with_seq, len(rows_with_seq))


def _random_messages(rng, snapshots):
    overrides = [
        *(
            {"collect_time": text}
            for text in ("", "pending", "2024-02-30 10:00:00", "2024-03-03")
        ),
        *(
            {"collect_time": f"2024-03-03T08:10:00{suffix}"}
            for suffix in ("", "Z", ".5+08:00", " CET")
        ),
        *(
            {"view": value}
            for value in ("12", "", 1.5, 12.0, 2**64, [1, {"like": 5}], {}, True)
        ),
        *({"round_id": value} for value in ("r7", 7.0, {"round_id": 1})),
        *({"bvid": value} for value in (None, None, None, 12, True, ["x"])),
        {"marker": "ROUND_END"},
        {"extra": {"view": 1}, "VIEW": 2, "complaint": "none", "complete": False},
    ]
    messages = []
    for row in snapshots:
        topic_message = (
            message(row, **rng.choice(overrides))
            if rng.random() < 0.2
            else message(row)
        )
        if rng.random() < 0.12:
            truncated = topic_message["payload"][: rng.randrange(200)]
            invalid_payloads = [
                *INVALID_JSON,
                *NON_OBJECT_JSON,
                truncated,
                truncated,
                '{"view":"x","title":"\\q"}',
            ]
            topic_message["payload"] = rng.choice(invalid_payloads + ["ping"] * 20)
        messages.append(topic_message)
    return messages


def _json_object(fields):
    return "{" + ",".join(f'"{key}":{value}' for key, value in fields.items()) + "}"


def _random_counters(rng, names):
    values = rng.choice([["0"], ["0"], ["5", "-5", "0"], ["3", "40"], NUMBERS])
    values = [
        value for value in values if value != "9007199254740993" or rng.random() < 0.2
    ]
    return {name: rng.choice(values) for name in names if rng.random() < 0.7}


def _random_item(rng):
    if rng.random() < 0.05:
        return rng.choice(NON_OBJECT_JSON)
    aliases = [name for names in COUNTER_ALIASES.values() for name in names] + ["Play"]
    fields = {
        "bvid": json.dumps(rng.choice(VIDEOS)),
        "title": json.dumps(rng.choice(TITLES), ensure_ascii=False),
        "pubdate": rng.choice(PUBDATES[:8] * 3 + PUBDATES),
        "duration": rng.choice(DURATIONS),
        "stat": _json_object(_random_counters(rng, [*COUNTERS, "View"])),
        **_random_counters(rng, rng.sample(aliases, 5)),
    }
    if rng.random() < 0.2:
        fields[rng.choice(["bvid", "title", "stat"])] = rng.choice(
            BLANK_AND_NON_BLANK_VALUES
        )
    if rng.random() < 0.3:
        del fields[rng.choice(list(fields))]
    return _json_object(fields)


def _random_fetch_time(rng):
    offset = rng.choice([0, 0, 0, 1, -1, 250_000_000])
    return at(hours=-12, seconds=300 * rng.randrange(-2, 9), microseconds=offset)


def _random_entry(rng, entry_id):
    return {
        "entry_id": entry_id,
        "listing_id": rng.choice([1, 1, 1, 2, 3, rng.randrange(4, 40)]),
        "pos": rng.randrange(64),
        "round_id": rng.choice([1, 2, 2, 5, 5, 5, rng.randrange(6, 30)]),
        "rid": rng.choice([1, 1, 1, 2, 3, 77]),
        "fetched_at": _random_fetch_time(rng),
        "item": _random_item(rng) if rng.random() < 0.95 else rng.choice(INVALID_JSON),
    }


def _random_response(rng, index):
    mode = rng.choice(["hot", "HOT", "new", "hot "])
    items = f"[{','.join(_random_item(rng) for _ in range(rng.choice([0, 3, 9, 9, 60, 65])))}]"
    data_is_array = (mode.lower() == "hot") == (rng.random() < 0.9)
    data = items if data_is_array else _json_object({"archives": items})
    body = _json_object({"code": rng.choice(CODES), "data": data})
    return {
        "response_id": 3 * index,
        "round_id": rng.choice([1, 2, 2, 5, index]),
        "poll_time": _random_fetch_time(rng),
        "fetched_at": _random_fetch_time(rng),
        "fetch_mode": mode,
        "rid": rng.choice([1, 1, 1, 2, 2, 3, 77]),
        "body": (
            body
            if rng.random() < 0.8
            else rng.choice([*INVALID_JSON, *NON_OBJECT_JSON, "{}"])
        ),
    }


def _random_details(rng):
    rows = []
    for request_id in rng.sample(range(1_000), 300):
        kind = rng.choice(["stat", "view", "view", "view", "View"])
        counters = rng.choice(
            [_json_object(_random_counters(rng, COUNTERS))] * 6 + ["{}", "null", "[1]"]
        )
        data = counters if kind == "stat" else _json_object({"stat": counters})
        body = _json_object({"code": rng.choice(CODES), "data": data})
        rows.append(
            {
                "request_id": request_id,
                "round_id": rng.choice([1, 2, 5]),
                "requested_at": _random_fetch_time(rng),
                "kind": kind,
                "bvid": rng.choice([*VIDEOS, None]),
                "body": body if rng.random() < 0.9 else rng.choice(INVALID_JSON),
            }
        )
    return rows + rng.sample(rows, 20)
