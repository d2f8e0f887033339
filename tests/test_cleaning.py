"""Test the cleaning rules for raw items against hand-computed expected values."""

from datetime import datetime

from tests.building import make_entry, collect_sorted_rows, write_tables
from trendrank import Collecting
from trendrank.plans import cleaning
from trendrank.sources.tables import load

COUNTER_CASES = {
    "12": 12,
    "12.9": 12,
    "-5.9": -5,
    "1e3": 1000,
    "true": 1,
    "9223372036854775807": 2**63 - 1,
    '" 12 "': 12,
    '"\\t7\\u3000"': 7,
    '"-5"': -5,
    '"1,234"': 1234,
    '"1e3"': 1000,
    '"9007199254740993"': 2**53 + 1,
    '"1.2万"': 12_000,
    '"3.5亿"': 350_000_000,
    '"1.13万"': 11_299,
    **dict.fromkeys(
        ['"-1.5万"', '"10万+"', '"万"', '",万"', '""', '"--"', '"1.2.3"', '"1d"'], 0
    ),
    **dict.fromkeys(
        ['"NaN"', '"true"', "null", "[]", "false", "9223372036854775808"], 0
    ),
    **dict.fromkeys(
        ["9.223372036854775808e18", '"9.223372036854775808e18"', '"1e999"'], 0
    ),
}
DURATION_CASES = {
    "90": 90,
    "-3": -3,
    '"90"': 90,
    '"3:25"': 205,
    '"1:02:03"': 3723,
    '"75:99"': 4599,
    '" 1 : -5 "': 55,
    **dict.fromkeys(["90.0", '"3.5"', '"1:2:3:4"', '"a:b"', '"12:"', '""', "null"], 0),
    f'"{"9" * 18}:0"': 0,
    f'"{"9" * 38}:0:0"': 0,
}


def write_listing_entries(data_dir, items):
    return write_tables(
        data_dir, listing_entries=[make_entry(i, item) for i, item in enumerate(items)]
    )


def values(df, *columns):
    rows = collect_sorted_rows(df, "entry_id", *columns)
    return [row[1:] if len(columns) > 1 else row[1] for row in rows]


def test_parses_counters_from_numbers_and_strings(spark, tmp_path):
    data_dir = write_listing_entries(
        tmp_path, [f'{{"stat": {{"view": {text}}}}}' for text in COUNTER_CASES]
    )
    views = values(cleaning.normalize_counters(spark, data_dir), "view_count")
    assert dict(zip(COUNTER_CASES, views)) == COUNTER_CASES


def test_is_zero_is_set_when_counters_sum_to_zero(spark, tmp_path):
    max_long = 2**63 - 1
    stats = [
        {"view": 5, "reply": -5},
        {"view": max_long, "like": max_long},
        {"view": max_long, "like": max_long, "reply": -max_long, "share": -max_long},
    ]
    data_dir = write_listing_entries(tmp_path, [{"stat": stat} for stat in stats])
    assert values(cleaning.normalize_counters(spark, data_dir), "is_zero") == [
        True,
        False,
        True,
    ]


def test_alias_fallback_applies_only_when_counters_sum_to_zero(spark, tmp_path):
    items = [
        {"view": 0, "play": "--", "plays": 8},
        {"stat": {"like": 1}, "play": 8},
        {"stat": {"view": 5, "reply": -5}, "play": 8, "comment": "1.2万"},
        {"stat": {"view": -5, "reply": 5}, "play": -1},
    ]
    data_dir = write_listing_entries(tmp_path, items)
    columns = ("view_count", "reply_count", "repaired")
    assert values(cleaning.alias_fallback(spark, data_dir), *columns) == [
        (8, 0, True),
        (0, 0, False),
        (5, 12_000, True),
        (-5, 5, False),
    ]
    no_suffixes_df = cleaning.alias_fallback(
        spark, data_dir, collecting=Collecting(number_suffixes=False)
    )
    assert values(no_suffixes_df, *columns)[2] == (5, -5, False)
    no_aliases_df = cleaning.alias_fallback(
        spark, data_dir, collecting=Collecting(aliases=False)
    )
    assert not any(values(no_aliases_df, "repaired"))


def test_parses_durations_from_integers_and_time_strings(spark, tmp_path):
    data_dir = write_listing_entries(
        tmp_path, [f'{{"duration": {text}}}' for text in DURATION_CASES]
    )
    seconds = values(cleaning.normalize_durations(spark, data_dir), "duration")
    assert dict(zip(DURATION_CASES, seconds)) == DURATION_CASES


def test_converts_pubdates_to_local_time(spark, tmp_path):
    epochs = [1704067200, 1704067200.25, None, "1704067200", 1704067200000]
    data_dir = write_listing_entries(
        tmp_path, [*({"pubdate": epoch} for epoch in epochs), {}, "[]"]
    )
    assert values(
        cleaning.normalize_pubdates(spark, data_dir), "pubdate", "outcome"
    ) == [
        (datetime(2024, 1, 1, 8), "given"),
        (datetime(2024, 1, 1, 8, 0, 0, 250_000), "given"),
        *[(None, "unusable")] * 3,
        (datetime(2024, 3, 3, 20), "defaulted"),
        (None, "unusable"),
    ]


def test_splits_valid_and_rejected_entries_and_reports_all_reasons(spark, tmp_path):
    # The last item is intentionally truncated.
    items = [
        {"bvid": "", "title": 0, "stat": {"view": 10, "share": -1}},
        {"bvid": "A", "stat": {"view": 10, "like": -1}},
        {"bvid": 7, "title": ["x"], "pubdate": None, "stat": "hidden"},
        '{"bvid": "A"',
    ]
    output = str(tmp_path / "out")
    violations_df = cleaning.rejected_entries(
        spark, write_listing_entries(tmp_path / "in", items), output=output
    )
    assert collect_sorted_rows(violations_df, "entry_id", "reason") == [
        (1, "negative_like"),
        *((2, f"bad_{field}") for field in ("bvid", "pubdate", "stat", "title")),
        (3, "not_object"),
    ]
    assert collect_sorted_rows(
        load(spark, f"{output}/valid_entries"), "entry_id", "title"
    ) == [(0, "无题")]
    rejected_items = dict(
        collect_sorted_rows(
            load(spark, f"{output}/rejected_entries"), "entry_id", "item"
        )
    )
    assert list(rejected_items) == [1, 2, 3] and rejected_items[3] == items[3]
