"""Tests for the collector's enrichment, side outputs and published messages."""

import json
from dataclasses import replace

import pytest

from tests.building import (
    CATEGORIES,
    at,
    make_detail,
    make_entry,
    make_response,
    collect_sorted_rows,
    write_tables,
)
from trendrank import Collecting
from trendrank.plans import collector, lookups
from trendrank.settings import WITH_LOOKUPS
from trendrank.sources.tables import load
from trendrank.sources.topics import open_topic


def make_video(bvid, **stat):
    return {"bvid": bvid, "title": "示例 🎐", "pubdate": 1704067200, "stat": stat}


@pytest.fixture
def listings(tmp_path):
    first_items = [
        make_video("A", view=9),
        make_video("Z"),
        make_video("N", view=10, like=-1),
        42,
        make_video("cut", view=1),
    ]
    responses = [
        make_response(1, first_items, fetched_at=at(milliseconds=457)),
        make_response(2, [make_video("A", view=9)], rid=2, fetched_at=at(seconds=1.5)),
        make_response(3, [], round_id=2, fetched_at=at(minutes=5), body=None),
        make_response(
            4, [make_video("A", view=29)], round_id=3, fetched_at=at(minutes=10)
        ),
    ]
    details = [make_detail(1, "view", "Z", {"like": 4})]
    return write_tables(
        tmp_path / "in",
        categories=CATEGORIES,
        listing_responses=responses,
        detail_responses=details,
    )


def published(spark, output):
    messages_df = open_topic(spark, f"{output}/topic").read()
    return [
        payload for _, payload in collect_sorted_rows(messages_df, "seq", "payload")
    ]


def test_collector_publishes_valid_items_then_round_end_markers(
    spark, listings, tmp_path
):
    output = str(tmp_path / "out")
    collector.collect_snapshots(
        spark, listings, collecting=Collecting(item_limit=4), output=output
    )

    payloads = published(spark, output)
    bvids = [json.loads(payload)["bvid"] for payload in payloads]
    assert bvids == ["A", "Z", "A", "__MARKER__-1", "__MARKER__-2", "A", "__MARKER__-3"]
    assert payloads[0] == (
        '{"bvid":"A","title":"示例 🎐","pubdate":"2024-01-01 08:00:00","category":"music",'
        '"duration":0,"view":9,"like":0,"coin":0,"favorite":0,"danmaku":0,"reply":0,"share":0,'
        '"engagement":0,"collect_time":"2024-03-03 12:00:00.457000+00:00","round_id":1}'
    )
    marker = json.loads(payloads[3])
    assert (marker["title"], marker["marker"]) == ("ROUND_END 1", "ROUND_END")
    assert marker["pubdate"] == marker["collect_time"] == "2024-03-03 12:00:01"

    rejected_rows = collect_sorted_rows(
        load(spark, f"{output}/rejected_items"), "pos", "reasons", "item"
    )
    assert [
        (pos, reasons, json.loads(item)) for pos, reasons, item in rejected_rows
    ] == [
        (2, ["negative_like"], make_video("N", view=10, like=-1)),
        (3, ["not_object"], 42),
    ]
    tallies_df = load(spark, f"{output}/round_tallies").filter("round_id = 1")
    assert collect_sorted_rows(
        tallies_df, "category", "nonzero_items", "zero_items", "total_raw", "sent"
    ) == [
        (None, 3, 1, 3, 3),
        ("games", 1, 0, 1, 1),
        ("music", 2, 1, 2, 2),
    ]


def test_collector_can_drop_zero_count_videos_and_deduplicate(
    spark, listings, tmp_path
):
    output = str(tmp_path / "out")
    settings = Collecting(drop_zero=True, dedup=True)
    snapshots_df = collector.collect_snapshots(
        spark, listings, collecting=settings, output=output
    )
    assert collect_sorted_rows(
        snapshots_df.filter("marker IS NULL"), "bvid", "response_id"
    ) == [("A", 1), ("cut", 1)]
    totals_df = load(spark, f"{output}/round_tallies").filter("category IS NULL")
    assert collect_sorted_rows(totals_df, "round_id", "total_raw", "sent") == [
        (1, 3, 2),
        (3, 1, 0),
    ]


def test_disabled_lookup_does_not_enrich_items(spark, listings):
    stat_only = replace(WITH_LOOKUPS, view_lookup=False)
    snapshots_df = collector.collect_enriched_snapshots(
        spark, listings, collecting=stat_only
    )
    assert snapshots_df.filter("bvid = 'Z'").isEmpty()


def test_each_used_response_consumes_budget_even_if_counts_are_unchanged(
    spark, tmp_path
):
    listing_and_lookup_views = [
        (100, 5, 6),
        (0, 0, 7),
        (0, None, None),
        (0, 0, 9),
        (0, 5, None),
    ]
    entries, details = [], []
    for pos, (listing_views, *lookup_views) in enumerate(listing_and_lookup_views):
        entries.append(make_entry(pos, make_video(f"V{pos}", view=listing_views)))
        for kind, views in zip(("stat", "view"), lookup_views):
            if views is not None:
                details.append(
                    make_detail(len(details), kind, f"V{pos}", {"view": views})
                )
    data_dir = write_tables(tmp_path, listing_entries=entries, detail_responses=details)
    settings = replace(WITH_LOOKUPS, lookup_budget=3)
    budget_df = lookups.enrichment_budget(spark, data_dir, collecting=settings)
    assert collect_sorted_rows(budget_df, "entry_id", "budget_left", "view_count") == [
        (0, 3, 100),
        (1, 1, 7),
        (2, 1, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_cache_hit_does_not_extend_ttl(spark, tmp_path):
    entries = [
        make_entry(n, make_video("A"), fetched_at=at(seconds=n))
        for n in (-1, 0, 599, 600)
    ]
    failed_response = make_detail(
        2, "view", "A", {}, code=-404, requested_at=at(seconds=10)
    )
    details = [make_detail(1, "view", "A", {}), failed_response]
    data_dir = write_tables(tmp_path, listing_entries=entries, detail_responses=details)
    result_df = lookups.detail_ttl_lookup(spark, data_dir)
    assert collect_sorted_rows(result_df, "entry_id", "request_id") == [
        (-1, None),
        (0, 1),
        (599, 1),
        (600, None),
    ]
