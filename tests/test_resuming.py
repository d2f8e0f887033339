"""A stream that is stopped anywhere, or fails between two writes, ends up as one fresh run does."""

import inspect
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    CATEGORIES,
    at,
    make_detail,
    make_entry,
    message,
    make_response,
    collect_sorted_rows,
    make_snapshot,
    write_tables,
)
from tests.comparing import assert_matches_reference_sql, assert_same_table, run_sql
from trendrank.catalog import JOBS
from trendrank.plans.topic_sql import REPLAY_CONSUMER_TRIGGERS
from trendrank.sources.tables import Table
from trendrank.streaming import consumer, growth

# For each job, the table to inject a write failure into. Another write precedes it in the batch.
FAILING_TABLE = {
    "stream_drop_redeliveries": "seen_payloads",
    "stream_ordered_deltas": "last_accepted",
    "stream_sliding_growth": "open_windows",
    "stream_listing_sessions": "open_sessions",
    "stream_late_data": "open_trigger",
    "stream_detail_cache": "waiting",
    "stream_collect_snapshots": "rejected_items",
    "stream_collector_tallies": "open_polls",
    "stream_collect_enriched_snapshots": "waiting",
    "stream_trigger_notices": "rankings",
    "live_trending_consumer": "open_trigger",
}


def make_incremental_tables(size):
    """Build the first `size` input rows. Sizes 2 and 3 split tied timestamps, a minute and a poll."""
    timestamps = [at(minutes=20, seconds=second) for second in (1, 30, 30, 30, 70)]
    snapshots = [
        make_snapshot(i, views=10 * i, round_id=round_id, arrived_at=ts)
        for i, (round_id, ts) in enumerate(zip((1, 1, 2, 3, 3), timestamps))
    ]
    listings = [
        make_response(
            i, [{"bvid": "A"}, {"bvid": f"B{i}", "play": 1}], rid=rid, fetched_at=ts
        )
        for i, (rid, ts) in enumerate(zip((1, 1, 1, 2, 1), timestamps))
    ]
    detail_responses = [
        make_detail(i, "view", "A", {"view": i + 1}, requested_at=ts)
        for i, ts in enumerate(timestamps)
    ]
    tables = {
        "video_snapshots": snapshots,
        "topic_messages": list(map(message, snapshots)),
        "listing_responses": listings,
        "listing_entries": [
            make_entry(i, {"bvid": "A"}, fetched_at=ts)
            for i, ts in enumerate(timestamps)
        ],
        "detail_responses": detail_responses,
    }
    return {name: rows[:size] for name, rows in tables.items()} | {
        "categories": CATEGORIES
    }


def assert_equals_replayed_triggers(rankings_df, data_dir):
    expected = run_sql(REPLAY_CONSUMER_TRIGGERS, data_dir)
    assert_same_table(
        rankings_df.filter("rn = 1").select(expected.column_names).toArrow(), expected
    )


@pytest.fixture(scope="module")
def resumed(spark, run_side_by_side, tmp_path_factory):
    root = tmp_path_factory.mktemp("resumed")
    paths_to_fail = set()
    original_commit = Table._commit
    partial_dir, full_dir = (
        write_tables(root / str(size), **make_incremental_tables(size))
        for size in (2, 5)
    )

    def commit_with_injected_failure(table, *args, **kwargs):
        if table.folder.path in paths_to_fail:
            paths_to_fail.remove(table.folder.path)
            raise RuntimeError("stopped between two writes")
        original_commit(table, *args, **kwargs)

    def check_recovery(name):
        job = JOBS[name]
        options = {"output": str(root / name), "loads": 1}
        unbounded_options = (
            {"input_ends": False}
            if "input_ends" in inspect.signature(job).parameters
            else {}
        )
        job(spark, partial_dir, **options, **unbounded_options)
        paths_to_fail.update(map(str, (root / name).rglob(FAILING_TABLE[name])))
        with pytest.raises(
            (StreamingQueryException, RuntimeError), match="between two writes"
        ):
            job(spark, full_dir, **options)
        result_df = job(spark, full_dir, **options)
        if name == "live_trending_consumer":
            assert_equals_replayed_triggers(result_df, full_dir)
        else:
            assert_matches_reference_sql(result_df, name, full_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_commit", commit_with_injected_failure)
        return run_side_by_side(
            test_resuming_inside_a_tie_gives_one_fresh_run, check_recovery
        )


@pytest.mark.parametrize("name", FAILING_TABLE)
def test_resuming_inside_a_tie_gives_one_fresh_run(resumed, name):
    resumed[name].result()


def test_out_of_order_row_is_processed_and_logged(spark, tmp_path, caplog):
    rows = [make_snapshot(seq, f"V{seq}") for seq in (10, 20, 30, 15)]
    output_dir = str(tmp_path / "out")
    for size in (3, 4):
        data_dir = write_tables(tmp_path / str(size), video_snapshots=rows[:size])
        deltas_df = growth.stream_deltas(spark, data_dir, loads=3, output=output_dir)
    assert collect_sorted_rows(deltas_df, "seq") == [(10,), (15,), (20,), (30,)]
    assert "1 rows reach" in caplog.text


@pytest.mark.parametrize("loads", [1, 2, 5])
def test_live_consumer_scores_every_trigger_regardless_of_batching(
    spark, data_root, capsys, loads
):
    rankings_df = consumer.live_trending_consumer(
        spark, str(data_root / "sf0.01"), loads=loads
    )
    assert_equals_replayed_triggers(rankings_df, data_root / "sf0.01")
    stdout = capsys.readouterr().out
    assert (
        stdout.count("分类分数对比")
        == rankings_df.select("batch_no").distinct().count()
    )
    assert (
        stdout.count("处理 round_id")
        == stdout.count("每个分区")
        == stdout.count("分类分数对比")
    )


def test_notices_respect_interval_and_control_category(spark, tmp_path):
    rows = [
        make_snapshot(1, category="CONTROL", collect_time=at(microseconds=457_000)),
        make_snapshot(2, round_id=None, collect_time=at(minutes=10)),
        make_snapshot(3, round_id=None, collect_time=at(minutes=19)),
    ]
    malformed_message = {"seq": 4, "arrived_at": at(hours=5), "payload": "ping"}
    data_dir = write_tables(
        tmp_path, topic_messages=[*map(message, rows), malformed_message]
    )
    options = {
        "interval": timedelta(minutes=10),
        "control_category": "CONTROL",
        "loads": 1,
    }
    notices_df = consumer.stream_trigger_notices(spark, data_dir, **options)
    assert [
        row[2]
        for row in collect_sorted_rows(notices_df, "batch_no", "line_no", "notice")
    ] == [
        "[批次0] batch_df.count=1",
        "[批次0] collect_time_ts范围: min=2024-03-03 20:00:00.457000 max=2024-03-03 20:00:00.457000",
        "[批次0] 仅有 marker或无24小时内有效数据，跳过",
        "[批次1] batch_df.count=2",
        "[批次1] collect_time_ts范围: min=2024-03-03 20:10:00 max=2024-03-03 20:19:00",
        "[批次1] 无 round_id，跳过",
        "[批次2] batch_df.count=1",
        "[批次2] collect_time_ts范围: min=None max=None",
        "[批次2] 仅有 marker或无24小时内有效数据，跳过",
    ]
