"""Tests for streaming jobs across batch boundaries, failures and restarts."""

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    CATEGORIES,
    arrow_table,
    at,
    make_detail,
    make_entry,
    message,
    make_response,
    collect_sorted_rows,
    make_snapshot,
    write_tables,
)
from trendrank import Scoring
from trendrank.schemas import TABLE_SCHEMAS
from trendrank.sources.inputs import read_parquet_stream
from trendrank.sources.tables import KeyedTable
from trendrank.streaming import (
    collector,
    consumer,
    dedup,
    detail_cache,
    growth,
    late_data,
    sessions,
)

NO_DECAY = Scoring(decay_lambda=0)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes input rows and runs a new job instance from the checkpoint."""

    def run_once(job_class, *loads, **options):
        job = job_class(spark, str(tmp_path / "out"), **options)
        streams = []
        for feed, rows in zip(job.feeds, loads, strict=True):
            input_dir = tmp_path / feed.table
            input_dir.mkdir(exist_ok=True)
            if rows:
                pq.write_table(
                    arrow_table(feed.table, rows), input_dir / f"{uuid.uuid4()}.parquet"
                )
            streams.append(
                read_parquet_stream(spark, str(input_dir), TABLE_SCHEMAS[feed.table])
            )
        job.start(*streams).awaitTermination()
        return job

    return run_once


@pytest.fixture
def compact_at_once(monkeypatch):
    monkeypatch.setattr(KeyedTable, "compact_after", 1)


def published(job):
    decoded_df = job.topic.read().selectExpr(
        "seq", "get_json_object(payload, '$.bvid') AS bvid"
    )
    return [bvid for _, bvid in collect_sorted_rows(decoded_df, "seq", "bvid")]


def failing_after_writes(job_class):
    class FailingJob(job_class):
        def process(self, batch):
            super().process(batch)
            raise RuntimeError("stopped before the offsets were committed")

    return FailingJob


class FailingBetweenWrites(growth.DeltasJob):
    def process(self, batch):
        self.counters.advance(batch.rows, batch)
        raise RuntimeError("stopped after the state but before the result")


@pytest.mark.parametrize(
    "failing", [FailingBetweenWrites, failing_after_writes(growth.DeltasJob)]
)
def test_deltas_are_emitted_exactly_once_after_batch_failure(run, failing):
    run(growth.DeltasJob, [make_snapshot(1, views=10)])
    with pytest.raises(StreamingQueryException):
        run(failing, [make_snapshot(2, views=15)])
    job = run(growth.DeltasJob, [make_snapshot(3, views=18)])
    assert collect_sorted_rows(job.result(), "seq", "view_delta") == [
        (1, 10),
        (2, 5),
        (3, 3),
    ]


def test_collector_does_not_publish_duplicates_after_failure(spark, run):
    def make_listing(response_id, *bvids):
        return [
            make_response(response_id, [{"bvid": bvid, "play": 1} for bvid in bvids])
        ]

    categories_df = spark.createDataFrame(arrow_table("categories", CATEGORIES))
    failing_job_class = failing_after_writes(collector.NewVideosJob)
    with pytest.raises(StreamingQueryException):
        run(failing_job_class, make_listing(1, "A", "B"), categories=categories_df)
    job = run(
        collector.NewVideosJob, make_listing(2, "B", "C"), categories=categories_df
    )
    assert published(job) == ["A", "B", "C"]


def test_poll_marker_is_published_when_next_poll_starts(spark, run):
    categories_df = spark.createDataFrame(arrow_table("categories", CATEGORIES))
    first_batch = [make_response(1, [{"bvid": "A"}, {"bvid": None}])]
    assert published(
        run(collector.CollectorJob, first_batch, categories=categories_df)
    ) == ["A"]
    next_poll = {"round_id": 2, "poll_time": at(minutes=5), "fetched_at": at(minutes=5)}
    second_batch = [
        make_response(2, [{"bvid": "B"}]),
        make_response(3, [{"bvid": "A"}], **next_poll),
    ]
    job = run(collector.CollectorJob, second_batch, categories=categories_df)
    assert published(job) == ["A", "B", "__MARKER__-1", "A"]
    assert collect_sorted_rows(job.rejected.read(), "pos", "reasons") == [
        (1, ["bad_bvid"])
    ]


def test_rejects_existing_output_without_matching_checkpoint(run, tmp_path):
    run(growth.DeltasJob, [make_snapshot(1)])
    with pytest.raises(ValueError, match="does not know"):
        run(growth.DeltasJob, [], checkpoint=str(tmp_path / "elsewhere"))


def test_repeated_replay_processes_only_new_rows(spark, tmp_path):
    history = [make_snapshot(1, views=10), make_snapshot(2, views=15)]
    for row_count in (1, 2, 2):
        data_dir = write_tables(
            tmp_path / str(row_count), video_snapshots=history[:row_count]
        )
        deltas_df = growth.stream_deltas(spark, data_dir, output=str(tmp_path / "out"))
    assert collect_sorted_rows(deltas_df, "seq", "view_delta") == [(1, 10), (2, 5)]


def test_live_consumer_skips_older_rounds_and_resumes(run):
    reports = []
    options = {"scoring": NO_DECAY, "show": reports.append}
    two_rounds = [make_snapshot(1, "B", 100), make_snapshot(2, "A", 100, round_id=2)]
    expired = [make_snapshot(3, "A", 999, round_id=9, collect_time=at(days=-3))]
    third_round = [
        make_snapshot(4, "A", 140, round_id=3),
        make_snapshot(5, "B", 120, round_id=3),
    ]
    for rows in (two_rounds, expired, third_round):
        job = run(consumer.LiveConsumerJob, [message(row) for row in rows], **options)
    assert collect_sorted_rows(job.result(), "round_id", "rn", "bvid", "score") == [
        (2, 1, "A", 5.0),
        (3, 1, "B", 6.0),
        (3, 2, "A", 2.0),
    ]
    assert [report.splitlines()[2:4] for report in reports] == [
        ["[批次0] 处理 round_id=2 数据量=1", "[轮次2] 分类分数对比:"],
        ["[批次1] 仅有 marker或无24小时内有效数据，跳过"],
        ["[批次2] 处理 round_id=3 数据量=2", "[轮次3] 分类分数对比:"],
    ]


def test_trigger_interval_split_across_batches_is_evaluated_together(run):
    def make_arrival(seq, round_id, second):
        return make_snapshot(
            seq, round_id=round_id, arrived_at=at(hours=1, seconds=second)
        )

    job = run(late_data.LateDataJob, [make_arrival(1, 1, 0)])
    assert job.accepted.read().isEmpty()
    job = run(late_data.LateDataJob, [make_arrival(2, 2, 59), make_arrival(3, 1, 60)])
    job.finish()
    job.finish()
    assert collect_sorted_rows(job.result(), "seq", "reason") == [(1, "older_round")]
    assert collect_sorted_rows(job.accepted.read(), "seq") == [(2,), (3,)]


@pytest.mark.usefixtures("compact_at_once")
def test_idle_videos_are_evicted_from_state(run):
    run(
        growth.OrderedDeltasJob,
        [make_snapshot(1, "idle"), make_snapshot(2, "recent", round_id=2)],
    )
    later_time = at(hours=50, minutes=10)
    job = run(
        growth.OrderedDeltasJob, [make_snapshot(3, "new", collect_time=later_time)]
    )
    assert collect_sorted_rows(job.accepted.read(), "bvid") == [("new",), ("recent",)]


def test_finalized_windows_are_evicted_from_state_but_remain_in_output(run):
    run(growth.SlidingGrowthJob, [make_snapshot(1, views=20)])
    job = run(
        growth.SlidingGrowthJob, [make_snapshot(2, views=60, collect_time=at(days=3))]
    )
    assert job.open_windows.read().count() == 288
    assert collect_sorted_rows(
        job.result().groupBy("avg_growth").count(), "avg_growth", "count"
    ) == [
        (1.0, 288),
        (2.0, 288),
    ]


@pytest.mark.usefixtures("compact_at_once")
def test_dropped_duplicate_refreshes_payload_ttl(run):
    def make_message(hour, payload):
        return {"seq": hour, "arrived_at": at(hours=hour), "payload": payload}

    run(
        dedup.RedeliveryFilterJob,
        [make_message(0, "a"), make_message(1, "once"), make_message(24, "a")],
    )
    job = run(dedup.RedeliveryFilterJob, [make_message(48, "a"), make_message(73, "a")])
    assert collect_sorted_rows(job.result(), "seq") == [(0,), (1,), (73,)]
    assert job.seen.read().count() == 1


def test_detail_cache_joins_items_and_responses_in_either_arrival_order(run):
    def item_at(second):
        return make_entry(second, {"bvid": "A"}, fetched_at=at(seconds=second))

    def detail_at(second):
        return make_detail(
            second, "view", "A", {"view": second}, requested_at=at(seconds=second)
        )

    assert run(detail_cache.DetailCacheJob, [item_at(10)], []).result().isEmpty()
    run(
        detail_cache.DetailCacheJob,
        [],
        [detail_at(10), detail_at(700), detail_at(5000)],
    )
    job = run(
        detail_cache.DetailCacheJob, [item_at(1299), item_at(1300), item_at(5000)], []
    )
    assert collect_sorted_rows(job.held.read().filter("is_answer"), "request_id") == [
        (5000,)
    ]
    assert job.result().count() == 3
    job.finish()
    enriched_rows = collect_sorted_rows(job.result(), "entry_id", "view_count")
    assert enriched_rows == [(10, 10), (1299, 700), (1300, None), (5000, 5000)]


def test_late_snapshot_merges_two_sessions(run):
    def snapshot_at(seq, minute, **overrides):
        return make_snapshot(
            seq, views=minute, collect_time=at(minutes=minute), **overrides
        )

    job = run(sessions.SessionsJob, [snapshot_at(1, 0), snapshot_at(2, 30)])
    job.finish()
    assert job.result().count() == 2
    job = run(
        sessions.SessionsJob,
        [snapshot_at(3, 15, arrived_at=at(hours=20)), snapshot_at(4, 3000)],
    )
    assert collect_sorted_rows(job.result(), "snapshots", "view_range") == [(3, 30)]
    job.finish()
    assert collect_sorted_rows(job.result(), "snapshots", "view_range") == [
        (1, 0),
        (3, 30),
    ]


def test_poll_records_metrics_and_closes_at_last_category_even_without_new_videos(
    spark, run
):
    reports = []
    categories_df = spark.createDataFrame(arrow_table("categories", CATEGORIES))
    options = {"categories": categories_df, "show": reports.append}
    items = [{"bvid": "A", "play": 1}, {"bvid": "zero"}, {"play": 1}, "no object"]
    job = run(
        collector.NewVideosJob,
        [make_response(1, items), make_response(2, items, rid=2)],
        **options,
    )
    assert published(job) == ["A", "__MARKER__-1"]
    next_poll_response = make_response(
        4, items, rid=2, round_id=2, poll_time=at(minutes=5)
    )
    job = run(
        collector.NewVideosJob, [make_response(3, items), next_poll_response], **options
    )
    assert published(job) == ["A", "__MARKER__-1", "__MARKER__-2"]
    metrics_df = job.polls.read().drop("poll_time")
    assert collect_sorted_rows(metrics_df, *metrics_df.columns) == [
        (1, "games", 2, 1, 1, 0, 2, 1, 2),
        (1, "music", 4, 2, 2, 1, 4, 2, 2),
        (2, "games", 2, 1, 1, 0, 4, 2, 4),
    ]
    assert reports == [
        "round 1 closed: total_raw=2 sent=1\n  music: nonzero=2 zero=1\n  games: nonzero=2 zero=1",
        "round 2 closed: total_raw=1 sent=0\n  games: nonzero=4 zero=2",
    ]


def test_poll_marker_is_deferred_until_pending_items_are_published(spark, run):
    options = {
        "categories": spark.createDataFrame(arrow_table("categories", CATEGORIES))
    }
    next_poll = {"round_id": 2, "poll_time": at(minutes=5), "fetched_at": at(minutes=5)}
    listings = [
        make_response(1, [{"bvid": "A"}], rid=2),
        make_response(2, [{"bvid": "A"}], **next_poll),
    ]
    job = run(collector.EnrichingCollectorJob, listings, [], **options)
    assert published(job) == []
    detail_responses = [
        make_detail(1, "stat", "A", {"view": 7}),
        make_detail(2, "view", "A", {"view": 9}, requested_at=at(minutes=5)),
    ]
    job = run(collector.EnrichingCollectorJob, [], detail_responses, **options)
    assert published(job) == ["A", "__MARKER__-1"]
    job.finish()
    assert published(job) == ["A", "__MARKER__-1", "A", "__MARKER__-2"]
    assert collect_sorted_rows(job.result(), "view_count", "repaired_by") == [
        (7, "stat"),
        (9, "view"),
    ]


def test_pending_items_are_written_once_while_detail_stream_lags(run, tmp_path):
    for entry_id in range(3):
        run(detail_cache.DetailCacheJob, [make_entry(entry_id, {"bvid": "A"})], [])
    files = (tmp_path / "out/_checkpoint/tables/waiting").rglob("*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in files) == 3
