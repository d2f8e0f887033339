"""Test scoring against hand-calculated results for two rounds."""

from dataclasses import replace
from datetime import datetime

import pytest

from tests.building import at, message, collect_sorted_rows, make_snapshot, write_tables
from trendrank import Scoring
from trendrank.plans import rankings, topic, trending
from trendrank.schemas import COUNT_COLUMNS, COUNTERS
from trendrank.sources.tables import load
from trendrank.streaming.consumer import live_trending_consumer

TWO_HOURS_LATER = Scoring(as_of=at(hours=2, minutes=10))
DECAY = 0.9048374789


def make_scoring_snapshot(seq, round_id, bvid, category, *counts, **overrides):
    counters = dict(zip(COUNT_COLUMNS, counts))
    return (
        make_snapshot(seq, bvid, round_id=round_id, category=category, **counters)
        | overrides
    )


HISTORY = [
    make_scoring_snapshot(1, 1, "A", "音乐", 1000, 100, 10, 20, 5, 3, 2),
    make_scoring_snapshot(2, 1, "B", "音乐", 500, 50),
    make_scoring_snapshot(3, 1, "C", "游戏", 2000, 200),
    make_scoring_snapshot(4, 1, "__MARKER__-1", "__MARKER__"),
    make_scoring_snapshot(
        5, 2, "A", "音乐", 1200, 110, 15, 22, 15, 13, 7, title="🎐" * 41
    ),
    make_scoring_snapshot(6, 2, "B", "音乐", 500, 40, None, title=None),
    make_scoring_snapshot(7, 2, "C", "游戏", 2400, 200),
    make_scoring_snapshot(8, 2, "D", "游戏", 100, 15),
    make_scoring_snapshot(9, 2, "A", "游戏", 1200, 110, 15, 22, 15, 13, 7),
    make_scoring_snapshot(10, 2, "E", "游戏", 20),
    make_scoring_snapshot(11, 2, "F", "游戏", 9000, collect_time=at(hours=-30)),
    make_scoring_snapshot(12, 2, "G", None, 9000),
    make_scoring_snapshot(13, 2, "H", "游戏", 9000, collect_time=None),
    make_scoring_snapshot(14, 3, "__MARKER__-3", "__MARKER__"),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    single_trigger_messages = [
        message(row | {"arrived_at": at(hours=2, minutes=9)}) for row in HISTORY
    ]
    data_dir = tmp_path_factory.mktemp("history")
    return write_tables(
        data_dir, video_snapshots=HISTORY, topic_messages=single_trigger_messages
    )


def test_categories_are_ranked_by_mean_decayed_growth(spark, tables):
    leaderboard_df = trending.latest_round_leaderboard(
        spark, tables, scoring=TWO_HOURS_LATER
    )
    assert collect_sorted_rows(
        leaderboard_df, "place", "category", "avg_score", "sum_delta", "cnt"
    ) == [
        (1, "音乐", pytest.approx((59 - 10) / 2 * DECAY), 232, 2),
        (2, "游戏", pytest.approx((20 + 20 + 0 + 1) / 4 * DECAY), 535, 4),
    ]


def test_weights_decay_retention_and_top_n_are_configurable(spark, tables):
    views_only = dict.fromkeys(COUNTERS, 0.0) | {"view": 1.0}
    overrides = {
        "weights": views_only,
        "decay_lambda": 0,
        "retention_hours": 48,
        "top_n": 1,
    }
    scoring = replace(TWO_HOURS_LATER, **overrides)
    top_videos_df = trending.latest_round_top_videos(spark, tables, scoring=scoring)
    assert collect_sorted_rows(top_videos_df, "bvid", "score") == [
        ("A", 200.0),
        ("F", 9000.0),
    ]


def test_report_is_written_in_order(spark, tables, tmp_path):
    trending.trending_report_lines(
        spark, tables, scoring=TWO_HOURS_LATER, output=str(tmp_path)
    )
    (report_path,) = tmp_path.glob("reports/run=1/part-*")
    assert report_path.read_text("utf-8").splitlines() == [
        "[轮次2] 分类分数对比:",
        "  TOP1 音乐 avg_score=22.1685 sum_delta=232 cnt=2",
        "  TOP2 游戏 avg_score=9.2746 sum_delta=535 cnt=4",
        "[轮次2] 每个分区 Top3 视频:",
        "  分类: 游戏",
        "    #1 bvid=C title=title of C score=18.0967",
        "    #2 bvid=D title=title of D score=18.0967",
        "    #3 bvid=E title=title of E score=0.9048",
        "  分类: 音乐",
        f"    #1 bvid=A title={'🎐' * 40} score=53.3854",
        "    #2 bvid=B title= score=-9.0484",
    ]


def test_trigger_with_two_rounds_ignores_earlier_round(spark, tables, tmp_path):
    leaderboard_df = topic.replay_consumer_triggers(spark, tables, output=str(tmp_path))
    assert collect_sorted_rows(
        leaderboard_df, "place", "category", "avg_score", "sum_delta", "cnt"
    ) == [
        (1, "音乐", pytest.approx(143.9596, abs=1e-4), 1922, 2),
        (2, "游戏", pytest.approx(77.1374, abs=1e-4), 2735, 4),
    ]
    top_videos_df = load(spark, str(tmp_path / "top_videos")).filter(
        "category = '游戏'"
    )
    assert collect_sorted_rows(top_videos_df, "rn", "bvid") == [
        (1, "C"),
        (2, "D"),
        (3, "E"),
    ]


def test_live_consumer_prints_latest_round_of_each_batch(spark, tables, capsys):
    rankings_df = live_trending_consumer(spark, tables, loads=1)
    assert collect_sorted_rows(
        rankings_df.filter("rn = 1"), "place", "round_id", "sum_delta", "bvid"
    ) == [
        (1, 2, 1922, "A"),
        (2, 2, 2735, "C"),
    ]
    stdout_lines = capsys.readouterr().out.splitlines()
    assert stdout_lines[:3:2] == [
        "[批次0] batch_df.count=14",
        "[批次0] 处理 round_id=2 数据量=6",
    ]
    assert stdout_lines[3] == "[轮次2] 分类分数对比:" and len(stdout_lines[3:]) == 11


def test_growth_beyond_int64_stays_exact_without_overflow_errors(spark, tmp_path):
    max_int64 = 2**63 - 1
    rows = [
        make_scoring_snapshot(1, 1, "A", "cancels", max_int64, max_int64),
        make_scoring_snapshot(2, 1, "A", "cancels", 20, 1),
        make_scoring_snapshot(3, 1, "B", "too large", max_int64, max_int64),
    ]
    data_dir = write_tables(tmp_path, video_snapshots=rows)
    growth_rows = collect_sorted_rows(
        rankings.category_momentum(spark, data_dir), "category", "avg_growth"
    )
    assert growth_rows == [
        ("cancels", 1.0),
        ("too large", pytest.approx(1.05 * max_int64)),
    ]
    leaderboard_rows = collect_sorted_rows(
        trending.latest_round_leaderboard(spark, data_dir), "category", "sum_delta"
    )
    assert leaderboard_rows == [("cancels", 21), ("too large", None)]


@pytest.mark.parametrize("weight", [1 / 3, 1e-07, 2.5e10, -4])
def test_weights_of_any_magnitude_are_applied(spark, tmp_path, weight):
    data_dir = write_tables(
        tmp_path, video_snapshots=[make_scoring_snapshot(1, 1, "A", "music", 3, 2)]
    )
    scoring = Scoring(weights=Scoring().weights | {"view": weight}, as_of=at(minutes=5))
    video = rankings.half_life_video_heat(spark, data_dir, scoring=scoring).first()
    assert [video.total_growth, video.heat] == pytest.approx(
        [3 * weight + 2] * 2, rel=1e-9
    )


@pytest.mark.parametrize(
    "changes",
    [{"weights": {"view": 1.0}}, {"as_of": datetime(2024, 3, 4)}, {"top_n": 0}],
)
def test_invalid_settings_raise_value_error(changes):
    with pytest.raises(ValueError):
        Scoring(**changes)
