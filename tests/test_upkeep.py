"""Tests that table maintenance jobs are safe to rerun."""

import pyarrow.parquet as pq

from tests.building import at, message, collect_sorted_rows, make_snapshot, write_tables
from trendrank import Scoring
from trendrank.plans import rankings, topic, upkeep
from trendrank.schemas import COUNT_COLUMNS, COUNTERS


def test_replaying_earlier_load_does_not_revert_saved_counters(spark, tmp_path):
    saved_counters = [
        {"bvid": bvid, "saved_at": at(), **dict.fromkeys(COUNT_COLUMNS, 1)}
        for bvid in "AK"
    ]
    loads = {
        "first": [make_snapshot(1, "A", 10), make_snapshot(2, "N", 20)],
        "second": [make_snapshot(3, "N", None)],
    }
    for name in ("first", "second", "first"):
        data_dir = write_tables(
            tmp_path / name, saved_counters=saved_counters, video_snapshots=loads[name]
        )
        merged_df = upkeep.upsert_saved_counters(
            spark, data_dir, output=str(tmp_path / "out")
        )
    assert collect_sorted_rows(merged_df, "bvid", "view_count", "outcome") == [
        ("A", 10, "updated"),
        ("K", 1, "kept"),
        ("N", 0, "inserted"),
    ]


def test_compaction_rewrites_only_affected_round_partitions(spark, tmp_path):
    def run_compaction(name, *rows):
        data_dir = write_tables(tmp_path / name, video_snapshots=list(rows))
        return upkeep.compact_round_snapshots(
            spark, data_dir, loads=1, output=str(tmp_path / "out")
        )

    def get_first_round_files(df):
        return [path for path in df.inputFiles() if "round_id=1" in path]

    initial_df = run_compaction(
        "first",
        make_snapshot(1),
        make_snapshot(5, round_id=2),
        make_snapshot(6, "B", round_id=2),
    )
    initial_files = get_first_round_files(initial_df)
    late_rows = [
        make_snapshot(7, round_id=2),
        make_snapshot(8, "B", round_id=2, collect_time=at(hours=1)),
    ]
    for name in ("late", "repeated"):
        merged_df = run_compaction(name, *late_rows)
        assert collect_sorted_rows(merged_df, "round_id", "bvid", "seq") == [
            (1, "A", 1),
            (2, "A", 5),
            (2, "B", 8),
        ]
        assert get_first_round_files(merged_df) == initial_files != []


def test_retention_removes_rows_once_and_reports_them(spark, tmp_path):
    times = [at(days=-2), at(hours=-1, microseconds=-1), None, at(hours=-1), at(days=9)]
    rows = [make_snapshot(seq, collect_time=time) for seq, time in enumerate(times)]
    data_dir = write_tables(tmp_path / "in", video_snapshots=rows)
    output = tmp_path / "out"
    scoring = Scoring(as_of=at(), retention_hours=1)
    for _ in range(2):
        retained_df = upkeep.expire_old_snapshots(
            spark, data_dir, scoring=scoring, output=str(output)
        )
        assert collect_sorted_rows(retained_df, "seq") == [(3,), (4,)]
    runs_df = spark.read.parquet(str(output / "retention_runs"))
    assert collect_sorted_rows(runs_df, "batch", "rows_removed") == [(0, 3), (1, 0)]
    snapshot_files = (output / "snapshots").rglob("*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in snapshot_files) == 2
    assert pq.read_metadata(f"{data_dir}/video_snapshots.parquet").num_rows == 5

    new_rows = [
        make_snapshot(5, collect_time=at()),
        make_snapshot(6, collect_time=at(days=-2)),
    ]
    updated_data_dir = write_tables(tmp_path / "grown", video_snapshots=rows + new_rows)
    retained_df = upkeep.expire_old_snapshots(
        spark, updated_data_dir, scoring=scoring, output=str(output)
    )
    assert collect_sorted_rows(retained_df, "seq") == [(3,), (4,), (5,)]
    latest_run = spark.read.parquet(str(output / "retention_runs/batch=2")).first()
    assert latest_run.unneeded_folders == [
        f"{output}/snapshots/batch=1/collect_day=2024-03-03"
    ]
    all_files = (output / "snapshots").rglob("*.parquet")
    active_files = (
        path
        for path in all_files
        if str(path.parent) not in latest_run.unneeded_folders
    )
    assert sum(pq.read_metadata(path).num_rows for path in active_files) == 3


def test_archive_deduplicates_offsets_and_keeps_malformed_payloads(spark, tmp_path):
    malformed_message = message(make_snapshot(2)) | {"payload": "ping"}
    loads = {
        "first": [malformed_message, message(make_snapshot(3))],
        "overlapping": [
            message(make_snapshot(1)),
            malformed_message,
            message(make_snapshot(4)),
        ],
        "empty": [],
    }
    for name, messages in loads.items():
        data_dir = write_tables(tmp_path / name, topic_messages=messages)
        topic.archive_topic_messages(spark, data_dir, output=str(tmp_path))
    archive_df = spark.read.parquet(str(tmp_path / "archive"))
    assert collect_sorted_rows(archive_df, "seq", "payload") == [
        (1, None),
        (2, "ping"),
        (3, None),
        (4, None),
    ]


def test_rerunning_one_profile_replaces_only_its_rows(spark, tmp_path):
    weights = {f"{counter}_weight": 1.0 for counter in COUNTERS}
    profiles = [
        {"profile_name": name, "decay_lambda": 0.0, **weights}
        for name in ("a/b", "a_b")
    ]
    for views, selected_profile in [(10, None), (99, "a/b")]:
        rows = [make_snapshot(1, "A", views)]
        data_dir = write_tables(
            tmp_path / str(views), score_profiles=profiles, video_snapshots=rows
        )
        leaderboards_df = rankings.profile_leaderboards(
            spark, data_dir, profile=selected_profile, output=str(tmp_path)
        )
    assert collect_sorted_rows(leaderboards_df, "profile_name", "avg_score") == [
        ("a/b", 99.0),
        ("a_b", 10.0),
    ]


def test_leaderboards_support_many_profiles(spark, tmp_path):
    base_profile = {"decay_lambda": 0.0} | {
        f"{counter}_weight": 1.0 for counter in COUNTERS
    }
    profiles = [
        base_profile | {"profile_name": f"p{n}", "view_weight": float(n)}
        for n in range(20)
    ]
    data_dir = write_tables(
        tmp_path, score_profiles=profiles, video_snapshots=[make_snapshot(1, "A", 10)]
    )
    leaderboards_df = rankings.profile_leaderboards(spark, data_dir)
    assert collect_sorted_rows(leaderboards_df, "avg_score") == [
        (10.0 * n,) for n in range(20)
    ]
