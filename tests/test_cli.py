"""Tests for the command-line interface."""

import inspect
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from tests.building import (
    arrow_table,
    message,
    collect_sorted_rows,
    make_snapshot,
    write_tables,
)
from trendrank import cli
from trendrank.catalog import JOBS, STREAM_JOBS
from trendrank.session import DEFAULT_SPARK_CONF


@pytest.fixture
def main(spark):
    """Yield a CLI runner that uses the test session, and unset the Spark defaults it added on teardown."""
    unset_keys = [
        key for key in DEFAULT_SPARK_CONF if spark.conf.get(key, None) is None
    ]
    yield lambda command: cli.main(command.split())
    for key in unset_keys:
        spark.conf.unset(key)


def test_every_job_parameter_has_a_cli_option():
    parser = cli.build_parser()
    for name, job in JOBS.items():
        options = vars(parser.parse_args(["run", name, "--data", "tables"]))
        job_params = set(inspect.signature(job).parameters) - {"spark", "data_dir"}
        assert job_params - {"scoring", "collecting"} <= set(options), name
    assert set(STREAM_JOBS) <= set(JOBS)


def test_run_applies_cli_options(spark, main, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", video_snapshots=[make_snapshot(1, views=10)]
    )
    main(
        f"run latest_round_leaderboard --data {data_dir} --result {tmp_path}/result "
        "--weights view=3 --decay-lambda 1 --as-of 2024-03-03T21:05+08:00"
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted_rows(result_df, "avg_score") == [
        (pytest.approx(30 / 2.71828),)
    ]


def test_follow_scores_using_wall_clock_time(main, tmp_path, capsys):
    fresh_snapshot = make_snapshot(1, views=20, collect_time=datetime.now(timezone.utc))
    stale_snapshot = make_snapshot(2, round_id=2)
    data_dir = write_tables(
        tmp_path / "in",
        topic_messages=[message(fresh_snapshot), message(stale_snapshot)],
    )
    main(
        f"follow live_trending_consumer --source {data_dir}/topic_* --output {tmp_path}/out "
        "--decay-lambda 0 --once"
    )
    assert "  TOP1 music avg_score=1.0000 sum_delta=20 cnt=1" in capsys.readouterr().out


def test_follow_processes_backlog_in_size_limited_batches(main, tmp_path):
    for seq in (1, 2):
        pq.write_table(
            arrow_table("video_snapshots", [make_snapshot(seq)]),
            tmp_path / f"{seq}.parquet",
        )
    source = tmp_path / "*.parquet"
    output = tmp_path / "out"
    main(
        f"follow stream_deltas --source {source} --output {output} --batch-bytes 1 --once"
    )
    assert len(list(output.glob("deltas/batch=*"))) == 2


def test_invalid_options_fail_fast(main, capsys):
    with pytest.raises(SystemExit):
        main("run latest_round_leaderboard --data nowhere --weights clicks=1")
    assert "weights must name" in capsys.readouterr().err
