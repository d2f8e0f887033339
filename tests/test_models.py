"""Test models against closed-form solutions, synthetic ground truth and held-out rounds."""

import math
import random

import numpy as np
import pytest

from tests.building import at, collect_sorted_rows, make_snapshot, write_tables
from tests.comparing import assert_same_table, run_sql
from trendrank.models import engagement, fitted_settings, forecasts
from trendrank.plans.common_sql import (
    LATEST_CTE,
    IS_RETAINED,
    SCORED_CTE,
    STEPS_CTE,
    format_per_counter,
    leaderboard_sql,
)
from trendrank.schemas import COUNTERS
from trendrank.sources.tables import load

HOLDOUT_SQL = f"""
WITH {STEPS_CTE}, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY round_id, category ORDER BY view_gain DESC, bvid) <= 3
        AS is_top
    FROM steps)
SELECT b.bvid, b.round_id, greatest(b.view_gain, 0) AS actual_gain,
    greatest(a.view_gain, 0) AS previous_gain, a.view_gain AS signed_gain, b.is_top
FROM steps a JOIN ranked b ON a.bvid = b.bvid AND a.round_id + 1 = b.round_id
WHERE b.collect_time >= TIMESTAMPTZ '{{cutoff}}' ORDER BY b.bvid, b.round_id"""


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


def collect_with_ground_truth(
    result_df, data_dir, columns, cutoff=forecasts.DEFAULT_TRAIN_BEFORE
):
    ground_truth = run_sql(HOLDOUT_SQL.format(cutoff=cutoff), data_dir).to_pandas()
    predictions = result_df.orderBy("bvid", "round_id").toArrow().to_pandas()
    shared_columns = ["bvid", "round_id", *columns]
    assert (
        len(ground_truth) > 0
        and predictions[shared_columns].values.tolist()
        == ground_truth[shared_columns].values.tolist()
    )
    return predictions, ground_truth


def auc(scores, is_top):
    margins = scores[is_top].to_numpy()[:, None] - scores[~is_top].to_numpy()
    return (np.sign(margins).mean() + 1) / 2


def test_ridge_weights_match_least_squares(spark, odd):
    examples = run_sql(
        f"""WITH {STEPS_CTE} SELECT {format_per_counter("a.{c}_gain")}, b.view_gain AS target
        FROM steps a JOIN steps b ON a.bvid = b.bvid AND a.round_id + 1 = b.round_id""",
        odd,
    )
    log_gains = np.log1p(examples.to_pandas().to_numpy().clip(min=0))
    design_matrix = np.vstack(
        [np.insert(log_gains[:, :-1], 0, 1, axis=1), np.eye(8)[1:]]
    )
    coefficients = np.linalg.lstsq(
        design_matrix, np.append(log_gains[:, -1], np.zeros(7))
    )[0]
    assert [
        tuple(row)
        for row in fitted_settings.fit_engagement_weights(spark, odd).collect()
    ] == [
        (term, pytest.approx(value), len(log_gains))
        for term, value in zip(["intercept", *COUNTERS], coefficients)
    ]


def test_recovers_known_decay_rate(spark, tmp_path):
    rows = []
    for bvid, scale, age_hours in [
        ("young and small", 1e7, 2),
        ("old and large", 1e12, 40),
    ]:
        published_at = at(hours=8 - age_hours).replace(tzinfo=None)
        views = 0
        for round_id in range(1, 12):
            views += round(scale * math.exp(-0.2 * (age_hours + round_id / 12)))
            rows.append(
                make_snapshot(len(rows), bvid, views, round_id, pubdate=published_at)
            )
    decay_rates_df = fitted_settings.fit_decay_rates(
        spark, write_tables(tmp_path, video_snapshots=rows)
    )
    assert decay_rates_df.first().decay_lambda == pytest.approx(0.2, rel=1e-4)


def test_forecast_beats_previous_gain_baseline(spark, sample, tmp_path):
    result_df = forecasts.forecast_view_growth(spark, sample, output=str(tmp_path))
    predictions, _ = collect_with_ground_truth(
        result_df, sample, ["actual_gain", "previous_gain"]
    )
    model_rmsle, baseline_rmsle = (
        np.sqrt(
            np.mean(
                (np.log1p(predictions[column]) - np.log1p(predictions.actual_gain)) ** 2
            )
        )
        for column in ("predicted_gain", "previous_gain")
    )
    assert model_rmsle <= 0.97 * baseline_rmsle
    reported_metrics = load(spark, str(tmp_path / "forecast_error")).first()
    assert tuple(reported_metrics) == pytest.approx(
        (len(predictions), model_rmsle, baseline_rmsle)
    )


def test_top_video_auc_beats_previous_gain_baseline(spark, sample, tmp_path):
    result_df = forecasts.predict_next_top_videos(spark, sample, output=str(tmp_path))
    predictions, ground_truth = collect_with_ground_truth(result_df, sample, ["is_top"])
    scores_by_ranker = {
        "model": predictions.chance,
        "baseline": ground_truth.signed_gain,
    }
    auc_by_ranker = {
        name: auc(scores, predictions.is_top)
        for name, scores in scores_by_ranker.items()
    }
    assert (
        auc_by_ranker["model"] > auc_by_ranker["baseline"]
        and predictions.chance.between(0, 1).all()
    )
    assert dict(
        load(spark, str(tmp_path / "ranking_quality")).collect()
    ) == pytest.approx(auc_by_ranker)


@pytest.mark.parametrize(
    "cutoff", [at(days=-9), at(hours=-12, minutes=20)], ids=["unfit", "fit"]
)
def test_forecasts_handle_edge_case_rows(spark, odd, cutoff):
    gains_df = forecasts.forecast_view_growth(spark, odd, train_before=cutoff)
    predictions, _ = collect_with_ground_truth(
        gains_df, odd, ["actual_gain", "previous_gain"], cutoff
    )
    assert predictions.predicted_gain.between(0, 2.0**63).all()
    probabilities_df = forecasts.predict_next_top_videos(
        spark, odd, train_before=cutoff
    )
    predictions, _ = collect_with_ground_truth(
        probabilities_df, odd, ["is_top"], cutoff
    )
    assert predictions.chance.between(0, 1).all()


@pytest.mark.parametrize(
    "job, column",
    [
        (forecasts.forecast_view_growth, "predicted_gain"),
        (forecasts.predict_next_top_videos, "chance"),
    ],
)
def test_forecast_has_no_target_leakage(spark, tmp_path, job, column):
    def run_forecast(name, last_round_spikes):
        rng, rows = random.Random(7), []
        for video in range(6):
            views = 0
            for round_id in range(1, 9):
                views += (
                    rng.randrange(50 * (video + 1))
                    + (round_id == 8) * last_round_spikes[video]
                )
                rows.append(make_snapshot(len(rows), str(video), views, round_id))
        data_dir = write_tables(tmp_path / name, video_snapshots=rows)
        return dict(
            collect_sorted_rows(
                job(spark, data_dir, train_before=at(minutes=40)), "bvid", column
            )
        )

    baseline = run_forecast("calm", [0] * 6)
    assert len(baseline) == 6 and run_forecast(
        "upset", [9000, 8000, 0, 0, 0, 0]
    ) == pytest.approx(baseline)


@pytest.mark.parametrize("source", ["sample", "odd"])
def test_clusters_are_compact_and_converged(spark, request, source):
    data_dir = request.getfixturevalue(source)
    assignments = (
        engagement.cluster_engagement_mix(spark, data_dir).toArrow().to_pandas()
    )
    latest = (
        run_sql(f"WITH {LATEST_CTE} SELECT * FROM latest", data_dir)
        .to_pandas()
        .set_index("bvid")
    )
    counts = latest[[f"{name}_count" for name in engagement.INTERACTIONS]]
    totals = counts.sum(axis=1)
    assert (
        dict(zip(assignments.bvid, assignments.interactions))
        == totals[totals >= 100].to_dict()
    )

    points = counts.div(totals, axis=0).loc[assignments.bvid].to_numpy()
    labels = assignments.cluster_id
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize("mixes", [1, 3, 6])
def test_rare_engagement_mixes_form_clusters_in_imbalanced_data(spark, tmp_path, mixes):
    coin_counts = [0] * 300 + list(range(mixes))
    rows = [
        make_snapshot(n, str(n), like_count=100, coin_count=coins)
        for n, coins in enumerate(coin_counts)
    ]
    data_dir = write_tables(tmp_path, video_snapshots=rows)
    assignments_df = engagement.cluster_engagement_mix(spark, data_dir)
    assert {row.cluster_id for row in assignments_df.collect()} == set(
        range(min(mixes, 5))
    )


def test_inflated_likes_and_views_are_flagged_and_excluded_from_leaderboard(
    spark, tmp_path
):
    rng = random.Random(11)
    growth_rates = {
        f"honest {n}": (view_rate := 40 * n, view_rate * rng.uniform(0.08, 0.12))
        for n in range(60)
    }
    growth_rates |= {"viral": (500_000, 50_000), "tiny": (1, 1)}
    growth_rates |= {"bought likes": (1_000, 1_500), "bought views": (90_000, 30)}
    rows = [
        make_snapshot(
            100 * round_id + n,
            bvid,
            views * round_id,
            round_id=round_id,
            like_count=int(likes * round_id),
        )
        for n, (bvid, (views, likes)) in enumerate(growth_rates.items())
        for round_id in range(1, 5)
    ]
    data_dir = write_tables(tmp_path, video_snapshots=rows)
    screening_df = engagement.detect_inflated_engagement(spark, data_dir)
    assert screening_df.count() == len(growth_rates)
    assert collect_sorted_rows(screening_df.where("flagged"), "bvid", "reason") == [
        ("bought likes", "excess_interactions"),
        ("bought views", "hollow_views"),
    ]
    leaderboard_df = engagement.screened_leaderboard(spark, data_dir)
    assert collect_sorted_rows(leaderboard_df, "round_id", "cnt") == [
        (n, len(growth_rates) - 2) for n in range(1, 5)
    ]


def test_screening_excludes_exactly_the_flagged_videos_on_edge_case_rows(spark, odd):
    screening_df = engagement.detect_inflated_engagement(spark, odd, threshold=0.5)
    gains_sql = "SELECT bvid, count(*) AS steps, greatest(sum(view_gain), 0)::BIGINT AS view_gain"
    expected = run_sql(f"WITH {STEPS_CTE} {gains_sql} FROM steps GROUP BY bvid", odd)
    assert_same_table(screening_df.select(*expected.column_names).toArrow(), expected)

    flagged_bvids = [row.bvid for row in screening_df.where("flagged").collect()]
    assert 0 < len(flagged_bvids) < expected.num_rows
    unflagged_sql = f"(SELECT * FROM scored WHERE {IS_RETAINED} AND NOT list_contains({flagged_bvids}, bvid))"
    leaderboard_df = engagement.screened_leaderboard(spark, odd, threshold=0.5)
    assert_same_table(
        leaderboard_df.toArrow(),
        run_sql(f"WITH {SCORED_CTE} {leaderboard_sql(unflagged_sql)}", odd),
    )
