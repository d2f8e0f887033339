import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    make_text,
    with_conflicting_columns,
    write_corpus,
)
from trendrank.llm.calibration import Calibration, fit_calibration
from trendrank.llm.quality_classifier import (
    STATISTICS,
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    kernel_quality_scores,
)

# Every third text is deliberately corrupted to provide low-quality examples.
LABELS = [(i, int(i % 3 > 0)) for i in range(90)]
DOCUMENTS = [
    (i, make_text(40 + i, i).replace(" ", " " if label else "$$ "))
    for i, label in LABELS
]


def scores(spark, folder, **tables):
    folder.mkdir()
    rows = kernel_quality_scores(spark, write_corpus(folder, **tables)).collect()
    return [
        row.score for row in sorted(rows, key=lambda row: (str(row.doc_id), row.score))
    ]


def test_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, len(STATISTICS)))
    feature_map = FourierFeatures(0, 1, rng.normal(0, 1 / 4, (len(STATISTICS), 4000)))
    features = feature_map(pa.record_batch(dict(zip(STATISTICS, points.T))))[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert np.abs(features @ features.T - np.exp(-squared_distances / 32)).max() < 0.05


def test_statistics_match_hand_computed_values(spark):
    docs = with_conflicting_columns(
        create_df(spark, [(1, "Ab 1\nab #\nab #"), (2, None), (3, "")])
    )
    text_row, *empty_rows = sorted(document_statistics(docs).collect())
    expected_ratios = dict(
        capitals=1 / 14, symbols=2 / 14, repeated_words=3 / 6, top_word=2 / 6
    )
    for name, ratio in (
        expected_ratios | {"repeated_lines": 1 / 3, "repeated_phrases": 0}
    ).items():
        assert text_row[name] ** 2 == pytest.approx(ratio)
    assert {value for row in empty_rows for value in row[1:]} == {0.0}


def test_aggregated_normal_equations_match_direct_ridge_solution(spark):
    stats_df = document_statistics(create_df(spark, DOCUMENTS).repartition(3))
    model = fit_quality_model(
        stats_df, create_df(spark, LABELS, "doc_id bigint, quality int")
    )
    features = model.features(stats_df.orderBy("doc_id").toArrow())
    augmented_features = np.vstack([features, np.sqrt(0.1) * np.eye(features.shape[1])])
    targets = np.append([label for _, label in LABELS], np.zeros(features.shape[1]))
    assert model.weights == pytest.approx(
        np.linalg.lstsq(augmented_features, targets)[0], abs=1e-8
    )


def test_held_out_predictions_on_sample_data_are_accurate_and_calibrated(
    spark, data_root
):
    folder = data_root / "sf0.1"
    scored = kernel_quality_scores(spark, str(folder)).filter("held_out").toArrow()
    rows = scored.join(
        pq.read_table(folder / "labels.parquet"), "doc_id", join_type="inner"
    )
    quality, predicted, score = map(
        np.array, rows.select(["quality", "predicted", "score"])
    )
    assert min(np.mean(predicted[quality == label] == label) for label in (0, 1)) > 0.97
    assert np.mean((score - quality) ** 2) < 0.005


def test_held_out_and_edge_case_labels_do_not_affect_scores(spark, tmp_path):
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(b"%d" % doc_id) % 3 == 1))
        for doc_id, label in LABELS
    ]
    edge_case_labels = [
        *flipped_labels,
        *flipped_labels[:20],
        (None, 0),
        (5, None),
        (777, 0),
    ]
    docs = DOCUMENTS + EDGE_CASE_DOCUMENTS
    baseline_scores = scores(spark, tmp_path / "plain", documents=docs, labels=LABELS)
    perturbed_scores = scores(
        spark, tmp_path / "odd", documents=docs, labels=edge_case_labels
    )
    assert perturbed_scores == pytest.approx(baseline_scores, abs=1e-5)
    assert len(baseline_scores) == len(docs) and all(
        0 <= score <= 1 for score in baseline_scores
    )


def test_handles_single_class_no_labels_and_no_documents(spark, tmp_path):
    positive_labels = [(doc_id, 1) for doc_id, _ in LABELS]
    assert set(
        scores(spark, tmp_path / "one", documents=DOCUMENTS, labels=positive_labels)
    ) == {1.0}
    assert set(scores(spark, tmp_path / "none", documents=DOCUMENTS)) == {0.5}
    assert scores(spark, tmp_path / "empty", labels=LABELS) == []


def test_calibration_pools_adjacent_violators_and_finds_thresholds(spark):
    rows = [(0.0, 0.0), (1.0, 1.0), (2.0, 0.0), (3.0, 1.0)]
    calibration = fit_calibration(create_df(spark, rows, "score double, label double"))
    assert list(calibration(np.array([-5, 1, 2, 2.5, 9]))) == [0, 0.5, 0.5, 0.75, 1]
    assert [
        calibration.threshold(probability) for probability in (0.25, 0.5, 0.75)
    ] == [0.5, 1.0, 2.5]
    assert Calibration((0.0,), (0.5,)).threshold(0.6) == np.inf
