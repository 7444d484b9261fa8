"""Tests for the quality classifier: components, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pytest

from orderlake.llm import quality, queries
from orderlake.llm.text_statistics import STATISTICS, compute_statistics
from tests.compare import collect_by_key, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_id_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.shop import frame
from tests.test_models import compute_roc_auc


def make_labels(spark, rows):
    return with_conflicting_columns(frame(spark, "doc_id long, quality int", rows))


def generate_low_quality_text(seed: int) -> str:
    """Generate test prose that is intentionally corrupted with symbols."""
    return generate_prose(seed, 80).replace(" ", "$$$ ")


def test_computes_statistics_for_short_text():
    actual = compute_statistics(b"Buy now!\nBuy now!\n\nbuy 2 $\n")
    expected = {
        "upper_case": 2 / 27,
        "symbols": 3 / 27,
        "commonest_word": 2 / 7,
        "repeated_words": 3 / 7,
        "repeated_word_pairs": 2 / 7,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    feature_map = quality.FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(size=(3, 20_000)) / 2
    )
    features = feature_map(points)[:, :-1]
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 8)
    assert features @ features.T == pytest.approx(kernel, abs=0.02)


def test_calibration_pools_bins_that_violate_monotonicity():
    bins = np.array([[2, 0, 0], [0, 0, 0], [1, 1, 1], [3, 6, 1], [2, 6, 2]], float)
    knots, probabilities = quality.isotonic_curve(bins)
    assert knots.tolist() == [0, 0, 1, 2, 3, 3]
    assert probabilities == pytest.approx([0, 0, 0.5, 0.5, 1, 1], abs=quality.TILT)
    assert (np.diff(probabilities) > 0).all()


def test_distributed_fit_matches_direct_solve_and_learns_noisy_nonlinear_boundary(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "EXAMPLES_PER_TASK", 1000)
    rng = np.random.default_rng(1)
    points = np.zeros((8000, len(STATISTICS)))
    points[:, :2] = rng.normal(size=(8000, 2))
    true_probabilities = np.where(np.square(points).sum(axis=1) < 1.4, 0.8, 0.1)
    labels = (rng.random(6000) < true_probabilities[:6000]).astype(int)
    statistics_df = frame(
        spark, "doc_id long, statistics array<double>", enumerate(points.tolist())
    )
    labels_df = make_labels(spark, enumerate(labels.tolist()))
    model = quality.fit_quality(
        statistics_df.repartition(5), labels_df, bandwidth=1, ridge=1
    )

    features = model.features(points[:6000])
    penalty = np.diag([1.0] * (model.features.size - 1) + [0])
    expected_weights = np.linalg.solve(
        features.T @ features + penalty, features.T @ labels
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)
    assert (
        np.abs(model.predict(points[6000:]) - true_probabilities[6000:]).mean() < 0.05
    )


def test_drops_low_quality_documents_and_scores_edge_case_rows(spark):
    texts = [
        generate_prose(n, 80) if n % 4 else generate_low_quality_text(n)
        for n in range(300)
    ]
    docs = make_documents(
        spark, [*texts, texts[1], generate_prose(0, 500_000), *EDGE_CASE_TEXTS]
    )
    rows = [(n, int(n % 4 > 0)) for n in range(200)]
    labels = make_labels(spark, [*rows, *rows[:9], (201, None), (None, 0), (9999, 0)])

    scores = collect_by_key(quality.quality_scores(docs, labels), "doc_id", "score")
    assert len(scores) == docs.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (scores[300], scores[302]) == (scores[1], scores[303])
    filtered_df = quality.drop_low_quality(docs, labels, 0.3)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df.filter("doc_id < 300"), "doc_id") == [
        (n,) for n in range(300) if n % 4
    ]


@pytest.mark.parametrize("rows, score", [([], 0.5), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_handles_insufficient_labels_edge_case_ids_and_empty_input(spark, rows, score):
    labels = make_labels(spark, rows)
    assert values(
        quality.quality_scores(make_edge_case_id_documents(spark, "text"), labels)
    ) == [(1, score)]
    assert (
        values(
            quality.quality_scores(make_documents(spark, []), labels), "doc_id", "score"
        )
        == []
    )


def test_query_is_accurate_on_held_out_labels_without_leakage(
    spark, data_dir, tmp_path
):
    predictions = collect_by_key(
        queries.quality_classifier(spark, data_dir), "doc_id", "held_out", "score"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % n) % 5 == 0)
        for n, (held_out, _) in predictions.items()
    )
    labels = collect_by_key(
        queries.read_table(spark, data_dir, "labels"), "doc_id", "quality"
    )
    held_out_pairs = [
        (bool(label), predictions[n][1])
        for n, label in labels.items()
        if predictions[n][0]
    ]
    assert compute_roc_auc(held_out_pairs) > 0.97
    assert np.mean([label == (score >= 0.3) for label, score in held_out_pairs]) > 0.95

    flipped_labels = [
        (n, 1 - label if predictions[n][0] else label) for n, label in labels.items()
    ]
    frame(spark, "doc_id long, quality int", flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts = queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    texts.write.parquet(f"{tmp_path}/documents.parquet")
    rerun_scores = collect_by_key(
        queries.quality_classifier(spark, str(tmp_path)), "doc_id", "score"
    )
    assert rerun_scores == pytest.approx(
        {n: score for n, (_, score) in predictions.items()}, abs=1e-6
    )
