"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random Features for
Large-Scale Kernel Machines", 2007), which reduces training to a fixed-size linear system. Its
normal equations are summed per partition over all labelled documents. The sums are kept per fold,
so every document gets an out-of-fold score. Those scores are calibrated by isotonic regression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, pmod, stddev_pop, xxhash64

from orderlake.llm.arrays import matrix
from orderlake.llm.batches import map_batches, sum_batches
from orderlake.llm.corpus import settle, exclude_documents
from orderlake.llm.text_statistics import STATISTICS, text_statistics

N_FOLDS = 4
# Keep partitions large enough that their partial sums are smaller than their input.
EXAMPLES_PER_TASK = 250_000
# Standardised statistics are clipped to this many standard deviations.
MAX_Z_SCORE = 5.0
# Slope added to the calibration curve so that documents on a flat segment can still be ranked.
TILT = 0.01
# Bin edges for calibrating ridge scores; the two outer bins are unbounded.
_SCORE_EDGES = np.linspace(-0.5, 1.5, 2001)


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner product approximates a Gaussian kernel on standardised statistics."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return cosine and sine features for each frequency, followed by an intercept column."""
        z_scores = ((statistics - self.mean) / self.deviation).clip(
            -MAX_Z_SCORE, MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        features = np.hstack((np.cos(angles), np.sin(angles))) / math.sqrt(
            angles.shape[1]
        )
        return np.hstack((features, np.ones((len(features), 1))))


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        )

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, rounded so that identical texts tie across batches."""
        return map_batches(
            statistics,
            lambda batch: (
                batch["doc_id"],
                self.predict(matrix(batch["statistics"])).round(8),
            ),
            "doc_id long, score double",
        )


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on labelled documents; return ``doc_id`` and ``score``, the probability of quality 1.

    See ``fit_quality`` for label handling. Scores depend only on the full text, so identical texts
    tie. Null text is treated as empty text, which is scored like any other.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest text.
    Other columns are ignored, and empty input returns no rows.
    """
    statistics = settle(text_statistics(docs))
    return fit_quality(statistics, labels).score(statistics)


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """Return all columns of the documents whose ``quality_scores`` are at least ``threshold``."""
    return exclude_documents(
        docs, quality_scores(docs, labels).filter(col("score") < threshold)
    )


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 128,
    bandwidth: float = 6.0,
    ridge: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit on every document that has ``text_statistics`` and a ``quality`` of 0 or 1 in ``labels``.

    Null labels are ignored and multiple labels per document are averaged. If there is only one
    class, the model always predicts it. With no labels, it always predicts 0.5.
    """
    targets = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    # Assign duplicate texts to the same fold to prevent leakage between folds.
    fold = pmod(xxhash64("statistics"), lit(N_FOLDS)).alias("fold")
    examples = settle(
        statistics.join(targets, "doc_id").select("statistics", "label", fold)
    )
    examples = examples.coalesce(
        max(1, math.ceil(examples.count() / EXAMPLES_PER_TASK))
    )

    frequencies = np.random.default_rng(seed).normal(
        size=(len(STATISTICS), n_frequencies)
    )
    features = FourierFeatures(*_moments(examples), frequencies / bandwidth)
    fold_equations = _normal_equations(examples, features)
    total_equations = fold_equations.sum(axis=0)
    fold_weights = np.array(
        [_solve(total_equations - held_out, ridge) for held_out in fold_equations]
    )
    curve = isotonic_curve(_score_bins(examples, features, fold_weights))
    return QualityModel(features, _solve(total_equations, ridge), *curve)


def isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm; return pool endpoints and their probabilities.

    Each row of ``bins`` holds a count, a score sum and a label sum, ordered by ascending score.
    """
    counts, scores, labels = (
        bins[bins[:, 0] > 0] if bins.any() else np.array([[1, 0, 0.5]])
    ).T
    pools: list[_Pool] = []
    for pool in map(_Pool, scores / counts, scores / counts, counts, labels / counts):
        while pools and pools[-1].mean >= pool.mean:
            pool = pools.pop().joined(pool)
        pools.append(pool)
    knots = np.array([pool[:2] for pool in pools]).ravel()
    steps = np.repeat([pool.mean for pool in pools], 2)
    return knots, steps + TILT * (np.linspace(steps[0], steps[-1], len(steps)) - steps)


class _Pool(NamedTuple):
    lowest: float
    highest: float
    size: float
    mean: float

    def joined(self, next_pool: _Pool) -> _Pool:
        size = self.size + next_pool.size
        mean = (self.size * self.mean + next_pool.size * next_pool.mean) / size
        return _Pool(self.lowest, next_pool.highest, size, mean)


def _moments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    moments = examples.agg(array(*map(avg, columns)), array(*map(stddev_pop, columns)))
    mean, stddev = np.nan_to_num(np.array(moments.first(), float))
    return mean, np.where(stddev > 1e-6, stddev, 1.0)


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Return each fold's normal equations as the augmented matrix ``[X.T @ X | X.T @ y]``."""

    def compute_equations(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.column_stack((features(matrix(batch["statistics"])), batch["label"]))
        folds = (rows[batch["fold"].to_numpy() == fold] for fold in range(N_FOLDS))
        return np.array([(fold_rows.T @ fold_rows)[:-1] for fold_rows in folds])

    return sum_batches(
        examples, compute_equations, (N_FOLDS, features.size, features.size + 1)
    )


def _solve(equations: np.ndarray, ridge: float) -> np.ndarray:
    penalties = np.append(np.full(len(equations) - 1, ridge), 1e-9)
    return np.linalg.solve(equations[:, :-1] + np.diag(penalties), equations[:, -1])


def _score_bins(
    examples: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> np.ndarray:
    """Aggregate the examples' out-of-fold scores into bins for ``isotonic_curve``."""
    n_bins = len(_SCORE_EDGES) + 1

    def aggregate_bins(batch: pa.RecordBatch) -> np.ndarray:
        fold_weights = weights[batch["fold"].to_numpy()]
        scores = (features(matrix(batch["statistics"])) * fold_weights).sum(axis=1)
        bins = _SCORE_EDGES.searchsorted(scores)
        summands = (None, scores, batch["label"].to_numpy())
        return np.column_stack(
            [np.bincount(bins, values, n_bins) for values in summands]
        )

    return sum_batches(examples, aggregate_bins, (n_bins, 3))
