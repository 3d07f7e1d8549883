"""Positive-unlabelled (PU) learning: train a classifier without negative labels.

Given the positive class prior p, the loss on the negatives is the loss on all rows minus p times
the loss on the positives. A model can drive this estimate below zero by overfitting the positives,
so it is clamped at zero (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator", 2017):

    risk = p * loss(positives as 1) + max(0, loss(unlabelled as 0) - p * loss(positives as 0))

p is estimated first, using a positive-versus-unlabelled classifier: above a score threshold that
only positives reach, p is the ratio of the unlabelled pass rate to the positive pass rate (Garg et
al., "Mixture Proportion Estimation and PU Learning", 2021).

Training uses every unlabelled row. Rows are hashed into blocks, each block runs gradient descent
from the current weights, and the results are averaged, so the fit is independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import apply_batch_udf

BLOCK_ROWS = 8_192
BATCH_ROWS = 512
STEPS_PER_BLOCK = 400
AVERAGING_PASSES = 2
LEARNING_RATE = 0.1
# Knots of the piecewise linear encoding, which lets a feature have a non-monotonic effect.
KNOTS = np.array([0, 0.05, 0.15, 0.4, 1])
_THRESHOLDS = np.linspace(0, 0.95, 96)

Gradient = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Classifier:
    """A logistic model on piecewise linear encodings of [0, 1] features, and its class prior."""

    weights: tuple[float, ...]
    prior: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive class probability for each row."""
        return _sigmoid(
            (_piecewise_linear_features(features) * self.weights).sum(axis=1)
        )

    def score(self, features: Column) -> Column:
        def predict_batch(batch: pa.Array) -> pa.Array:
            return pa.array(self.predict(as_matrix(batch)))

        return apply_batch_udf(predict_batch, "double", features)


def as_matrix(rows: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def fit(
    positives: np.ndarray, unlabelled: DataFrame, prior: float | None = None
) -> Classifier:
    """Fit on a randomly ordered matrix of positives and unlabelled rows with distinct ``features``.

    With fewer than two positives, training is skipped and the model scores every row 0.5.
    """
    if len(positives) < 2:
        return Classifier((0.0,) * _piecewise_linear_features(positives).shape[1], 0.5)
    n_blocks = max(1, math.ceil(unlabelled.count() / BLOCK_ROWS))
    row_hash = F.xxhash64("features")
    blocks = unlabelled.select("features").withColumns(
        {"lot": row_hash, "block": F.pmod(row_hash, n_blocks)}
    )
    if prior is None:
        prior = _estimate_prior(positives, blocks)
    weights = None
    for _ in range(AVERAGING_PASSES):
        weights = _train(
            positives, blocks, partial(non_negative_gradient, prior=prior), weights
        )
    return Classifier(weights, prior)


def non_negative_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk.

    If the negative-class risk is below zero, return that term's negated gradient instead, so that
    the descent step increases it.
    """
    positive_logits = positives @ weights
    unlabelled_logits = unlabelled @ weights
    negative_risk = (
        _softplus(unlabelled_logits).mean() - prior * _softplus(positive_logits).mean()
    )
    negative_risk_grad = _logistic_gradient(unlabelled, unlabelled_logits, 0)
    negative_risk_grad -= prior * _logistic_gradient(positives, positive_logits, 0)
    if negative_risk < 0:
        return -negative_risk_grad
    return (
        prior * _logistic_gradient(positives, positive_logits, 1) + negative_risk_grad
    )


def _contrast_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    return _logistic_gradient(positives, positives @ weights, 1) + _logistic_gradient(
        unlabelled, unlabelled @ weights, 0
    )


def _estimate_prior(positives: np.ndarray, blocks: DataFrame) -> float:
    """Estimate the class prior from the ratio of unlabelled to positive pass rates.

    The ratio is taken at the threshold with the lowest upper confidence bound, then discounted by
    its uncertainty. The downward bias is deliberate: an underestimate only lowers all scores
    slightly, whereas an overestimate leaves no probability mass for the negative class.
    """
    contrast_model = Classifier(_train(positives[::2], blocks, _contrast_gradient), 0.5)
    held_out_scores = np.sort(contrast_model.predict(positives[1::2]))
    thresholds = np.quantile(held_out_scores, _THRESHOLDS, method="lower")

    def bin_scores(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                thresholds, contrast_model.predict(as_matrix(batch)), "right"
            )
        )

    counts = np.zeros(len(thresholds) + 1)
    binned = blocks.select(
        apply_batch_udf(bin_scores, "bigint", F.col("features")).alias("passed")
    )
    for bin_index, count in binned.groupBy("passed").count().collect():
        counts[bin_index] = count
    unlabelled_rates = 1 - np.cumsum(counts)[:-1] / counts.sum()
    positive_rates = 1 - np.searchsorted(held_out_scores, thresholds) / len(
        held_out_scores
    )
    uncertainty = 1 / math.sqrt(min(len(positives), BLOCK_ROWS))
    best = np.argmin((unlabelled_rates + uncertainty) / positive_rates)
    return float(
        np.clip(unlabelled_rates[best] / positive_rates[best], 0.01, 1)
        * (1 - uncertainty)
    )


def _train(
    positives: np.ndarray,
    blocks: DataFrame,
    gradient_fn: Gradient,
    initial_weights: tuple[float, ...] | None = None,
) -> tuple[float, ...]:
    """Train each block once from ``initial_weights`` and return the averaged weights."""

    def train_block(block: pa.Table) -> pa.Table:
        unlabelled = as_matrix(block.sort_by("lot")["features"].combine_chunks())
        weights = optimize_adam(
            _piecewise_linear_features(positives),
            _piecewise_linear_features(unlabelled),
            gradient_fn,
            initial_weights,
        )
        return pa.table({"place": np.arange(len(weights)), "weight": weights})

    block_weights = blocks.groupBy("block").applyInArrow(
        train_block, "place bigint, weight double"
    )
    # Average as decimals so the result does not depend on the order in which blocks finish.
    means = block_weights.groupBy("place").agg(
        F.avg(F.col("weight").cast("decimal(18, 9)"))
    )
    return tuple(float(weight) for _, weight in sorted(means.collect()))


def optimize_adam(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    gradient_fn: Gradient,
    initial_weights: tuple[float, ...] | None = None,
) -> np.ndarray:
    """Run mini-batch Adam with linear learning rate decay and L2 regularisation.

    The L2 penalty decreases as the number of positives grows.
    """
    weights = (
        np.zeros(positives.shape[1])
        if initial_weights is None
        else np.array(initial_weights)
    )
    l2_penalty = np.append(
        np.full(len(weights) - 1, 0.05 / math.sqrt(len(positives))), 0
    )
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, STEPS_PER_BLOCK + 1):
        batches = (_get_mini_batch(rows, step) for rows in (positives, unlabelled))
        grad = gradient_fn(weights, *batches) + l2_penalty * weights
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= LEARNING_RATE * (1 - step / STEPS_PER_BLOCK) * update
    return weights


def _get_mini_batch(rows: np.ndarray, step: int) -> np.ndarray:
    n_batches = math.ceil(len(rows) / BATCH_ROWS)
    return rows[step % n_batches :: n_batches]


def _piecewise_linear_features(features: np.ndarray) -> np.ndarray:
    """Encode each feature as one [0, 1] value per knot interval, and append an intercept column."""
    basis = np.clip((features[:, :, None] - KNOTS[:-1]) / np.diff(KNOTS), 0, 1)
    n_rows, n_features, n_intervals = basis.shape
    return np.column_stack(
        [basis.reshape(n_rows, n_features * n_intervals), np.ones(n_rows)]
    )


def _logistic_gradient(
    features: np.ndarray, logits: np.ndarray, label: int
) -> np.ndarray:
    """Return the gradient of the mean logistic loss, with ``label`` as the target for every row."""
    return (_sigmoid(logits) - label) @ features / len(features)


def _softplus(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
