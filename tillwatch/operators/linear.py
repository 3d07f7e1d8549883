"""Linear models fitted with MLlib and stored as a table of weights.

A weights table is easy for analysts to inspect, can also represent an intercept-only model, and is
applied as an ordinary column expression.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import sum_columns, zero_fill
from tillwatch.sources.sinks import write_snapshot
from tillwatch.sources.workspace import cached

_INTERCEPT = "(intercept)"
_RIDGE = 1e-3
# Task completion order affects the last digits of the weights. Rounding makes fits reproducible.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight for each feature column."""

    intercept: float
    weights: Mapping[str, float]

    def predict(self) -> Column:
        terms = (
            weight * F.col(name).cast("double")
            for name, weight in sorted(self.weights.items())
        )
        return sum_columns([F.lit(self.intercept), *terms])

    def probability(self) -> Column:
        """Return a logistic model's predicted probability, from 0 to 1."""
        return 1 / (1 + F.exp(-self.predict()))

    def save(self, spark: SparkSession, path: str) -> None:
        terms = {_INTERCEPT: self.intercept, **self.weights}
        rows = [
            F.struct(F.lit(t).alias("term"), F.lit(w).alias("weight"))
            for t, w in terms.items()
        ]
        write_snapshot(
            spark.range(1, numPartitions=1).select(F.inline(F.array(*rows))), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        terms = dict(
            spark.read.schema("term string, weight double").parquet(path).collect()
        )
        return cls(terms.pop(_INTERCEPT), terms)


class _TrainingStats(NamedTuple):
    """Label statistics and the non-constant features. A constant feature makes the fit singular."""

    rows: int
    mean: float
    spread: float
    features: list[str]


def fit_logistic(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a logistic regression.

    Falls back to the smoothed base rate if the input is empty, or the label or all features are
    constant.
    """
    with cached(_prepare_training_data(df, features, label)) as training_df:
        stats = _compute_training_stats(training_df, features)
        if not (stats.spread and stats.features):
            positives = stats.mean * stats.rows
            return LinearModel(
                math.log((positives + 1) / (stats.rows - positives + 1)), {}
            )
        return _fit(training_df, stats.features, "binomial", _RIDGE)


def fit_least_squares(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    expected_effect: float = math.inf,
) -> LinearModel:
    """Fit a ridge regression.

    Falls back to the label mean if the label or all features are constant, and to 0 for empty input.

    Args:
        expected_effect: Prior estimate of the change in the label per standard deviation of a
            feature. With small or noisy training data, this shrinks predictions towards the mean.
    """
    with cached(_prepare_training_data(df, features, label)) as training_df:
        stats = _compute_training_stats(training_df, features)
        if not (stats.spread and stats.features):
            return LinearModel(stats.mean, {})
        shrinkage = max(_RIDGE, (stats.spread / expected_effect) ** 2 / stats.rows)
        # MLlib divides the penalty by the label's standard deviation.
        return _fit(training_df, stats.features, "gaussian", shrinkage * stats.spread)


def _prepare_training_data(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    numeric_cols = (F.col(name).cast("double") for name in (*features, label))
    return df.select(*numeric_cols).toDF(*features, "label")


def _compute_training_stats(
    training_df: DataFrame, features: Sequence[str]
) -> _TrainingStats:
    row_count, mean, stddev, *has_variance = training_df.agg(
        F.count("*"),
        zero_fill(F.avg("label")),
        zero_fill(F.stddev_pop("label")),
        *(F.min(name) < F.max(name) for name in features),
    ).first()
    return _TrainingStats(
        row_count, mean, stddev, list(compress(features, has_variance))
    )


def _fit(
    training_df: DataFrame, features: Sequence[str], family: str, penalty: float
) -> LinearModel:
    vectors = training_df.select(
        array_to_vector(F.array(*features)).alias("features"), "label"
    )
    model = GeneralizedLinearRegression(family=family, regParam=penalty).fit(vectors)
    intercept = round(model.intercept, _WEIGHT_DECIMALS)
    weights = model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
    return LinearModel(intercept, dict(zip(features, weights, strict=True)))
