"""Fit ``level(row) * factor(column)`` to a sparse table, preserving all its marginal totals.

The table may have any number of rows but few columns, such as stores by days. Given the factors,
each row's level follows from its own total, which leaves a convex problem in the factors alone.
Newton's method converges in a few passes over the rows, whereas iterative proportional fitting can
need thousands when the columns are weakly connected. Each pass is a distributed sum of two small
column-by-column matrices, and only those sums are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

# After a Newton step this small, the remaining error is roughly the step size squared.
_CONVERGENCE_TOLERANCE = 5e-4
_MAX_ITERATIONS = 200


def fit_column_factors(df: DataFrame, initial_factors: np.ndarray) -> np.ndarray:
    """Fit one factor per column, normalized to a mean of 1 within each connected component.

    Two columns are connected if some row has values in both.

    Args:
        df: Sparse rows with zero-based ``columns`` indices and positive ``values``.
        initial_factors: Positive initial estimates of the factors.
    """
    log_factors = np.log(initial_factors)
    for _ in range(_MAX_ITERATIONS):
        curvature, gradient = _pairwise_sums(df, log_factors)
        step, components = _newton_step(curvature, gradient)
        max_step_diff = np.abs(np.subtract.outer(step, step))[curvature > 0].max()
        # This damping always improves the fit, so no pass is spent on a line search (Sun and
        # Tran-Dinh, "Generalized self-concordant functions", 2019).
        log_factors += step * (
            np.log1p(max_step_diff) / max_step_diff if max_step_diff else 1
        )
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return _scale_to_unit_mean(log_factors, components)
    raise RuntimeError(f"the factors did not settle in {_MAX_ITERATIONS} passes")


def _pairwise_sums(
    df: DataFrame, log_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the objective's curvature and gradient terms for each pair of columns.

    The gradient is kept pairwise because, if summed per column, one extremely large row would
    cause the contributions of all other rows to be lost to rounding.
    """
    n_columns = len(log_factors)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 * n_columns, n_columns))
        for batch in batches:
            column_indices = batch["columns"].flatten().to_numpy()
            row_indices = np.repeat(
                np.arange(len(batch)), batch["columns"].value_lengths().to_numpy()
            )
            observed = np.zeros((len(batch), n_columns))
            observed[row_indices, column_indices] = batch["values"].flatten().to_numpy()
            logits = np.where(observed > 0, log_factors, -np.inf)
            proportions = np.exp(logits - logits.max(axis=1, keepdims=True))
            proportions /= proportions.sum(axis=1, keepdims=True)
            fitted = proportions * observed.sum(axis=1, keepdims=True)
            sums += np.vstack([fitted.T @ proportions, observed.T @ proportions])
        yield pa.record_batch({"line": np.arange(len(sums)), "sums": list(sums)})

    totals = (
        df.mapInArrow(compute_partial_sums, "line bigint, sums array<double>")
        .groupBy("line")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
        .toArrow()
        .sort_by("line")
    )
    curvature, observed_sums = np.split(np.stack(totals["sums"].to_numpy()), 2)
    return curvature, observed_sums - observed_sums.T


def _newton_step(
    curvature: np.ndarray, gradient: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Newton step for the log factors and each column's connected component label.

    Columns are eliminated from last to first, redistributing their edge weights to their
    neighbours. Unlike a general solver, this never subtracts weights, so small ones are not lost to
    cancellation. A column with no remaining neighbours is the first in its component: its index is
    the component's label, and its step is zero to fix the component's scale.
    """
    curvature = curvature.copy()
    gradient = gradient.copy()
    columns = np.arange(len(curvature))
    for pivot in columns[::-1]:
        weights = curvature[pivot, :pivot]
        if weights.any():
            curvature[:pivot, :pivot] += np.outer(weights, weights / weights.sum())
            gradient_update = np.outer(gradient[:pivot, pivot], weights / weights.sum())
            gradient[:pivot, :pivot] += gradient_update - gradient_update.T

    step = np.zeros(len(columns))
    components = columns.copy()
    for column in columns:
        weights = curvature[column, :column]
        if weights.any():
            step[column] = (
                gradient[column, :column].sum() + weights @ step[:column]
            ) / weights.sum()
            components[column] = components[weights.argmax()]
    return step, components


def _scale_to_unit_mean(log_factors: np.ndarray, components: np.ndarray) -> np.ndarray:
    factors = np.empty(len(components))
    for mask in (components == label for label in np.unique(components)):
        relative_factors = np.exp(log_factors[mask] - log_factors[mask].max())
        factors[mask] = relative_factors / relative_factors.mean()
    return factors
