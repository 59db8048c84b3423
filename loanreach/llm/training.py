"""Bounded sampling of classifier training data, and the L-BFGS optimiser used for fitting."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

FOLDS = 5


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Null ids are held out, since no label can match them."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0, lit(True)
    )


def sample_labels(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample ``(doc_id, label)`` for at most ``max_rows`` documents, independent of partitioning and row order.

    Labels other than 0 and 1 are ignored, as are documents that have conflicting labels or aren't in ``docs``.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).where(
        col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    consistent_labels = label_ranges.where(col("label") == col("highest")).drop(
        "highest"
    )
    matched_labels = consistent_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join one text to each row of a ``sample_labels`` result, whose row limit makes it safe to broadcast."""
    joined = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return joined.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iterations: int = 100,
) -> np.ndarray:
    """Minimise a smooth convex ``objective`` returning ``(value, gradient)``, using L-BFGS with backtracking."""
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=10)
    for _ in range(max_iterations):
        direction = _quasi_newton_direction(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + 1e-4 * step_size * np.vdot(gradient, direction):
                break
        else:
            break
        step = step_size * direction
        grad_diff = new_gradient - gradient
        improvement = value - new_value
        x = x + step
        value = new_value
        gradient = new_gradient
        if improvement <= 1e-6 * abs(value) or np.vdot(step, grad_diff) <= 0:
            break
        history.append((step, grad_diff))
    return x


def _quasi_newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff))
            * step
        )
    return direction


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return one column of weights per target column."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = (features @ weights.astype(features.dtype)).astype(np.float64)
        loss = np.sum(
            np.logaddexp(0, margins) - targets * margins
        ) + penalty / 2 * np.vdot(weights, weights)
        return (
            loss,
            features.T @ (sigmoid(margins) - targets).astype(features.dtype)
            + penalty * weights,
        )

    return minimise(objective, np.zeros(features.shape[1:] + targets.shape[1:]))
