"""Shared training utilities for the text classifiers: sampling, optimisation and calibration."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import deduplicate_by_id, text_or_empty

Weights = dict[str, np.ndarray]


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` documents by ID hash, returning ``draw`` (the hash), ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and conflicts resolve to 1.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sample = (
        valid_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    sample = docs.sparkSession.createDataFrame(sample.toArrow(), sample.schema)
    return deduplicate_by_id(texts.join(F.broadcast(sample), "doc_id")).select(
        "draw", "text", "label"
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def base_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of the positive class, with add-one smoothing to keep the result finite."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def random_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Initialise weights that preserve input variance (LeCun normal), with the last axis as the fan-in."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)


def calibration_mask(labels: np.ndarray) -> np.ndarray:
    """Return a mask selecting every fifth row of each class, to hold out from training for calibration."""
    positives_before = np.cumsum(labels) - labels
    return (
        np.where(
            labels == 1, positives_before, np.arange(len(labels)) - positives_before
        )
        % 5
        == 4
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood temperature for scaling the logits (Guo et al., 2017), or 1 for empty input.

    Labels are smoothed with one pseudo-error, so a perfectly classified sample does not cause overconfidence.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    low, high = 0.05, 50.0
    for _ in range(40):
        mid = np.sqrt(low * high)
        is_overconfident = np.dot(sigmoid(logits / mid) - targets, logits) > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return float(mid)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to zero. Updates weights in place."""

    def __init__(self, weights: Weights, learning_rate: float, n_steps: int):
        self._weights = weights
        self._rate = learning_rate
        self._n_steps = n_steps
        self._step = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Perform one optimisation step with the given gradients."""
        learning_rate = self._rate * (1 - self._step / self._n_steps)
        self._step += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.999**self._step)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._step) / scale
            )
