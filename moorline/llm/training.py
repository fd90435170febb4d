"""Shared utilities for ML operators: bounded sampling of labelled texts, and numerical helpers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from moorline.operators.lookup import Lookup
from moorline.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes of a training sample, which is held in memory."""

    rows: int = 10_000
    text_bytes: int = 2**25


@dataclass(frozen=True)
class Sample:
    """Distinct labelled texts in a fixed random order, with inverse-probability ``weights``."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def set_aside(self, one_in: int = 5) -> np.ndarray:
        """Return a stratified mask of the rows held out from training for calibration."""
        holdout_mask = np.zeros(len(self.labels), bool)
        for label in np.unique(self.labels):
            holdout_mask[np.flatnonzero(self.labels == label)[one_in - 1 :: one_in]] = (
                True
            )
        return holdout_mask


def sample_labelled(
    documents: DataFrame, labels: DataFrame | str, limits: SampleLimits
) -> Sample:
    """Draw a roughly class-balanced sample of texts, so that rare classes are included in full.

    ``labels`` is a column name in ``documents``, or a DataFrame of ``doc_id`` and ``label``. Rows
    with a null text or label are dropped, and the rest are deduplicated by text and label. Sampling
    depends only on texts and labels, and runs on hashes, so unsampled texts are never shuffled.
    """
    spark = documents.sparkSession
    text_exprs = ["xxhash64(text) AS draw", "octet_length(text) AS size"]
    with scratch_scope(spark):
        if isinstance(labels, str):
            candidates = documents.selectExpr(*text_exprs, f"`{labels}` AS label")
        else:
            label_lookup = Lookup.store(
                labels.select("doc_id", "label").distinct(), "labels"
            )
            candidates = label_lookup.join(
                documents.selectExpr(*text_exprs, "doc_id"), ["doc_id"]
            )
        candidates = candidates.filter(
            f"label IS NOT NULL AND size <= {limits.text_bytes}"
        )
        candidates = materialize(candidates.drop("doc_id").distinct(), "labelled")
        class_sizes = Lookup.store(candidates.groupBy("label").count(), "class-sizes")
        approx_rank = expr(f"shiftrightunsigned(draw, 11) / {2**53}D * count")
        with_counts = class_sizes.join(candidates, ["label"])
        prefiltered = with_counts.filter(approx_rank < 2 * limits.rows + 100)
        sampled = (
            prefiltered.orderBy(approx_rank, "draw", "label")
            .limit(limits.rows)
            .toArrow()
        )
    sampled = sampled.filter(np.cumsum(sampled["size"].to_numpy()) <= limits.text_bytes)
    if not sampled.num_rows:
        return Sample(pa.array([], pa.string()), np.array([]), np.array([]))

    sampled_hashes = spark.createDataFrame(pa.table({"draw": sampled["draw"].unique()}))
    texts = documents.selectExpr("xxhash64(text) AS draw", "text")
    texts = (
        texts.join(broadcast(sampled_hashes), "draw").dropDuplicates(["draw"]).toArrow()
    )
    classes = sampled["label"].to_numpy()
    _, class_indices, sample_counts = np.unique(
        classes, return_inverse=True, return_counts=True
    )
    return Sample(
        texts["text"]
        .take(pc.index_in(sampled["draw"], texts["draw"]))
        .combine_chunks(),
        classes,
        sampled["count"].to_numpy() / sample_counts[class_indices],
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(
    logits: np.ndarray, classes: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the softmax temperature that minimises cross-entropy, and the resulting loss.

    Applies label smoothing equivalent to one example, as in Platt scaling. Otherwise a perfectly
    classified sample would drive the temperature to zero.
    """
    if not len(classes):
        return 1.0, 0.0
    smoothing = 1 / (len(classes) + 1)
    num_classes = logits.shape[1]
    targets = np.eye(num_classes)[classes] * (1 - smoothing) + smoothing / num_classes

    def loss(temperature: float) -> float:
        neg_log_probs = -np.log(softmax(logits / temperature) + 1e-300)
        return float(np.average((targets * neg_log_probs).sum(axis=1), weights=weights))

    best_temperature = float(min(np.geomspace(1 / 32, 32, 121), key=loss))
    return best_temperature, loss(best_temperature)


def optimize_adam(
    parameters: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place using Adam, with linear learning rate decay to zero."""
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            parameters, grad_fn(), moments, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-9)
