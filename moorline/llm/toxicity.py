"""Toxicity severity scoring using cumulative-link ordinal regression on sparse word features.

The model follows McCullagh, "Regression Models for Ordinal Data" (1980). A single weight vector
scores each text, and ``P(grade > k) = sigmoid(score - thresholds[k])``. Features are log-scaled
counts of words and their stems. They are not normalised by text length, so a long text can't dilute
toxic content.
"""

from array import array
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from moorline.llm.frames import annotate, text_slices
from moorline.llm.training import Sample, optimize_adam, sigmoid
from moorline.llm.words import (
    LETTERS_ONLY_TABLE,
    Words,
    bounds_to_run_ids,
    sorted_unique,
    span_hashes,
)

_STEM_BYTES = (4, 5, 7)
_HASH_FILTER_SIZE = np.uint64(2**20)


@dataclass(frozen=True)
class SeverityModel:
    """Sorted feature hashes, their weights, the ordered grades and the thresholds between them."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the weighted sum of each text's features, shared across all thresholds."""
        rows, columns, values = _build_sparse_matrix(texts, self.features)
        return np.bincount(rows, values * self.weights[columns], len(texts))

    def exceedances(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade > k)`` for each text and each grade ``k`` except the highest."""
        return sigmoid(self.scores(texts)[:, None] - self.thresholds)


def fit_severity_model(
    sample: Sample, max_features: int = 2000, lasso: float = 0.2, ridge: float = 0.02
) -> SeverityModel:
    """Fit a model on a sample labelled with integer grades, where the lowest means non-toxic.

    Uses up to ``max_features`` features most associated with the toxic grades. Weights are
    regularised towards zero and non-negative, so padding can't lower a text's score. If the sample
    has only one grade, the model always predicts it; if the sample is empty, it always predicts 0.
    """
    grades, classes = np.unique(sample.labels.astype(np.int32), return_inverse=True)
    if len(grades) < 2:
        empty = np.array([])
        return SeverityModel(
            empty.astype(np.uint64), empty, np.append(grades, 0)[:1], empty
        )
    features = _select_features(sample.texts, classes > 0, max_features)
    rows, columns, values = _build_sparse_matrix(sample.texts, features)

    # Parameterise weights as squares and threshold gaps as exponentials so neither goes negative.
    sqrt_weights = np.ones(len(features))
    spacing = np.zeros(len(grades) - 1)

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.concatenate([spacing[:1], np.exp(spacing[1:])]))

    def compute_gradients() -> list[np.ndarray]:
        scores = np.bincount(rows, values * sqrt_weights[columns] ** 2, len(classes))
        edges = np.concatenate([[-np.inf], compute_thresholds(), [np.inf]])
        cdf_lo = sigmoid(edges[classes] - scores)
        cdf_hi = sigmoid(edges[classes + 1] - scores)
        likelihood = np.maximum(cdf_hi - cdf_lo, 1e-12)
        edge_grad = np.bincount(classes, cdf_lo * (1 - cdf_lo) / likelihood, len(edges))
        edge_grad -= np.bincount(
            classes + 1, cdf_hi * (1 - cdf_hi) / likelihood, len(edges)
        )
        spacing_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.concatenate(
            [[1], np.exp(spacing[1:])]
        )
        weight_grad = np.bincount(
            columns, values * (1 - cdf_hi - cdf_lo)[rows], len(features)
        )
        return [
            2 * sqrt_weights * (weight_grad + lasso + ridge * sqrt_weights**2),
            spacing_grad,
        ]

    optimize_adam([sqrt_weights, spacing], compute_gradients, steps=400, rate=0.1)
    return SeverityModel(features, sqrt_weights**2, grades, compute_thresholds())


def binary_labels_to_grades(sample: Sample, levels: int = 3) -> Sample:
    """Convert binary labels to grades, for corpora without severity annotations.

    Non-toxic texts get grade 0. Toxic texts are binned into grades 1 to ``levels`` of roughly equal
    size, by their score under a model fitted on the binary labels.
    """
    is_toxic = sample.labels.astype(bool)
    if not is_toxic.any():
        return sample
    scores = fit_severity_model(sample).scores(sample.texts.filter(is_toxic))
    bin_edges = np.unique(
        np.quantile(scores, np.arange(1, levels) / levels, method="lower")
    )
    grades = np.zeros(len(is_toxic), np.int32)
    grades[is_toxic] = 1 + np.searchsorted(bin_edges, scores)
    return replace(sample, labels=grades)


def grade_toxicity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``expected_severity``, the median ``grade``, ``toxic_probability`` and ``toxic``.

    A text is toxic if the probability of a grade above the lowest exceeds 0.5. Null and empty texts
    have no features, so they get the lowest severity. Texts are never truncated. All rows are
    returned regardless of id, and input columns are preserved unless they share a name with an
    output column.
    """

    def predict_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        exceedances = model.exceedances(texts)
        toxic_probability = exceedances.max(axis=1, initial=0)
        return {
            "expected_severity": model.grades[0] + exceedances @ np.diff(model.grades),
            "grade": model.grades[(exceedances > 0.5).sum(axis=1)],
            "toxic_probability": toxic_probability,
            "toxic": toxic_probability > 0.5,
        }

    schema = (
        "expected_severity double, grade int, toxic_probability double, toxic boolean"
    )
    return annotate(documents, predict_batch, schema)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their stems, and each text's offsets into them."""
    words = Words.find(pc.utf8_lower(texts), LETTERS_ONLY_TABLE)
    ends = [
        words.ends,
        *(np.minimum(words.ends, words.starts + size) for size in _STEM_BYTES),
    ]
    hashes = [span_hashes(words.data, words.starts, end) for end in ends]
    return np.column_stack(hashes).ravel(), len(ends) * words.bounds


def _build_sparse_matrix(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build the sparse text-by-feature matrix in COO format: rows, columns and values."""
    hash_filter = np.zeros(_HASH_FILTER_SIZE, bool)
    hash_filter[features & (_HASH_FILTER_SIZE - 1)] = True
    chunks = [np.empty((2, 0), np.int64)]
    for row_slice in text_slices(texts):
        hashes, bounds = _extract_features(texts[row_slice])
        indices = np.flatnonzero(hash_filter[hashes & (_HASH_FILTER_SIZE - 1)])
        columns = np.searchsorted(features[:-1], hashes[indices])
        cells = (row_slice.start + bounds_to_run_ids(bounds)[indices]) << 32 | columns
        chunks.append(
            np.unique(cells[features[columns] == hashes[indices]], return_counts=True)
        )
    nonzero_cells, counts = np.hstack(chunks)
    return *np.divmod(nonzero_cells, 2**32), 1 + np.log(counts)


def _recurring_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that occur in at least two texts, and their document frequencies."""
    hash_buffer = array("Q")
    for row_slice in text_slices(texts):
        hashes, bounds = _extract_features(texts[row_slice])
        for text_hashes in np.split(hashes, bounds[1:-1]):
            hash_buffer.frombytes(sorted_unique(text_hashes).tobytes())
    features = np.asarray(hash_buffer)
    features.sort()
    recurring, repeats = np.unique(
        features[1:][features[1:] == features[:-1]], return_counts=True
    )
    return recurring, repeats + 1


def _select_features(
    texts: pa.Array, is_toxic: np.ndarray, max_features: int
) -> np.ndarray:
    """Select up to ``max_features`` features significantly overrepresented in toxic texts."""
    if is_toxic.all():
        return np.array([], np.uint64)
    candidates, n_toxic = _recurring_features(texts.filter(is_toxic))
    n_clean = np.zeros(len(candidates), np.int64)
    for row_slice in text_slices(texts):
        _, columns, _ = _build_sparse_matrix(
            texts[row_slice].filter(~is_toxic[row_slice]), candidates
        )
        n_clean += np.bincount(columns, minlength=len(candidates))

    # Correct for multiple comparisons: more candidates produce higher likelihood ratios by chance.
    precision = n_toxic / (n_toxic + n_clean)
    prior = is_toxic.mean()
    log_ratio = n_toxic * np.log(precision / prior) + n_clean * np.log(
        (1 - precision) / (1 - prior) + 1e-300
    )
    is_predictive = precision * (1 - prior) >= 10 * prior * (1 - precision)
    selected = np.flatnonzero(
        is_predictive & (2 * log_ratio > np.log(max(len(candidates), 1)))
    )
    return np.sort(
        candidates[
            selected[np.argsort(-log_ratio[selected], kind="stable")[:max_features]]
        ]
    )
