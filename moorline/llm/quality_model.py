"""Text quality classifier: a two-layer network over pooled random-indexing word vectors.

Random indexing (Kanerva et al., 2000; Sahlgren, 2005) assigns each token a sparse random *index
vector* of +1 and -1 entries. A token's *context vector* is the sum of its neighbours' index vectors
across the corpus, so tokens used in similar contexts get similar vectors. Tokens are unnormalized
words and runs of ASCII punctuation.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moorline.llm.centroids import unit
from moorline.llm.frames import annotate, text_slices
from moorline.llm.training import Sample, optimize_adam, fit_temperature, sigmoid
from moorline.llm.words import mix64, span_hashes, text_bytes
from moorline.operators.batches import map_batches

_BLANK, _PUNCTUATION, _LETTER = range(3)
_CHAR_CLASSES = bytes(
    (
        _BLANK
        if char in string.whitespace
        else _PUNCTUATION if char in string.punctuation else _LETTER
    )
    for char in map(chr, range(256))
)

_NON_ZEROS = 4
_TOKEN_BATCH_SIZE = 4096
_NUM_SUMMARY_FEATURES = 3


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, feature scaling parameters, two layers of weights and a calibration temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of high quality for each row of pooled features."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        scaled = (features - self.centre) / self.spread
        hidden = np.maximum(
            np.einsum("nf,fh->nh", scaled, hidden_weights) + hidden_bias, 0
        )
        return (hidden * output_weights).sum(axis=1) + output_bias


def fit_word_vectors(
    documents: DataFrame, num_buckets: int = 2**15, dimensions: int = 64
) -> np.ndarray:
    """Fit a unit vector for each token hash bucket from adjacent-token co-occurrences.

    Each task accumulates a fixed-size integer matrix, so the result is independent of partitioning.
    Each vector is the token's context vector with the common component removed, plus its own index
    vector to distinguish it from tokens used in similar contexts.
    """

    def accumulate_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        positions, signs = _random_index_entries(num_buckets, dimensions)
        sums = np.zeros((dimensions, num_buckets), np.int64)
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                tokens, bounds = token_buckets(batch["text"][chunk], num_buckets)
                has_previous = np.ones(len(tokens) + 1, bool)
                has_previous[bounds] = False
                left = tokens[:-1][has_previous[1:-1]]
                right = tokens[1:][has_previous[1:-1]]
                token = np.concatenate([left, right])
                neighbour = np.concatenate([right, left])
                for offset, sign in zip(positions * num_buckets, signs, strict=True):
                    np.add.at(
                        sums.reshape(-1), offset[neighbour] + token, sign[neighbour]
                    )
        for dimension, row in enumerate(sums):
            if row.any():
                yield pa.record_batch(
                    {"dimension": [dimension], "sums": [row.tobytes()]}
                )

    texts = documents.selectExpr("string(text) AS text")
    partial_sums = map_batches(
        texts, accumulate_contexts, "dimension bigint, sums binary"
    )
    contexts = np.zeros((num_buckets, dimensions))
    for dimension, sums in _merge_partial_sums(partial_sums).collect():
        contexts[:, dimension] = np.frombuffer(sums, np.int64)

    mean_direction = unit(contexts.sum(axis=0, keepdims=True))
    index_vectors = np.zeros((num_buckets, dimensions))
    positions, signs = _random_index_entries(num_buckets, dimensions)
    index_vectors[np.arange(num_buckets), positions] = signs
    return unit(
        unit(contexts - contexts @ mean_direction.T * mean_direction)
        + unit(index_vectors)
    ).astype(np.float32)


def fit_quality_model(
    sample: Sample, vectors: np.ndarray, hidden_units: int = 32, seed: int = 0
) -> QualityModel:
    """Train on 80% of the sample and calibrate the temperature on the holdout set.

    A label of 1 means high quality. An empty sample yields a model that scores every text 0.5.
    """
    rng = np.random.default_rng(seed)
    num_features = vectors.shape[1] + _NUM_SUMMARY_FEATURES
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, hidden_units))
    layers = hidden_weights, np.zeros(hidden_units), np.zeros(hidden_units), np.zeros(1)
    if not len(sample.labels):
        return QualityModel(
            vectors, np.zeros(num_features), np.ones(num_features), layers
        )

    features = np.vstack(
        [
            pool_features(sample.texts[chunk], vectors)
            for chunk in text_slices(sample.texts)
        ]
    )
    labels = (sample.labels == 1).astype(int)
    is_holdout = sample.set_aside()
    feature_scales = np.concatenate([np.full(vectors.shape[1], 0.1), [0.1, 0.1, 2.0]])
    model = QualityModel(vectors, features.mean(axis=0), feature_scales, layers)
    scaled = (features - model.centre) / model.spread
    _train(
        layers,
        scaled[~is_holdout],
        labels[~is_holdout],
        sample.weights[~is_holdout],
        rng,
    )

    logits = np.column_stack(
        [np.zeros(is_holdout.sum()), model.logits(features[is_holdout])]
    )
    temperature, _ = fit_temperature(
        logits, labels[is_holdout], sample.weights[is_holdout]
    )
    return replace(model, temperature=temperature)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the calibrated probability that the text is high quality.

    Texts are never truncated. A text that is null or has no tokens scores 0, since it has no value
    as training data. All rows are kept regardless of id, along with all other columns.
    """

    def score_texts(texts: pa.Array) -> dict[str, np.ndarray]:
        features = pool_features(texts, model.vectors)
        has_tokens = features[:, -1] > 0
        return {
            "score": sigmoid(model.logits(features) / model.temperature) * has_tokens
        }

    return annotate(documents, score_texts, "score double")


def token_buckets(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every token and the offsets that delimit each text's tokens."""
    data, text_bounds = text_bytes(texts, " ")
    char_classes = np.frombuffer(data.translate(_CHAR_CLASSES), np.uint8)
    boundaries = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
    is_token = char_classes[boundaries[:-1]] != _BLANK
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    hashes = span_hashes(data, starts, ends)
    return (hashes % np.uint64(num_buckets)).astype(np.intp), np.searchsorted(
        starts, text_bounds
    )


def pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean word vector followed by three summary features.

    These are the mean vector's norm, the mean cosine similarity of adjacent tokens, and ``log1p``
    of the token count.
    """
    tokens, bounds = token_buckets(texts, len(vectors))
    vector_sums = np.zeros((len(texts), vectors.shape[1]))
    cosine_sums = np.zeros(len(texts))
    for row, (start, end) in enumerate(
        zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
    ):
        for block_start in range(start, end, _TOKEN_BATCH_SIZE):
            block = vectors.take(
                tokens[block_start : min(block_start + _TOKEN_BATCH_SIZE + 1, end)],
                axis=0,
            )
            vector_sums[row] += block[:_TOKEN_BATCH_SIZE].sum(axis=0)
            cosine_sums[row] += np.vdot(block[:-1], block[1:])
    token_counts = np.diff(bounds)
    means = vector_sums / np.maximum(token_counts, 1)[:, None]
    summaries = (
        np.linalg.norm(means, axis=1),
        cosine_sums / np.maximum(token_counts - 1, 1),
        np.log1p(token_counts),
    )
    return np.column_stack([means, *summaries])


def _random_index_entries(
    num_buckets: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of each bucket's non-zero entries, one per vector segment."""
    hashes = mix64(np.arange(1, _NON_ZEROS * num_buckets + 1, dtype=np.uint64))
    hashes = (hashes >> 1).astype(np.int64).reshape(_NON_ZEROS, -1)
    segment_size = dimensions // _NON_ZEROS
    return (hashes >> 1) % segment_size + segment_size * np.arange(_NON_ZEROS)[
        :, None
    ], (hashes & 1) * 2 - 1


def _merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    """Sum rows per dimension with a two-stage streaming aggregation, salted to spread the load."""

    def sum_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for dimension, sums in zip(
                batch["dimension"].to_pylist(), batch["sums"], strict=True
            ):
                row = np.frombuffer(sums.as_buffer(), np.int64)
                totals[dimension] = totals.get(dimension, 0) + row
        for dimension, row in totals.items():
            yield pa.record_batch({"dimension": [dimension], "sums": [row.tobytes()]})

    salted = partial_sums.repartition("dimension", expr("pmod(hash(sums), 8)"))
    pre_aggregated = map_batches(salted, sum_by_dimension, partial_sums.schema)
    return map_batches(
        pre_aggregated.repartition("dimension"), sum_by_dimension, partial_sums.schema
    )


def _train(
    layers: tuple[np.ndarray, ...],
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    rng: np.random.Generator,
    weight_decay: float = 2e-3,
) -> None:
    hidden_weights, hidden_bias, output_weights, output_bias = layers

    def compute_gradients() -> list[np.ndarray]:
        batch_idx = rng.integers(len(labels), size=128)
        hidden = np.maximum(features[batch_idx] @ hidden_weights + hidden_bias, 0)
        error = sigmoid(hidden @ output_weights + output_bias) - labels[batch_idx]
        error *= sample_weights[batch_idx] / sample_weights[batch_idx].sum()
        hidden_error = np.outer(error, output_weights) * (hidden > 0)
        return [
            features[batch_idx].T @ hidden_error + weight_decay * hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + weight_decay * output_weights,
            error.sum(keepdims=True),
        ]

    optimize_adam(layers, compute_gradients, steps=1500, rate=0.02)
