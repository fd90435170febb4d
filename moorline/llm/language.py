"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
Subwords are n-grams of two to four UTF-8 bytes from a lowercased, space-padded word.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from moorline.llm.frames import annotate, text_slices
from moorline.llm.training import (
    SampleLimits,
    fit_temperature,
    sample_labelled,
    softmax,
)
from moorline.llm.words import LETTERS_ONLY_TABLE, SPACE, run_sums, text_bytes

UNDETERMINED = "und"

_BUCKET_BITS = 17
_DIMENSIONS = 16
_BUCKET_MULTIPLIER = np.uint32(0x9E3779B1)

# Number of subwords sampled per training text, drawn uniformly from the whole text.
_SUBWORD_SAMPLE_SIZE = 512
_STEPS, _BATCH, _RATE = 3000, 16, 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier whose size depends only on the number of languages.

    Averaging and the output layer are both linear, so their product is precomputed: ``logits``
    holds each bucket's contribution to each language. Averages over few subwords are noisy, so
    logits are shrunk towards zero; ``half_trust`` is the subword count at which they are halved.
    """

    languages: np.ndarray
    logits: np.ndarray
    temperature: float = 1.0
    half_trust: float = 0.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated language probabilities for each text, using all its subwords."""
        sums = np.zeros((len(self.languages), len(texts)))
        counts = np.zeros(len(texts))
        for buckets, offsets in subword_buckets(texts):
            counts += np.diff(offsets)
            sums += [run_sums(logits.take(buckets), offsets) for logits in self.logits]
        return softmax(
            (sums / np.maximum(counts + self.half_trust, 1)).T / self.temperature
        )


def fit_language_model(
    documents: DataFrame,
    label_col: str = "lang",
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> LanguageModel:
    """Train with SGD on a sample bounded by ``limits``, holding part of it out for calibration.

    Rows with no label or no letters are ignored. If no rows remain, the model only predicts
    ``und``.
    """
    sample = sample_labelled(
        documents.filter(documents["text"].rlike(r"\p{L}")), label_col, limits
    )
    if not len(sample.labels):
        return LanguageModel(
            np.array([UNDETERMINED]), np.zeros((1, 2**_BUCKET_BITS), np.float32)
        )
    rng = np.random.default_rng(seed)
    languages, labels = np.unique(sample.labels.astype(str), return_inverse=True)
    subwords, subword_counts = _sample_subwords(sample.texts, rng)
    holdout = sample.set_aside()
    model = LanguageModel(
        languages, _train(subwords[~holdout], labels[~holdout], len(languages), rng)
    )
    return _calibrate(
        model, subwords[holdout], subword_counts[holdout], labels[holdout]
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, min_confidence: float = 0.6
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    A prediction is rejected if its score is below ``min_confidence``. A text that is null or has no
    letters is labelled ``und``, scores 0 and is rejected. Texts are never truncated, and ties go to
    the first language in code point order. All rows are preserved regardless of id. Input columns
    are preserved unless an output column has the same name.
    """

    def predict(texts: pa.Array) -> dict[str, np.ndarray]:
        probabilities = model.probabilities(texts)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        language = np.where(
            has_letter, model.languages[probabilities.argmax(axis=1)], UNDETERMINED
        )
        is_known = language != UNDETERMINED
        score = probabilities.max(axis=1) * is_known
        rejected = ~is_known | (score < min_confidence)
        return {"lang_pred": language, "score": score, "rejected": rejected}

    return annotate(
        documents, predict, "lang_pred string, score double, rejected boolean"
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_confidence: float = 0.6
) -> DataFrame:
    """Drop the rows that :func:`identify_language` rejects, leaving the columns unchanged."""
    wrapped = documents.selectExpr("struct(*) AS row", "text")
    return (
        identify_language(wrapped, model, min_confidence)
        .filter("NOT rejected")
        .select("row.*")
    )


def subword_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the subword hash buckets and per-text offsets for each n-gram length."""
    data, text_offsets = text_bytes(pc.utf8_lower(texts), " ")
    data = data.translate(LETTERS_ONLY_TABLE) + b"   "
    four_grams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
    is_letter = np.frombuffer(data, np.uint8) != SPACE
    first = is_letter[:-3]
    second = is_letter[1:-2]
    third = is_letter[2:-1]
    for length, is_start in ((2, first | second), (3, second), (4, second & third)):
        starts = np.flatnonzero(is_start)
        codes = four_grams.take(starts) & np.uint32(256**length - 1)
        buckets = (codes * _BUCKET_MULTIPLIER) >> (32 - _BUCKET_BITS)
        yield buckets.astype(np.intp), np.searchsorted(starts, text_offsets)


def _sample_subwords(
    texts: pa.Array, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return a random sample of subword buckets and the total subword count for each text."""
    samples, counts = [], []
    for chunk in text_slices(texts):
        subwords = subword_buckets(texts[chunk])
        by_length = [np.split(buckets, offsets[1:-1]) for buckets, offsets in subwords]
        for buckets in map(np.concatenate, zip(*by_length, strict=True)):
            samples.append(
                buckets[rng.integers(len(buckets), size=_SUBWORD_SAMPLE_SIZE)].astype(
                    np.int32
                )
            )
            counts.append(len(buckets))
    return np.array(samples), np.array(counts)


def _train(
    subwords: np.ndarray,
    labels: np.ndarray,
    num_languages: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Train with mini-batch SGD and return the logits for each language and bucket.

    Each step averages only a few subwords per text so that the model also handles short texts.
    Embeddings are initialized to zero, so unseen subwords don't contribute to any language.
    """
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS))
    output_weights = rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, num_languages))
    num_steps = _STEPS * -(-num_languages // 8)
    for step in range(num_steps):
        lr = _RATE * (1 - step / num_steps)
        rows = rng.integers(len(subwords), size=_BATCH)
        num_subwords = 2 ** rng.integers(4, 7)
        buckets = subwords[
            rows[:, None],
            rng.integers(_SUBWORD_SAMPLE_SIZE, size=(_BATCH, num_subwords)),
        ]
        hidden = embeddings[buckets].mean(axis=1)
        error = softmax(hidden @ output_weights)
        error[np.arange(_BATCH), labels[rows]] -= 1
        updates = np.repeat(
            -lr / num_subwords * error @ output_weights.T, num_subwords, axis=0
        )
        flat_indices = buckets.reshape(-1, 1) * _DIMENSIONS + np.arange(_DIMENSIONS)
        np.add.at(embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
        output_weights -= lr * hidden.T @ error
    return np.ascontiguousarray((embeddings @ output_weights).T, np.float32)


def _calibrate(
    model: LanguageModel,
    subwords: np.ndarray,
    subword_counts: np.ndarray,
    labels: np.ndarray,
) -> LanguageModel:
    """Fit ``temperature`` and ``half_trust`` on held-out texts, at lengths from one word up."""
    cumulative_logits = model.logits[:, subwords].cumsum(axis=2)
    lengths = np.minimum(2 ** np.arange(3, 10)[:, None], subword_counts).ravel()
    rows = np.resize(np.arange(len(subwords)), len(lengths))
    sums = cumulative_logits[:, rows, lengths - 1].T.astype(float)
    weights = np.ones(len(rows))
    fits = {
        shrinkage: fit_temperature(
            sums / (lengths + shrinkage)[:, None], labels[rows], weights
        )
        for shrinkage in (0, 4, 16, 64)
    }
    shrinkage = min(fits, key=lambda candidate: fits[candidate][1])
    return replace(model, temperature=fits[shrinkage][0], half_trust=shrinkage)
