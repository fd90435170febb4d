"""Corpus-wide text deduplication by hashing lines or paragraphs.

Each *span* of text is normalised (A-Z lowercased, whitespace collapsed) and hashed to a 64-bit
digest. Spans are grouped by digest across the corpus. The first occurrence, ordered by document id
and then offset, is kept. The rest are removed unless :class:`SpanConfig` treats them as
coincidental matches.

Line hashing misses passages embedded in the middle of a line, so word n-grams are also used as
spans. They are selected by content alone using winnowing (Schleimer et al., 2003), so every copy of
a passage yields the same fingerprints regardless of position.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, collect_set, dense_rank, every, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from moorline.llm.frames import (
    KEY_NAMES,
    KEY_EXPRS,
    make_arrow_udf,
    text_slices,
    unpack,
)
from moorline.llm.hot_keys import HotKeys
from moorline.llm.words import (
    LOWER_CASE_TABLE,
    Words,
    bounds_to_run_ids,
    run_hashes,
    mix64,
    window_hashes,
)
from moorline.operators.batches import group_starts, map_batches
from moorline.sources.scratch import materialize

_OCCURRENCE_SCHEMA = "digest bigint, key_id bigint, key_text bigint, span bigint, is_repeat boolean, is_rare boolean"
_CLEANED_TEXT_SCHEMA = (
    "text string, removed array<struct<start: bigint, end: bigint, words: bigint>>"
)


@dataclass(frozen=True)
class SpanConfig:
    """Settings for splitting text into spans for deduplication.

    ``line_breaks`` is the number of newlines between two words that ends a span: 1 for lines, 2 for
    paragraphs. Duplicate passages of at least ``passage_words`` words are also detected, unless it
    is ``None``. At most a fifth of ``passage_words`` may remain at either end of such a passage.

    Spans of any length are compared. A span is *rare* if it has fewer than ``min_words`` words and
    occurs at most ``chance_count`` times in the corpus. Its duplicates are treated as coincidental
    and kept, unless they adjoin another duplicate or make up the entire text. Set ``chance_count``
    to 1 to disable this exemption.
    """

    line_breaks: int = 1
    min_words: int = 5
    passage_words: int | None = 50
    chance_count: int = 2

    def find(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each span's digest, row index, byte range and whether it is short.

        Byte ranges are packed as ``start << 32 | end``.
        """
        words = Words.find(texts, LOWER_CASE_TABLE)
        hashes = words.hashes()
        word_rows = bounds_to_run_ids(words.bounds)
        span_groups = [self._lines(words, hashes, word_rows)]
        if self.passage_words:
            span_groups.append(self._passages(words, hashes, word_rows))
        digests, rows, starts, ends, is_short = map(
            np.concatenate, zip(*span_groups, strict=True)
        )
        text_starts = words.text_bounds[rows] + 1
        return (
            digests,
            rows,
            (starts - text_starts) << 32 | (ends - text_starts),
            is_short,
        )

    def _lines(
        self, words: Words, hashes: np.ndarray, word_rows: np.ndarray
    ) -> list[np.ndarray]:
        """Extract line spans, each from its indentation to the next span or the end of the text."""
        breaks = np.flatnonzero(np.frombuffer(words.original, np.uint8) == ord("\n"))
        breaks_before = np.bincount(
            np.searchsorted(words.starts, breaks), minlength=len(hashes)
        )
        starts_line = group_starts(word_rows) | (
            breaks_before[: len(hashes)] >= self.line_breaks
        )
        first_words = np.flatnonzero(starts_line)
        bounds = np.append(first_words, len(hashes))
        rows = word_rows[first_words]
        last_break = np.append(0, breaks)[
            np.searchsorted(breaks, words.starts[first_words])
        ]
        starts = np.maximum(last_break, words.text_bounds[rows]) + 1
        ends = np.minimum(
            np.append(starts, len(words.data))[1:], words.text_bounds[rows + 1] - 1
        )
        return [
            run_hashes(hashes, bounds),
            rows,
            starts,
            ends,
            np.diff(bounds) < self.min_words,
        ]

    def _passages(
        self, words: Words, hashes: np.ndarray, word_rows: np.ndarray
    ) -> list[np.ndarray]:
        """Select the n-gram with the minimum digest in each window of ``passage_words`` words."""
        window_size = self.passage_words // 5 + 1
        ngram_size = self.passage_words - window_size + 1
        in_bounds = np.arange(len(hashes)) + ngram_size <= words.bounds[word_rows + 1]
        digests = window_hashes(hashes, ngram_size) * in_bounds
        padding = np.zeros(window_size - 1, np.uint64)
        minima = _rolling_extreme(
            np.minimum, np.concatenate([padding, digests, padding]), window_size
        )
        selected = np.flatnonzero(
            in_bounds & (_rolling_extreme(np.maximum, minima, window_size) == digests)
        )
        starts = words.starts[selected]
        ends = words.ends[selected + ngram_size - 1]
        return [
            digests[selected],
            word_rows[selected],
            starts,
            ends,
            np.zeros(len(selected), bool),
        ]


def remove_duplicate_spans(
    documents: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove duplicate spans from ``text`` and list them in ``removed``.

    ``removed`` holds each span's zero-based ``start`` and exclusive ``end``, in code points of the
    original text, and its number of ``words``. Duplicates within a document are also removed.

    All rows and other columns are preserved; an existing ``removed`` column is replaced. Null and
    empty texts are unchanged, and texts are never truncated. Null ids sort last, texts that share
    an id are ordered by hash, and rows with the same id and text are treated as one document.
    """
    rows = documents.selectExpr(*KEY_EXPRS, "struct(*) AS row")
    spans = materialize(_find_duplicate_spans(documents, config), "repeated-spans")
    joined = HotKeys.among(rows.groupBy(*KEY_NAMES).count()).join(
        rows, spans, "left", "shuffle_hash"
    )
    result_schema = StructType.fromDDL(_CLEANED_TEXT_SCHEMA)
    arrow_type = to_arrow_type(result_schema)

    def clean_batch(texts: pa.Array, spans: pa.Array, rare_spans: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary())
        results = (
            (
                _remove_spans(text.as_py(), doc_spans.values, set(rare.as_py()))
                if doc_spans.is_valid
                else None
            )
            for text, doc_spans, rare in zip(texts, spans, rare_spans, strict=True)
        )
        return pa.array(results, arrow_type, size=len(texts))

    text_to_clean = expr("IF(spans IS NULL, NULL, row.text)")
    cleaned = make_arrow_udf(clean_batch, result_schema)(
        text_to_clean, "spans", "rare_spans"
    )
    rewritten = joined.select("row", cleaned.alias("cut")).select(
        col("row").withField("text", coalesce("cut.text", "row.text")).alias("row"),
        expr("coalesce(cut.removed, array()) AS removed"),
    )
    return unpack(rewritten, "row", "removed")


def _find_duplicate_spans(documents: DataFrame, config: SpanConfig) -> DataFrame:
    """Find each document's duplicate ``spans`` and their ``rare_spans`` subset.

    Digests are shuffled only once.
    """

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_occurrences(batch, config) for batch in batches if batch.num_rows
        )

    texts = documents.selectExpr(*KEY_EXPRS, "string(text) AS text")
    digest_window = Window.partitionBy("digest")
    ranked = map_batches(texts, extract_spans, _OCCURRENCE_SCHEMA).withColumn(
        "rank", dense_rank().over(digest_window.orderBy(*KEY_NAMES, "span"))
    )
    is_rare = every(expr(f"is_rare AND rank <= {config.chance_count}")).over(
        digest_window
    )
    duplicates = (
        ranked.withColumn("is_rare", is_rare)
        .where("is_repeat OR rank > 1")
        .repartition(*KEY_NAMES)
    )
    return duplicates.groupBy(*KEY_NAMES).agg(
        collect_set("span").alias("spans"),
        collect_set(expr("IF(is_rare, span, NULL)")).alias("rare_spans"),
    )


def _extract_occurrences(batch: pa.RecordBatch, config: SpanConfig) -> pa.RecordBatch:
    """Extract a batch's spans and flag the duplicates within the batch.

    Flagged spans need no further comparison, so their digests are salted to avoid skew: a line that
    occurs in every document sends only one row per batch to its group. A span that is rare within
    the batch sends all of its few rows, since only the full group shows if it is rare corpus-wide.
    """
    keys = np.column_stack([batch[name].to_numpy() for name in KEY_NAMES])
    keys, unique_indices = np.unique(keys, axis=0, return_index=True)
    texts = batch["text"].take(unique_indices)
    chunks = []
    for row_slice in text_slices(texts):
        digests, rows, spans, is_short = config.find(texts[row_slice])
        chunks.append((digests, rows + row_slice.start, spans, is_short))
    digests, rows, spans, is_short = map(np.concatenate, zip(*chunks, strict=True))

    _, groups, counts = np.unique(
        digests[is_short], return_inverse=True, return_counts=True
    )
    is_rare = is_short.copy()
    is_rare[is_short] = counts[groups] <= config.chance_count
    is_repeat = ~is_rare
    is_repeat[np.unique(digests, return_index=True)[1]] = False
    for salt in (*keys[rows[is_repeat]].T, spans[is_repeat]):
        digests[is_repeat] = mix64(digests[is_repeat] + salt.astype(np.uint64))
    columns = [
        digests.view(np.int64),
        keys[rows, 0],
        keys[rows, 1],
        spans,
        is_repeat,
        is_rare,
    ]
    return pa.record_batch(
        columns, names=["digest", *KEY_NAMES, "span", "is_repeat", "is_rare"]
    )


def _rolling_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the rolling minimum or maximum over ``window_size`` consecutive values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = ufunc(values[:-step], values[step:])
        covered = covered + step
    return values


def _remove_spans(
    text: bytes, spans: pa.Array, rare_spans: set[int]
) -> tuple[bytes, list[tuple[int, int, int]]]:
    """Return the cleaned text and the removed ranges, merging adjacent or overlapping spans.

    A range that exactly matches one of ``rare_spans`` is kept if the text has words outside it.
    """
    starts, ends = np.divmod(np.sort(spans.to_numpy()), 2**32)
    max_ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > max_ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = max_ends[np.append(has_gap, True)]
    words_start = len(text) - len(text.lstrip())
    words_end = len(text.rstrip())
    kept_parts = []
    removed = []
    byte_offset = 0
    char_offset = 0
    for start, end in zip(starts, ends, strict=True):
        if (start << 32 | end) in rare_spans and (
            words_start < start or end < words_end
        ):
            continue
        kept_parts.append(text[byte_offset:start])
        char_start = char_offset + len(kept_parts[-1].decode(errors="replace"))
        byte_offset = end
        char_offset = char_start + len(text[start:end].decode(errors="replace"))
        removed.append((char_start, char_offset, len(text[start:end].split())))
    return b"".join([*kept_parts, text[byte_offset:]]), removed
