"""Token counting with a cache keyed by content digest, to avoid tokenizing the same text twice."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
)
from pyspark.sql.types import StructType

from moorline.llm.frames import KEY_NAMES, KEY_EXPRS, text_slices
from moorline.llm.hot_keys import HotKeys
from moorline.llm.tokenization import ENCODER_SLICE_BYTES, TokenizerFile
from moorline.operators.batches import map_batches
from moorline.sources.files import HadoopPath
from moorline.sources.scratch import materialize
from moorline.sources.tables import empty_table

_CACHE_SCHEMA = "digest binary, n_tokens bigint"
_UNUSUAL_WHITE_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def count_tokens(
    documents: DataFrame, tokenizer: TokenizerFile, cache_path: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` for every input row.

    ``cache_path`` is a Parquet table of counts keyed by content digest and partitioned by tokenizer
    version. For each cache miss, one representative text is encoded and its count appended. The
    lookup shuffles only digests. The cache is append-only, and duplicate entries from concurrent
    runs are harmless.

    Null text is treated as empty, and texts are never truncated. Null and duplicate ids pass
    through, other columns are ignored, and empty input returns an empty result.
    """
    spark = documents.sparkSession
    partition_path = f"{cache_path}/tokenizer={tokenizer.version}"
    texts = documents.selectExpr(
        "doc_id", *KEY_EXPRS, "coalesce(string(text), '') AS text"
    )
    hashed = texts.withColumns(
        {
            "n_bytes": expr("bigint(octet_length(text))"),
            "digest": _content_digest(tokenizer),
        }
    )
    digests = materialize(hashed.drop("text"), "content-digests")

    distinct_digests = digests.groupBy("digest").agg(
        F.min(struct(*KEY_NAMES)).alias("example"), count("*").alias("copies")
    )
    lookups = distinct_digests.join(
        _read_cached_counts(spark, partition_path), "digest", "left"
    )
    lookups = lookups.select("digest", "example.*", "copies", "n_tokens")
    lookups = materialize(lookups, "cache-lookups")
    counts = lookups.filter("n_tokens IS NOT NULL").selectExpr(
        "digest", "n_tokens", "true AS was_cached"
    )

    cache_misses = lookups.filter("n_tokens IS NULL")
    if not cache_misses.isEmpty():
        encoded = _encode(
            texts.join(cache_misses, KEY_NAMES).select("digest", "text"), tokenizer
        )
        encoded = materialize(encoded.distinct(), "new-counts")
        encoded.write.parquet(partition_path, mode="append")
        counts = counts.union(encoded.withColumn("was_cached", lit(False)))
    hot_keys = HotKeys.among(lookups.select("digest", "copies"))
    return hot_keys.join(digests, counts).select(
        "doc_id", "n_bytes", "n_tokens", "was_cached"
    )


def _content_digest(tokenizer: TokenizerFile) -> Column:
    """Return the text's SHA-256, normalising only in ways that can't change its token count."""
    content = col("text")
    if tokenizer.drops_white_space:
        content = trim(regexp_replace(content, _UNUSUAL_WHITE_SPACE, " "))
    return unhex(sha2(content, 256))


def _read_cached_counts(spark: SparkSession, entries: str) -> DataFrame:
    if not HadoopPath(spark, entries).exists():
        return empty_table(spark, StructType.fromDDL(_CACHE_SCHEMA))
    return spark.read.schema(_CACHE_SCHEMA).parquet(entries).dropDuplicates(["digest"])


def _encode(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Count tokens by digest. Rows with the same id and text are encoded once per batch."""

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or tokenizer.encoder()
            deduped = batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))
            for row_slice in text_slices(deduped["text"], ENCODER_SLICE_BYTES):
                n_tokens = encode(deduped["text"][row_slice]).value_lengths()
                yield pa.record_batch(
                    {"digest": deduped["digest"][row_slice], "n_tokens": n_tokens}
                )

    return map_batches(texts, count_batch_tokens, _CACHE_SCHEMA)
