"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema. Null, empty, duplicate and very long rows are handled
as documented by each :mod:`moorline.llm` operator. Extra columns pass through, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from moorline.llm.frames import WORD_PATTERN
from moorline.llm.language import drop_unidentified, fit_language_model
from moorline.llm.mixing import mix_sources
from moorline.llm.near_duplicates import drop_near_duplicates
from moorline.llm.packing import split_into_pieces, pack_pieces
from moorline.llm.queries import CONTEXT_TOKENS, read_table, tiered_weights
from moorline.llm.repeats import remove_duplicate_spans
from moorline.llm.tokenization import TokenizerFile
from moorline.sources.scratch import ScratchTable, scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on ``lang`` and drop documents it can't confidently identify.

    Documents with no letters are always dropped. If no document has a language label, the result
    is empty.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and spans, keeping the first occurrence, and recompute ``n_chars``.

    A document is dropped if removing its duplicate spans leaves no words.
    """
    metadata = struct("*").dropFields("text").alias("others")
    deduplicated = remove_duplicate_spans(docs.select("doc_id", "text", metadata))
    filtered = deduplicated.filter(f"size(removed) = 0 OR text RLIKE r'{WORD_PATTERN}'")
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    return filtered.select(
        *(
            updated_cols.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their id."""
    return mix_sources(docs, tiered_weights)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then pack the chunks into 2048-token sequences.

    Returns one row per chunk, with its token ids and its position in a sequence.
    """
    chunks = split_into_pieces(
        docs, TokenizerFile.load("byte_bpe_50k.json"), CONTEXT_TOKENS, end_id=0
    )
    return pack_pieces(chunks, CONTEXT_TOKENS)


PIPELINE_STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_copies),
    ("substring_dedup", cut_repeats),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output to Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        stage_table = ScratchTable(spark, name)
        with scratch_scope(spark):
            docs = stage_table.append(stage(spark, docs, sf_dir))
    return docs
