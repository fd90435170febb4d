"""Predefined jobs over a corpus folder, each running one operator with its standard settings.

The folder holds the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels`` (``doc_id``, ``quality``, ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``).
"""

from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from moorline.llm.language import fit_language_model, identify_language
from moorline.llm.mixing import plan_mix
from moorline.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from moorline.llm.neighbours import VectorIndex
from moorline.llm.packing import split_into_pieces, pack_pieces
from moorline.llm.quality_model import (
    fit_quality_model,
    fit_word_vectors,
    score_quality,
)
from moorline.llm.quality_rules import (
    STYLE_RULES,
    Rule,
    apply_cascade,
    plan_cascade,
    sample_documents,
    text_statistics,
)
from moorline.llm.repeats import remove_duplicate_spans
from moorline.llm.token_counts import count_tokens
from moorline.llm.tokenization import TokenizerFile
from moorline.llm.toxicity import (
    fit_severity_model,
    binary_labels_to_grades,
    grade_toxicity,
)
from moorline.llm.training import SampleLimits, sample_labelled
from moorline.sources.scratch import scratch_path

CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tiered_weights(sources: list[str | None]) -> list[int]:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def token_counts(
    spark: SparkSession, folder: str, cache: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. Pass a ``cache`` folder to reuse counts across runs."""
    tokenizer = TokenizerFile.load("word_bpe_49k.json")
    cache = cache or scratch_path(spark, "token-cache")
    return count_tokens(read_table(spark, folder), tokenizer, cache).selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "was_cached",
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences, and report the removed spans."""
    return remove_duplicate_spans(
        read_table(spark, folder).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "text",
        "removed",
        "aggregate(removed, 0L, (total, cut) -> total + cut.words) AS removed_words",
        "aggregate(removed, 0L, (total, cut) -> total + cut.end - cut.start) AS removed_chars",
        "exists(removed, cut -> cut.words >= 40) AS has_repeated_passage",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each id divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    index = VectorIndex.build(embeddings)
    return index.search(embeddings.filter("vec_id % 50 = 0"), 5, index.tune(5))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.8 on four-word shingles."""
    groups = group_near_duplicates(
        read_table(spark, folder), SimilarityConfig(shingle_words=4)
    )
    return groups.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "coalesce(doc_id = component_id, is_first) AS kept",
    )


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected severity (0 to 3), training on binary toxicity labels."""
    documents = read_table(spark, folder).select("doc_id", "text")
    labels = read_table(spark, folder, "labels").selectExpr("doc_id", "toxic AS label")
    model = fit_severity_model(
        binary_labels_to_grades(sample_labelled(documents, labels, SampleLimits()))
    )
    return grade_toxicity(documents, model).drop("text")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's word and line statistics and whether it passes the quality rules."""

    def add_statistics(df: DataFrame) -> DataFrame:
        base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
        return text_statistics(df).withColumn("base_failed", base_failed)

    documents = read_table(spark, folder).select("doc_id", "text")
    rules = [Rule("base", "base_failed"), *STYLE_RULES]
    steps = plan_cascade(add_statistics(sample_documents(documents)), rules)
    return apply_cascade(add_statistics(documents), steps).drop("text", "rejected_by")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    documents = read_table(spark, folder).select("doc_id", "text", "source")
    return plan_mix(documents, tiered_weights).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    documents = read_table(spark, folder).selectExpr(
        "doc_id", _holdout_expr(5, 0), "text", "lang"
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_language(documents.drop("lang"), model).drop("text")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    tokenizer = TokenizerFile.load("byte_bpe_50k.json")
    pieces = split_into_pieces(
        read_table(spark, folder), tokenizer, CONTEXT_TOKENS, end_id=0
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 25% of the labels."""
    documents = read_table(spark, folder).selectExpr(
        "doc_id", _holdout_expr(4, 2), "text"
    )
    labels = read_table(spark, folder, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    sample = sample_labelled(documents.filter("NOT held_out"), labels, SampleLimits())
    scored = score_quality(
        documents, fit_quality_model(sample, fit_word_vectors(documents))
    )
    return scored.selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.7) AS predicted"
    )


def _holdout_expr(n_folds: int, fold: int) -> str:
    return f"crc32(string(doc_id)) % {n_folds} = {fold} AS held_out"
