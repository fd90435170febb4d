"""Tests that salting spreads hot keys across tasks without changing results."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from moorline.llm.hot_keys import HotKeys
from moorline.llm.near_duplicates import group_near_duplicates
from moorline.llm.repeats import remove_duplicate_spans
from moorline.llm.token_counts import count_tokens
from moorline.llm.tokenization import TokenizerFile
from moorline.llm.training import SampleLimits, sample_labelled
from tests.llm.corpus import documents, prose


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(strained, how):
    skewed_df = strained.range(900).selectExpr(
        "nullif(IF(id < 400, 0, id % 50), 7) AS key", "id % 90 n"
    )
    lookup_df = strained.range(40).selectExpr("id AS key", "id * 2 AS entry")
    hot_keys = HotKeys.among(skewed_df.groupBy("key").count())
    assert hot_keys.shares.collect() == [(0, 15)]
    expected = Counter(skewed_df.join(lookup_df, "key", how).collect())
    assert Counter(hot_keys.join(skewed_df, lookup_df, how).collect()) == expected


def test_salting_spreads_identical_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(0, 6400, 1, 32).selectExpr("id DIV 6400 AS key")
    lookup_df = session.range(5).toDF("key")
    joined_df = HotKeys.among(skewed_df.groupBy("key").count()).join(
        skewed_df, lookup_df, hint="merge"
    )
    partition_sizes = Counter(joined_df.select(spark_partition_id()).collect())
    assert partition_sizes.total() == 6400 and max(partition_sizes.values()) < 6400 / 2


@pytest.mark.parametrize("keys", [0, 100])
def test_uniform_distribution_has_no_hot_keys(strained, keys):
    assert (
        HotKeys.among(strained.range(keys).withColumn("count", lit(50))).shares is None
    )


@pytest.fixture
def flooded(strained):
    """A skewed corpus of 30 distinct texts plus 60 duplicates of the first.

    Half of the duplicates have unique IDs, and the other half are identical rows.
    """
    duplicates = [(doc_id, prose(0)) for doc_id in [*range(100, 130), *[200] * 30]]
    return documents(
        strained, [*((doc_id, prose(doc_id)) for doc_id in range(30)), *duplicates]
    )


def test_duplicates_get_same_token_count_as_original(flooded, tmp_path):
    result = count_tokens(
        flooded, TokenizerFile.load("word_bpe_49k.json"), str(tmp_path)
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        row.doc_id for row in flooded.collect()
    )
    assert len({row.n_tokens for row in result if not 0 < row.doc_id < 100}) == 1


def test_duplicates_get_same_component_as_original(flooded):
    result_df = group_near_duplicates(flooded).select("doc_id", "component_id")
    expected_df = flooded.selectExpr("doc_id", "IF(doc_id < 100, doc_id, 0)")
    assert sorted(result_df.collect()) == sorted(expected_df.collect())


def test_span_dedup_empties_duplicates_and_keeps_original(flooded):
    result_df = remove_duplicate_spans(flooded).select("doc_id", "text")
    expected_df = flooded.selectExpr("doc_id", "IF(doc_id < 100, text, '')")
    assert sorted(result_df.collect()) == sorted(expected_df.collect())


def test_sampling_deduplicates_texts_and_labels(flooded):
    sample = sample_labelled(
        flooded, flooded.selectExpr("doc_id", "1 AS label"), SampleLimits()
    )
    assert sorted(sample.texts.to_pylist()) == sorted(map(prose, range(30)))
    assert (sample.weights == 1).all()
