"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
from collections import Counter

import numpy as np
import pytest

from moorline.llm import queries
from moorline.llm.hyperminhash import Sketches, expected_collisions
from moorline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    prose,
    with_colliding_columns,
)


def brute_force(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    min_ids = {doc_id: min(component) for doc_id, component in components.items()}
    return sorted(
        (doc_id, len(shingles[doc_id]), min_id, min_id == doc_id)
        for doc_id, min_id in min_ids.items()
    )


def test_groups_near_threshold_match_brute_force(strained):
    edit_chain = itertools.accumulate(
        range(12),
        lambda text, step: replace_words(text, 2, step),
        initial=prose("chain", 100),
    )
    texts = [
        *(replace_words(prose("flood", 110), 1 + i % 4, i) for i in range(150)),
        *(replace_words(prose(i % 20, 900), i // 5, i) for i in range(100)),
        *edit_chain,
        *("a b c d e f g h", "A B C D E F G", "a b c d e f", "b c d e f g h i"),
        *("one two", "ONE\ttwo\n", "one two three", "É", "é", "", " "),
    ]
    rows = [(doc_id * 37 % 1000 - 100, text) for doc_id, text in enumerate(texts)]
    result_df = group_near_duplicates(
        documents(strained, rows), SimilarityConfig(4, block_nodes=16)
    )
    assert sorted(result_df.collect()) == brute_force(rows, 4)


def test_job_matches_brute_force(spark, samples):
    data_dir = str(samples / "sf0.001")
    rows = queries.read_table(spark, data_dir).select("doc_id", "text").collect()
    assert sorted(queries.near_duplicates(spark, data_dir).collect()) == brute_force(
        rows, 4
    )


def test_keeps_one_row_per_group_on_edge_cases(spark):
    duplicates = [
        (None, replace_words(prose("long", 120_000), 500, 0)),
        (990, prose("two of two").upper()),
    ]
    docs_df = with_colliding_columns(documents(spark, [*EDGE_CASE_ROWS, *duplicates]))
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert Counter(result_df.select("doc_id", "text").collect()) == Counter(
        set(EDGE_CASE_ROWS)
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("union", [5, 50, 500, 20_000])
def test_jaccard_estimates_are_unbiased_with_no_false_negatives_at_threshold(union):
    hashes = np.random.default_rng(union).integers(
        2**64, size=(300, union), dtype=np.uint64
    )
    n_unshared = union // 5
    hash_sets = [
        np.sort(subset)
        for row in hashes
        for subset in (row[n_unshared // 2 :], row[: n_unshared // 2 - n_unshared])
    ]
    sketches = Sketches.of(hash_sets)
    pairs = np.arange(600).reshape(-1, 2).T
    assert sketches.similarity(*pairs)[0].mean() == pytest.approx(0.8, abs=0.005)
    assert sketches.may_reach(*pairs, 0.8).all()
    assert (sketches.first_shared_band(*pairs) >= 0).all()


def test_disjoint_sets_collide_at_expected_rate():
    hashes = np.random.default_rng(0).integers(2**64, size=(200, 3000), dtype=np.uint64)
    sketches, (left, right) = Sketches.of(np.sort(hashes)), np.triu_indices(200, 1)
    collisions = (
        (sketches.registers[left] == sketches.registers[right]).sum(axis=1).mean()
    )
    expected = expected_collisions(sketches.sizes[:1], sketches.sizes[:1])
    assert collisions == pytest.approx(expected[0], rel=0.15)
    assert not sketches.may_reach(left, right, 0.8).any()
