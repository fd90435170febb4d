"""Tests for approximate nearest neighbour search against a brute-force baseline."""

import math
from dataclasses import replace

import numpy as np
import pytest

from moorline.llm import queries
from moorline.llm.centroids import CentroidGraph, unit
from moorline.llm.neighbours import ProbeConfig, VectorIndex
from tests.llm.corpus import with_colliding_columns
from tests.rows import table


def embeddings(spark, rows):
    records = ({"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows)
    return table(spark, records, "vec_id long, embedding array<double>")


def recall(neighbours: list, vectors: np.ndarray, query_ids: range) -> float:
    similarities = unit(vectors) @ unit(vectors).T
    np.fill_diagonal(similarities, -2)
    assert sorted(row[:2] for row in neighbours) == [
        (qid, rank) for qid in query_ids for rank in range(1, 6)
    ]
    for query_id, _, vec_id, score in neighbours:
        assert score == pytest.approx(similarities[query_id, vec_id], abs=1e-14)
    return np.mean(
        [
            row.vec_id in np.argsort(-similarities[row.query_id])[:5]
            for row in neighbours
        ]
    )


def test_job_recall_is_at_least_90_percent(spark, samples):
    data_dir = str(samples / "sf0.1")
    rows = sorted(queries.read_table(spark, data_dir, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    result = queries.nearest_neighbours(spark, data_dir).collect()
    assert recall(result, vectors, range(0, len(rows), 50)) >= 0.9


def test_recall_on_clustered_vectors_with_small_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 12)).repeat(50, axis=0) + rng.normal(
        0, 0.3, (1500, 12)
    )
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(embeddings_df)
    assert index.residents.sum() == 1500 < index.sizes.sum()
    assert index.residents.max() < 2.5 * index.residents.mean()
    probe = index.tune(5)
    assert probe.recall >= 0.98
    result = index.search(
        embeddings_df.filter("vec_id % 3 = 0"), 5, probe, block_rows=64
    ).collect()
    assert recall(result, vectors, range(0, 1500, 3)) >= 0.95


def test_graph_search_finds_nearest_centroids():
    train_vectors, query_vectors = np.split(
        unit(np.random.default_rng(0).normal(size=(8100, 8))), [8000]
    )
    graph = CentroidGraph.fit(train_vectors, 1000, seed=0)
    centroid_ids, _ = graph.search(query_vectors, 5)
    assert (
        centroid_ids == np.argsort(-query_vectors @ graph.centroids.T)[:, :5]
    ).mean() > 0.98


def test_search_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, 2, 3],
    ]
    rows = [
        (0, [1, 0]),
        (4, [3, 4]),
        (2, [3, 4]),
        (2, [3, 4]),
        (3, [0, 1e300]),
        (1, [-1e-300, 0]),
    ]
    rows = with_colliding_columns(
        embeddings(spark, [*rows, *enumerate(invalid_vectors, 10), (None, [1, 0])])
    )
    index = VectorIndex.build(rows)
    result_df = index.search(
        rows.filter("vec_id = 0 OR vec_id >= 10"), 5, index.tune(5)
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 0.6),
        (0, 2, 4, 0.6),
        (0, 3, 3, 0),
        (0, 4, 1, -1),
    ]


def test_search_returns_smallest_ids_among_many_identical_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 7))
    vectors[::2] = vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = VectorIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id = 2"), 3, ProbeConfig(4, 1), block_rows=64
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 4, 6]


def test_search_deduplicates_rows_across_partitions(strained):
    vectors = np.random.default_rng(2).normal(size=(60, 6))
    unique_df = embeddings(strained, enumerate(vectors.tolist())).repartition(2)
    index = VectorIndex.build(unique_df.union(unique_df).union(unique_df), replicas=1)
    result = index.search(
        unique_df, 5, ProbeConfig(len(index.sizes), math.inf)
    ).collect()
    assert recall(result, vectors, range(60)) == 1


def test_duplicate_rows_do_not_affect_probe_tuning(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(200, 6)).tolist()))
    index = VectorIndex.build(embeddings(spark, rows))
    index_with_duplicates = replace(
        index, vectors=embeddings(spark, rows * 3).coalesce(1)
    )
    assert index_with_duplicates.tune(5) == index.tune(5)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_index_returns_no_neighbours(spark, rows):
    index = VectorIndex.build(embeddings(spark, rows))
    assert index.search(embeddings(spark, rows), 5, index.tune(5)).isEmpty()
