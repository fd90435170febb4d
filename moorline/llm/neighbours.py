"""Approximate nearest neighbour search by cosine similarity, using balanced posting lists.

The index follows Chen et al., "SPANN" (2021). Each vector is assigned to its nearest centroid and
replicated to others if it lies near a cluster boundary. A query searches a centroid graph, which
every task holds in memory, and probes the lists whose centroids are almost as close as the nearest.
Postings and queries are compared in blocks of bounded size, which spreads the skew from many
identical vectors across tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from moorline.llm.centroids import CentroidGraph, unit
from moorline.llm.frames import create_local_dataframe, map_groups
from moorline.operators.batches import map_batches

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_IS_VALID_EMBEDDING = (
    "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) "
    "AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
)
_ROW_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 8192
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ProbeConfig:
    """Probe limits: at most ``lists`` lists, within ``ratio`` times the nearest centroid distance.

    ``recall`` is the recall measured for these settings, if available.
    """

    lists: int
    ratio: float
    recall: float | None = None


@dataclass(frozen=True)
class VectorIndex:
    """The indexed ``vectors``, their centroids, and ``postings`` with one row per vector and list.

    ``sizes`` holds each list's row count, and ``residents`` the number of distinct ids for which it
    is the primary (nearest) list.
    """

    vectors: DataFrame
    graph: CentroidGraph
    replicas: int
    postings: DataFrame
    sizes: np.ndarray
    residents: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        replicas: int = 2,
        sample_values: int = 2**23,
        seed: int = 0,
    ) -> "VectorIndex":
        """Index each ``vec_id`` and ``embedding`` row in up to ``replicas`` posting lists.

        Centroids are fitted on a sample of at most ``sample_values`` scalars. A row is skipped if
        its id or vector is null, or if the vector is all zeros, contains a null or non-finite value,
        or differs from the most common length. Other columns are ignored. The input may be empty.
        """
        length_counts = (
            _filter_valid_embeddings(embeddings)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        dimensions, row_count = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        vectors = _filter_valid_embeddings(embeddings, dimensions)
        sample = _sample_vectors(vectors, row_count, sample_values // dimensions, seed)
        num_lists = min(math.ceil(math.sqrt(row_count) / 2), sample.num_rows // 8)
        graph = CentroidGraph.fit(
            unit(_to_scaled_matrix(sample, dimensions)), num_lists, seed
        )

        def assign_to_lists(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _deduplicate_batches(batches):
                list_ids = graph.assign(
                    unit(_to_scaled_matrix(batch, dimensions)), replicas
                )
                row_idx, replica_idx = np.nonzero(list_ids >= 0)
                assigned = batch.take(row_idx).append_column(
                    "list_id", pa.array(list_ids[row_idx, replica_idx])
                )
                yield assigned.append_column("is_home", pa.array(replica_idx == 0))

        postings = map_batches(
            _with_row_hash(vectors),
            assign_to_lists,
            _columns(vectors, "is_home boolean"),
        )
        primary_count = count_distinct(when(col("is_home"), col("vec_id")))
        counts = np.zeros((2, len(graph.centroids)), np.int64)
        for list_id, *list_counts in (
            postings.groupBy("list_id").agg(count("*"), primary_count).collect()
        ):
            counts[:, list_id] = list_counts
        return cls(vectors, graph, replicas, postings, *counts)

    def tune(
        self, k: int, recall: float = 0.98, sample_rows: int = 400, seed: int = 1
    ) -> ProbeConfig:
        """Return the tightest probe limits that reach the target ``recall`` at ``k``.

        Recall is measured against a brute-force search of all rows, using up to ``sample_rows`` of
        them as queries.
        """
        dimensions = self.graph.centroids.shape[1]
        queries = _sample_vectors(
            self.vectors, int(self.residents.sum()), sample_rows, seed
        )
        ground_truth = self._true_neighbours(queries, k)
        if not ground_truth.num_rows:
            return ProbeConfig(len(self.sizes), math.inf)
        query_idx = pc.index_in(ground_truth["query_id"], queries["vec_id"]).to_numpy()
        neighbour_lists = self.graph.assign(
            unit(_to_scaled_matrix(ground_truth, dimensions)), self.replicas
        )
        num_lists = 16
        while True:
            list_ids, distances = self.graph.search(
                unit(_to_scaled_matrix(queries, dimensions)), num_lists
            )
            has_neighbour = (
                list_ids[query_idx][:, :, None] == neighbour_lists[:, None, :]
            ).any(axis=2)
            required_ratios = np.where(
                has_neighbour, (distances / distances[:, :1])[query_idx], np.inf
            ).min(axis=1)
            ratio = float(np.quantile(required_ratios, recall, method="higher"))
            if math.isfinite(ratio):
                return ProbeConfig(
                    num_lists, ratio, float((required_ratios <= ratio).mean())
                )
            num_lists *= 2

    def search(
        self, queries: DataFrame, k: int, probe: ProbeConfig, block_rows: int = 4096
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` matches.

        ``queries`` has the same columns as the indexed vectors, and invalid rows are skipped. A row
        with the query's own id is never returned. Scores are exact cosine similarities in double
        precision, ties go to the smaller id, and duplicate rows count once. Pruning keeps enough of
        the nearest lists to cover ``k`` other rows.
        """
        dimensions = self.graph.centroids.shape[1]
        routed_queries = self._visits(
            _filter_valid_embeddings(queries, dimensions), k, probe
        )
        block_counts = [
            (
                list_id,
                math.ceil(self.sizes[list_id] / block_rows),
                math.ceil(num_queries / block_rows),
            )
            for list_id, num_queries in routed_queries.groupBy("list_id")
            .count()
            .collect()
            if self.sizes[list_id]
        ]
        layout = broadcast(
            create_local_dataframe(
                queries.sparkSession, block_counts, "list_id int, n int, m int"
            )
        )
        posting_blocks = self.postings.join(layout, "list_id").selectExpr(
            *routed_queries.columns,
            "pmod(hash(vec_id), n) AS shard",
            "explode(sequence(0, m - 1)) AS block",
            "false AS is_query",
        )
        query_blocks = routed_queries.join(layout, "list_id").selectExpr(
            *routed_queries.columns,
            "explode(sequence(0, n - 1)) AS shard",
            "pmod(hash(vec_id), m) AS block",
            "true AS is_query",
        )

        def search_block(block: pa.Table) -> pa.Table:
            is_query = block["is_query"].to_numpy()
            return _find_top_k(
                block.filter(is_query), block.filter(~is_query), dimensions, k
            )

        keys = ["list_id", "shard", "block"]
        return _rank_matches(
            map_groups(
                posting_blocks.union(query_blocks), keys, search_block, _MATCH_SCHEMA
            ),
            k,
        )

    def _visits(self, queries: DataFrame, k: int, probe: ProbeConfig) -> DataFrame:
        """Return one row per query and probed posting list."""
        graph, primary_counts = self.graph, self.residents

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _deduplicate_batches(batches):
                vectors = unit(_to_scaled_matrix(batch, graph.centroids.shape[1]))
                list_ids, distances = graph.search(vectors, probe.lists)
                rows_before = (
                    primary_counts[list_ids].cumsum(axis=1) - primary_counts[list_ids]
                )
                should_probe = (distances / distances[:, :1] <= probe.ratio) | (
                    rows_before <= k
                )
                row_idx, _ = np.nonzero(should_probe)
                yield batch.take(row_idx).append_column(
                    "list_id", pa.array(list_ids[should_probe])
                )

        return map_batches(_with_row_hash(queries), route_queries, _columns(queries))

    def _true_neighbours(self, queries: pa.Table, k: int) -> pa.Table:
        """Return the exact neighbours of a small query set, with ``query_id`` and ``embedding``."""
        dimensions = self.graph.centroids.shape[1]

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_top_k(queries, batch, dimensions, k).to_batches()

        matches = broadcast(
            _rank_matches(map_batches(self.vectors, scan_batches, _MATCH_SCHEMA), k)
        )
        return (
            self.vectors.join(matches, "vec_id")
            .dropDuplicates(["query_id", "rank"])
            .toArrow()
        )


def _filter_valid_embeddings(
    embeddings: DataFrame, dimensions: int | None = None
) -> DataFrame:
    valid_df = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        _IS_VALID_EMBEDDING
    )
    return valid_df.filter(size("embedding") == dimensions) if dimensions else valid_df


def _columns(vectors: DataFrame, *extra_columns: str) -> str:
    embedding_type = vectors.schema["embedding"].dataType.simpleString()
    return ", ".join(
        ["vec_id bigint", f"embedding {embedding_type}", "list_id int", *extra_columns]
    )


def _sample_vectors(
    vectors: DataFrame, row_count: int, max_rows: int, seed: int
) -> pa.Table:
    """Sample up to ``max_rows`` of ``row_count`` rows deterministically, regardless of partitioning."""
    id_hash = xxhash64(lit(seed), "vec_id")
    sampled = vectors.filter(pmod(id_hash, max(1, row_count // max_rows)) == 0)
    return sampled.distinct().orderBy(id_hash).limit(max_rows).toArrow()


def _with_row_hash(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("row_hash", xxhash64("vec_id", "embedding"))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch on the hash from :func:`_with_row_hash` and yield it in chunks."""
    for batch in batches:
        _, first_rows = np.unique(batch["row_hash"].to_numpy(), return_index=True)
        for start in range(0, len(first_rows), _ROW_BATCH_SIZE):
            yield batch.take(first_rows[start : start + _ROW_BATCH_SIZE]).drop_columns(
                "row_hash"
            )


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Return the vectors as float64, scaled by powers of two to avoid overflow when squared."""
    values = (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(-1, dimensions)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _deduplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors with duplicate (id, vector) pairs removed."""
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    bits = (vectors + 0.0).view(np.int64)  # Adding zero normalizes -0.0 to 0.0.
    _, first_rows = np.unique(np.column_stack([ids, bits]), axis=0, return_index=True)
    return ids[first_rows], vectors[first_rows]


def _find_top_k(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, dimensions: int, k: int
) -> pa.Table:
    """Return the top ``k`` of ``candidates`` for each query. Duplicate candidates count once.

    A matrix product selects a shortlist. Its rounding depends on a row's position in the matrix, so
    the shortlist is rescored pair by pair to make identical vectors tie exactly.
    """
    left_ids = queries["vec_id"].to_numpy()
    left = _to_scaled_matrix(queries, dimensions)
    right_ids, right = _deduplicate_vectors(
        candidates["vec_id"].to_numpy(), _to_scaled_matrix(candidates, dimensions)
    )
    right_normalized = unit(right).T
    matches = [(left_ids[:0], right_ids[:0], np.array([]))]
    for start in range(0, len(left) if len(right) else 0, _ROW_BATCH_SIZE):
        approx_scores = unit(left[start : start + _ROW_BATCH_SIZE]) @ right_normalized
        is_not_self = left_ids[start : start + _ROW_BATCH_SIZE, None] != right_ids
        kth = max(len(right) - k, 0)
        threshold = np.partition(np.where(is_not_self, approx_scores, -2), kth, axis=1)[
            :, kth, None
        ]
        rows, columns = np.nonzero(
            is_not_self & (approx_scores >= threshold - _ROUNDING_TOLERANCE)
        )
        scores = _cosine_similarities(left, right, rows + start, columns)
        order = np.lexsort((right_ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        matches.append(
            (left_ids[rows[top_k] + start], right_ids[columns[top_k]], scores[top_k])
        )
    columns = map(np.concatenate, zip(*matches, strict=True))
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])


def _cosine_similarities(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(left_idx))
    for start in range(0, len(left_idx), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        a = left[left_idx[chunk]]
        b = right[right_idx[chunk]]
        scores[chunk] = (a * b).sum(axis=1) / np.sqrt(
            (a * a).sum(axis=1) * (b * b).sum(axis=1)
        )
    return scores


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", dense_rank().over(rank_window)).filter(
        f"rank <= {k}"
    )
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()
