"""Connected components of a graph whose nodes are integers.

This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in path length,
and the edge count never grows. Between iterations, each task also merges a bounded number of edges
in memory, so most components converge early.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moorline.functions.scalars import exprs
from moorline.operators.batches import map_batches
from moorline.operators.lookup import Lookup
from moorline.sources.scratch import materialize

EDGES_PER_TASK_SETTING = "spark.moorline.edgesPerTask"
DEFAULT_EDGES_PER_TASK = 1_000_000


def label_components(nodes: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` (its smallest node id) and ``component_size`` to distinct ``nodes``.

    ``edges`` has two columns, each holding values of ``node_column``.
    """
    stars = compute_star_edges(edges)
    leaf_counts = Lookup.store(
        stars.groupBy("low").count().toDF("component", "_leaves"), "star-sizes"
    )
    labelled = nodes.join(stars, expr(f"{node_column} = high"), "left").selectExpr(
        "* EXCEPT (high, low)", f"coalesce(low, {node_column}) AS component"
    )
    return leaf_counts.join(labelled, ["component"], "left").selectExpr(
        "* EXCEPT (_leaves)", "coalesce(_leaves, 0) + 1 AS component_size"
    )


def compute_star_edges(edges: DataFrame) -> DataFrame:
    """Materialize an edge from each node (``high``) to its component's smallest node (``low``).

    The smallest node of a component has no outgoing edge.
    """
    current_edges = _merge_within_partitions(
        edges.toDF("a", "b").selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while not _is_star_forest(current_edges):
        contracted = _small_star(materialize(_large_star(current_edges), "links"))
        current_edges = _merge_within_partitions(contracted.distinct())
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node in its neighbourhood."""
    with_smallest = _smallest_neighbours(edges, "low").join(edges, ["low"], "left")
    return with_smallest.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    with_smallest = _smallest_neighbours(edges, "high").join(edges, ["high"])
    return with_smallest.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    )


def _smallest_neighbours(edges: DataFrame, join_key: str) -> Lookup:
    """Build a lookup of the ``smallest`` neighbour of each node that has a smaller one."""
    return Lookup.store(
        edges.groupBy("high").min("low").toDF(join_key, "smallest"), "smallest"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree one."""
    nodes = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    degrees = nodes.groupBy("node").agg(
        *exprs("count(*) AS links", "bool_or(is_leaf) AS is_leaf")
    )
    return degrees.filter("is_leaf AND links > 1").isEmpty()


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Merge edges per partition. Larger partitions merge more, so coalesce by edge count first."""
    edges_per_task = int(
        edges.sparkSession.conf.get(EDGES_PER_TASK_SETTING, str(DEFAULT_EDGES_PER_TASK))
    )
    materialized = materialize(edges.filter("high != low"), "edges")
    coalesced = materialized.coalesce(
        max(math.ceil(materialized.count() / edges_per_task), 1)
    )
    merged = map_batches(
        coalesced,
        partial(_merge_batches, room=edges_per_task),
        "high bigint, low bigint",
    )
    return materialize(merged, "links")


def _merge_batches(
    batches: Iterator[pa.RecordBatch], room: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= room:
            yield _contract_to_stars(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return a star forest with the same connected components as ``edges``, using union-find."""
    endpoints = np.concatenate([edges["high"].to_numpy(), edges["low"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    a, b = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"high": nodes[leaves], "low": nodes[root[leaves]]})
