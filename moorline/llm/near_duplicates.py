"""Near-duplicate detection using locality-sensitive hashing (LSH) on HyperMinHash registers.

Documents with identical shingle sets collapse into one *node*. Nodes that match on a band of
registers share a *bucket*. Two nodes in a bucket get an edge if their estimated similarity is high
enough and their exact Jaccard similarity confirms it. Duplicate groups are the connected
components, so only enough edges to establish connectivity are needed:

1. Compare each node with the smallest node (the *pivot*) of each of its buckets. This takes linear
   time and resolves large clusters of near-duplicates.
2. In buckets that still span several components, compare all cross-component pairs so that no edge
   is missed. This runs in *tiles* of bounded size, without materializing a row per pair.

Joins on content hash, bucket, component or frequently compared nodes salt hot keys to handle skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    flatten,
    monotonically_increasing_id,
    struct,
)

from moorline.functions.scalars import exprs
from moorline.llm.frames import KEY_NAMES, KEY_EXPRS, NULL_ID_SENTINEL, text_slices
from moorline.llm.hot_keys import HotKeys
from moorline.llm.hyperminhash import (
    BAND_REGISTERS,
    BANDS,
    BUCKETS,
    Sketches,
    shingle_sets,
)
from moorline.llm.words import (
    GOLDEN_RATIO_64,
    counts_to_bounds,
    bounds_to_run_ids,
    mix64,
)
from moorline.operators.batches import (
    group_starts,
    map_batches,
    map_groups_in_order,
    align_batches_to_groups,
)
from moorline.operators.components import compute_star_edges
from moorline.sources.scratch import ScratchTable, materialize, scratch_scope

_SKETCH_SCHEMA = (
    "doc_id bigint, key_id bigint, key_text bigint, "
    "n_shingles bigint, content binary, registers binary"
)
_CANDIDATE_SCHEMA = "tile bigint, node bigint, component bigint, partners array<bigint>"

# A bucket id is a hash whose low bits are replaced by the band index.
_BAND_MASK = 63
_BLOCK_SHINGLES = 500_000
_PAIR_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``shingle_words``) and Jaccard threshold (``percent``) for near-duplicates.

    The LSH bands are tuned for thresholds of at least 80 percent. ``block_nodes`` limits the work
    per tile and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    block_nodes: int = 256

    def __post_init__(self) -> None:
        if not 80 <= self.percent <= 100:
            raise ValueError("the bands would miss links below 80 percent")

    def sizes_allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether sets of these sizes could meet the Jaccard threshold."""
        return 100 * np.minimum(left, right) >= self.percent * np.maximum(left, right)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two complete, sorted shingle sets meet the Jaccard threshold."""
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``is_first`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and ``is_first`` flags
    that document. Texts are never truncated. A text that is null or has no words has no shingles
    and matches nothing. Null ids sort last, texts that share an id are evaluated separately, and
    duplicate rows get the same result. Other columns are ignored.
    """
    return _assign_duplicate_groups(documents, config).drop(*KEY_NAMES)


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row for the first document in each duplicate group, with its columns unchanged."""
    table = ScratchTable(documents.sparkSession, "later-copies")
    with scratch_scope(documents.sparkSession):
        duplicate_keys = table.append(
            _assign_duplicate_groups(documents, config)
            .filter("NOT is_first")
            .select(*KEY_NAMES)
        )
    rows = documents.selectExpr(*KEY_EXPRS, "struct(*) AS row").dropDuplicates(
        KEY_NAMES
    )
    return rows.join(duplicate_keys.distinct(), KEY_NAMES, "anti").select("row.*")


def _assign_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", *KEY_EXPRS, "string(text) AS text"
    )
    sketches = materialize(_compute_sketches(texts, config.shingle_words), "sketches")
    by_content = sketches.filter("n_shingles > 0").groupBy(
        "content", "n_shingles", "registers"
    )
    nodes = by_content.agg(
        F.min(struct(*KEY_NAMES)).alias("first"), count("*").alias("copies")
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    star_edges = _link_duplicates(nodes, texts, config)
    labelled = _with_components(nodes.select("node", "content", "first"), star_edges)
    groups = labelled.groupBy("component").agg(
        *exprs("min(first) AS first", "count(*) AS size")
    )
    groups = materialize(groups, "groups")
    hot_components = HotKeys.among(groups.select("component", "size"))
    content_groups = hot_components.join(labelled.drop("first"), groups.drop("size"))
    hot_contents = HotKeys.among(nodes.select("content", "copies"))
    return hot_contents.join(sketches, content_groups, "left").selectExpr(
        *KEY_NAMES,
        "doc_id",
        "n_shingles",
        f"IF(first.key_id < {NULL_ID_SENTINEL}, first.key_id, doc_id) AS component_id",
        "coalesce(first.key_id = key_id AND first.key_text = key_text, true) AS is_first",
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                shingles = shingle_sets(batch["text"][chunk], shingle_words)
                sketches = Sketches.of(shingles)
                yield pa.record_batch(
                    {name: batch[name][chunk] for name in ("doc_id", *KEY_NAMES)}
                    | {
                        "n_shingles": sketches.sizes,
                        "content": [
                            xxhash.xxh3_128_digest(hashes) for hashes in shingles
                        ],
                        "registers": [
                            registers.tobytes() for registers in sketches.registers
                        ],
                    }
                )

    return map_batches(texts, sketch_batches, _SKETCH_SCHEMA)


def _link_duplicates(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges from each node to the smallest node in its connected component."""
    members, hot_buckets = _shared_buckets(nodes, config.block_nodes)

    # A block holds a small set of similar nodes, so a tile that verifies them loads few other texts.
    node_blocks = members.groupBy("node").agg(
        *exprs(
            "max_by(block, struct(size, bucket)) AS block",
            "collect_set(pivot) AS pivots",
        )
    )
    node_metadata = node_blocks.join(nodes, "node").selectExpr(
        "* EXCEPT (content, first, copies)", "first.*"
    )
    candidates = texts.dropDuplicates(KEY_NAMES).join(
        node_metadata.hint("shuffle_hash"), KEY_NAMES
    )
    candidates = materialize(candidates, "candidates")

    source_nodes = candidates.selectExpr(
        "block AS tile", "node", "node AS component", "pivots AS partners"
    )
    pivot_nodes = candidates.selectExpr("block", "explode(pivots) AS pivot").selectExpr(
        "block", "pivot", "pivot", "CAST(NULL AS array<bigint>)"
    )
    star_edges = compute_star_edges(
        _verify_candidates(source_nodes.union(pivot_nodes), candidates, config)
    )

    labelled = _with_components(members.select("bucket", "node"), star_edges)
    unresolved = _unresolved_buckets(labelled, config.block_nodes)
    if unresolved.isEmpty():
        return star_edges
    sketches = candidates.select("node", "block", "n_shingles", "registers")
    candidate_pairs = _generate_candidates(
        hot_buckets.join(labelled, unresolved).join(sketches, "node"), config
    )
    return compute_star_edges(
        star_edges.union(_verify_candidates(candidate_pairs, candidates, config))
    )


def _shared_buckets(nodes: DataFrame, block_nodes: int) -> tuple[DataFrame, HotKeys]:
    """Return the members of multi-node buckets (with size, pivot and block) and the hot buckets."""
    band_expr = (
        f"substring(registers, 1 + band * {2 * BAND_REGISTERS}, {2 * BAND_REGISTERS})"
    )
    bands = nodes.selectExpr(
        "*", f"explode(sequence(0, {BANDS - 1})) AS band"
    ).selectExpr(
        "node",
        "n_shingles",
        f"(xxhash64({band_expr}) & {~_BAND_MASK}) | band AS bucket",
    )
    num_blocks_expr = (
        f"ceil(greatest(count(*) / {block_nodes}, sum(n_shingles) / {_BLOCK_SHINGLES}))"
    )
    buckets = bands.groupBy("bucket").agg(
        *exprs("min(node) AS pivot", "count(*) AS size", f"{num_blocks_expr} AS blocks")
    )
    shared_buckets = materialize(buckets.filter("size > 1"), "buckets")
    hot_buckets = HotKeys.among(shared_buckets.select("bucket", "size"))
    members = hot_buckets.join(
        bands.drop("n_shingles"), shared_buckets, hint="shuffle_hash"
    ).selectExpr(
        "bucket",
        "node",
        "pivot",
        "size",
        "xxhash64(bucket, pmod(xxhash64(node), blocks)) AS block",
    )
    return materialize(members, "members"), hot_buckets


def _with_components(df: DataFrame, star_edges: DataFrame) -> DataFrame:
    joined = df.join(star_edges.toDF("node", "root"), "node", "left")
    return joined.selectExpr("* EXCEPT (root)", "coalesce(root, node) AS component")


def _unresolved_buckets(labelled: DataFrame, block_nodes: int) -> DataFrame:
    """Return the buckets that span multiple components.

    Each row has the largest component (``main``) and the partition counts for it and for the rest.
    """
    component_sizes = labelled.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        *exprs(
            "max_by(component, count) AS main",
            f"ceil((sum(count) - max(count)) / {block_nodes}) AS rest_parts",
            f"ceil(max(count) / {block_nodes}) AS main_parts",
        )
    )
    return materialize(buckets.filter("rest_parts > 0"), "unsettled")


def _generate_candidates(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Generate candidate pairs by comparing sketches in each pair of a bucket's partitions.

    Partitions of the main component are never compared with each other.
    """
    partitioned = members.selectExpr(
        "*",
        "IF(component = main, rest_parts + pmod(xxhash64(node), main_parts), "
        "pmod(xxhash64(node), rest_parts)) AS part",
        "explode(sequence(0, rest_parts - 1 + IF(component = main, 0, main_parts))) AS other",
    )
    tiled = partitioned.selectExpr(
        "xxhash64(bucket, least(part, other), greatest(part, other)) AS tile",
        "int(sign(part - other)) AS side",
        f"bucket & {_BAND_MASK} AS band",
        *("node", "component", "block", "n_shingles", "registers"),
    )

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in align_batches_to_groups(batches, ["tile"]):
            yield from _group_pairs_by_block(
                tiles, *_find_candidate_pairs(tiles, config)
            ).to_batches()

    return map_groups_in_order(
        tiled, ["tile"], "side", generate_pairs, _CANDIDATE_SCHEMA
    )


def _find_candidate_pairs(
    tiles: pa.Table, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of cross-component pairs whose estimated similarity is high enough.

    Each pair is emitted only from its first shared bucket.
    """
    tile, side, band, component, sizes = (
        tiles[name].to_numpy()
        for name in ("tile", "side", "band", "component", "n_shingles")
    )
    registers = np.frombuffer(b"".join(tiles["registers"].to_pylist()), "<u2")
    sketches = Sketches(registers.reshape(-1, BUCKETS), sizes)

    # Pair each row with later rows in its tile: all of them if side is 0, else those on the other side.
    partner_starts = np.where(
        side == 0, np.arange(len(tile)) + 1, _run_ends(group_starts(tile, side))
    )
    pair_counts = _run_ends(group_starts(tile)) - partner_starts
    chunk_starts = np.flatnonzero(
        group_starts(np.cumsum(pair_counts) // _PAIR_BATCH_SIZE)
    )
    pair_batches = []
    for rows in np.split(np.arange(len(tile)), chunk_starts[1:]):
        bounds = counts_to_bounds(pair_counts[rows])
        run_ids = bounds_to_run_ids(bounds)
        offsets = np.arange(len(run_ids)) - bounds[run_ids]
        pairs = np.array([rows[run_ids], partner_starts[rows[run_ids]] + offsets])
        pairs = pairs[
            :, np.not_equal(*component[pairs]) & config.sizes_allow(*sizes[pairs])
        ]
        pairs = pairs[:, sketches.first_shared_band(*pairs) == band[pairs[0]]]
        pair_batches.append(pairs[:, sketches.may_reach(*pairs, config.percent / 100)])
    left, right = np.hstack(pair_batches)
    return left, right


def _run_ends(is_start: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of the run containing each row."""
    return np.append(np.flatnonzero(is_start), len(is_start))[np.cumsum(is_start)]


def _group_pairs_by_block(
    tiles: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Regroup pairs by the blocks of their two nodes, with one row per node and block pair."""
    block_hashes = mix64(tiles["block"].to_numpy().astype(np.uint64) + GOLDEN_RATIO_64)
    tile = pa.array((block_hashes[left] + block_hashes[right]).view(np.int64))
    sources, targets = (
        tiles.select(["node", "component"]).take(rows).add_column(0, "tile", tile)
        for rows in (left, right)
    )
    keys = sources.column_names
    sources = sources.append_column("partner", targets["node"]).group_by(
        keys, use_threads=False
    )
    sources = sources.aggregate([("partner", "list")]).rename_columns(
        [*keys, "partners"]
    )
    targets = targets.group_by(keys, use_threads=False).aggregate([])
    return pa.concat_tables([sources, targets], promote_options="default")


def _verify_candidates(
    candidate_pairs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges between components, sending each text once to each tile that needs it."""
    tile_nodes = candidate_pairs.groupBy("tile", "node", "component").agg(
        flatten(collect_list("partners")).alias("partners")
    )
    tile_nodes = materialize(tile_nodes, "needed-texts")

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced_batches = (
            batch[chunk]
            for batch in batches
            for chunk in text_slices(batch["text"], 2**22)
        )
        return (
            _verify_pairs(tiles, config)
            for tiles in align_batches_to_groups(sliced_batches, ["tile"])
        )

    hot_nodes = HotKeys.among(tile_nodes.groupBy("node").count())
    nodes_with_text = hot_nodes.join(tile_nodes, candidates.select("node", "text"))
    return map_groups_in_order(
        nodes_with_text, ["tile"], "node", verify_batches, "high bigint, low bigint"
    )


def _verify_pairs(tiles: pa.Table, config: SimilarityConfig) -> pa.RecordBatch:
    """Filter pairs by estimated, then exact Jaccard similarity, skipping those already connected."""
    nodes, first_rows, node_indices = np.unique(
        tiles["node"], return_index=True, return_inverse=True
    )
    shingles = shingle_sets(
        tiles["text"].take(first_rows).combine_chunks(), config.shingle_words
    )
    sketches = Sketches.of(shingles)
    components = tiles["component"].take(first_rows).to_pylist()
    partners = tiles["partners"].combine_chunks()
    candidate_pairs = np.array(
        [
            node_indices[pc.list_parent_indices(partners)],
            nodes.searchsorted(pc.list_flatten(partners)),
        ]
    )
    parents: dict[int, int] = {}

    def find_root(component: int) -> int:
        while component in parents:
            parents[component] = parents.get(parents[component], parents[component])
            component = parents[component]
        return component

    for start in range(0, candidate_pairs.shape[1], _PAIR_BATCH_SIZE):
        pairs = candidate_pairs[:, start : start + _PAIR_BATCH_SIZE]
        likely_pairs = pairs[:, sketches.may_reach(*pairs, config.percent / 100)]
        for left, right in likely_pairs.T.tolist():
            low, high = sorted(
                (find_root(components[left]), find_root(components[right]))
            )
            if low != high and config.links(shingles[left], shingles[right]):
                parents[high] = low
    edges = np.array(
        [list(parents), [find_root(component) for component in parents]], np.int64
    )
    return pa.record_batch(list(edges), names=["high", "low"])
