"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm follows Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). It
keeps the gaps (remaining capacities) of open sequences varied, so most later pieces fit exactly.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType

from moorline.llm.frames import map_groups, text_slices
from moorline.llm.tokenization import ENCODER_SLICE_BYTES, TokenizerFile
from moorline.llm.words import counts_to_bounds, bounds_to_run_ids
from moorline.operators.batches import map_batches
from moorline.schemas import build_schema
from moorline.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def split_into_pieces(
    documents: DataFrame, tokenizer: TokenizerFile, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of up to ``capacity`` tokens.

    Only longer documents are split; the first piece holds the remainder and the others are full.
    Each row has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32 token ids).

    A null or empty text yields one piece containing only ``end_id``. Each row is a separate
    document, even if its id is null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or tokenizer.encoder()
            for chunk in text_slices(batch["text"], ENCODER_SLICE_BYTES):
                yield _build_piece_batch(
                    batch["doc_id"][chunk],
                    encode(batch["text"][chunk]),
                    capacity,
                    end_id,
                )

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return map_batches(texts, tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 10_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Rows are
    hash-partitioned into shards of about ``shard_pieces`` by position, so duplicates are spread out
    too. Each shard is packed independently, longest piece first, with ties broken by ``doc_id`` and
    ``piece``.
    """
    rows = pieces.drop("sequence_id", "offset")
    indexed = rows.selectExpr(
        "struct(*) AS row", "monotonically_increasing_id() AS position"
    )
    materialized = materialize(indexed, "pieces")
    num_shards = max(1, -(-materialized.count() // shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        sorted_pieces = pa.Table.from_struct_array(shard["row"]).sort_by(sort_keys)
        local_ids, offsets = pack_sum_of_squares(
            sorted_pieces["length"].to_pylist(), capacity
        )
        sequence_ids = local_ids * num_shards + shard["shard"][0].as_py()
        return sorted_pieces.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    sharded = materialized.selectExpr(
        f"pmod(xxhash64(position), {num_shards}) AS shard", "row"
    )
    output_schema = build_schema(
        materialized.schema["row"].dataType, sequence_id=LongType, offset=LongType
    )
    return map_groups(sharded, ["shard"], pack_shard, output_schema)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, ``length`` and source ``pieces``."""
    members_expr = "array_sort(collect_list(struct(offset, length, doc_id, piece, ids))) AS members"
    grouped = packed_pieces.groupBy("sequence_id").agg(
        expr(members_expr), F.sum("length").alias("length")
    )
    return grouped.selectExpr(
        "sequence_id",
        "length",
        "aggregate(members.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
        "transform(members, it -> struct(it.doc_id, it.piece, it.offset, it.length)) AS pieces",
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return the sequence id and offset of each.

    Among the sequences with enough space, choose the one that minimizes the sum, over all gap
    sizes, of the squared number of open sequences with that gap; ties go to the tightest fit. A new
    sequence is opened only when none has space, since no further input will arrive to fill extras.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths):
        if not 0 < (length or 0) <= capacity:
            raise ValueError(
                f"a piece of {length} ids doesn't fit sequences of {capacity}"
            )
        new_gaps = gap_counts[length:].nonzero()[0]
        if new_gaps.size:
            cost_deltas = (2 * gap_counts[new_gaps] + 1) * (
                new_gaps > 0
            ) - 2 * gap_counts[new_gaps + length]
            gap = int(new_gaps[cost_deltas.argmin()]) + length
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap = capacity
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[i], offsets[i] = sequence_id, capacity - gap
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
    return sequence_ids, offsets


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.LargeListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    text_bounds = encoded.offsets.to_numpy()
    token_ids = np.insert(encoded.values.to_numpy(), text_bounds[1:], end_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(text_bounds) + 1
    piece_bounds = counts_to_bounds(-(-doc_lengths // capacity))
    doc_idx = bounds_to_run_ids(piece_bounds)
    piece_idx = np.arange(len(doc_idx)) - piece_bounds[doc_idx]
    end = (doc_lengths[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
    start = np.maximum(end - capacity, 0)
    buffers = [
        None,
        pa.py_buffer(counts_to_bounds(end - start) * token_ids.itemsize),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
                pa.binary()
            ),
        }
    )
