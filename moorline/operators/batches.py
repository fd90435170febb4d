"""Helpers for running NumPy code on executors, for the few algorithms that SQL can't express."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import moorline

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_batches(rows: DataFrame, step: BatchTransform, schema: str) -> DataFrame:
    """Run ``mapInArrow`` with ``step`` pickled by value, so executors don't need this package."""
    cloudpickle.register_pickle_by_value(moorline)
    return rows.mapInArrow(step, schema)


def map_groups_in_order(
    rows: DataFrame, keys: Sequence[str], order: str, step: BatchTransform, schema: str
) -> DataFrame:
    """Stream each partition's groups through ``step`` sequentially, each sorted by ``order``.

    Unlike ``applyInPandas``, this doesn't load a whole group into memory, and many small groups
    share a batch.
    """
    sorted_df = rows.repartition(*keys).sortWithinPartitions(*keys, order)
    return map_batches(sorted_df, step, schema)


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each group in sorted key columns."""
    starts = np.zeros(len(keys[0]), dtype=bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rechunk sorted batches so that no group is split. Groups must be of bounded size."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = group_starts(*(batch[key].to_numpy() for key in keys))
        last_start = np.flatnonzero(starts)[-1]
        if last_start:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_start)])
            buffer = []
        buffer.append(batch.slice(last_start))
    if buffer:
        yield pa.Table.from_batches(buffer)
