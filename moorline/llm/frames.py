"""DataFrame helpers shared by the text operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import moorline

# Spark regex for a word: one or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that distinguishes documents even with null or duplicate ids. Null ids sort last.
KEY_NAMES = ["key_id", "key_text"]
NULL_ID_SENTINEL = 2**63 - 1
KEY_EXPRS = [
    f"coalesce(bigint(doc_id), {NULL_ID_SENTINEL}) AS key_id",
    "xxhash64(text) AS key_text",
]

SLICE_BYTES = 2**19


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` of whole texts, to bound intermediate array sizes."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // target_bytes, return_index=True
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def create_local_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that Spark reads it without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    )


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: StructType
) -> Callable[..., Column]:
    """Create an Arrow UDF that is pickled by value to ship its code to the executors.

    The UDF is marked nondeterministic so that filter pushdown can't evaluate it twice.
    """
    cloudpickle.register_pickle_by_value(moorline)
    return arrow_udf(func, return_type).asNondeterministic()


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Run ``applyInArrow`` with ``func`` pickled by value. Groups must be bounded in size."""
    cloudpickle.register_pickle_by_value(moorline)
    return df.groupBy(*keys).applyInArrow(func, schema)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing columns with the same names."""
    tmp_col = f"fields_{uuid.uuid4().hex}"
    tmp_df = df.withColumn(tmp_col, struct_col)
    return (
        tmp_df.drop(*tmp_df.schema[tmp_col].dataType.names)
        .select("*", f"{tmp_col}.*")
        .drop(tmp_col)
    )


def unpack(df: DataFrame, struct_col: str, *extra_cols: str) -> DataFrame:
    """Select the fields of ``struct_col``, then ``extra_cols``, which replace same-named fields.

    Operators wrap the input row in a struct so that their internal columns can't collide with it.
    """
    names = [
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col(struct_col)[name].alias(name) for name in names), *extra_cols
    )


def annotate(
    documents: DataFrame,
    compute: Callable[[pa.Array], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Add the columns that ``compute`` returns for each chunk of texts, without a shuffle."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def compute_in_chunks(texts: pa.Array) -> pa.Array:
        results = (compute(texts[chunk]) for chunk in text_slices(texts))
        batches = [pa.record_batch(columns, schema=arrow_schema) for columns in results]
        return pa.concat_batches(batches).to_struct_array()

    return with_struct_fields(
        documents, make_arrow_udf(compute_in_chunks, return_type)(expr("string(text)"))
    )
