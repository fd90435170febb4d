"""Salted joins for skewed keys, such as those of heavily duplicated documents.

Adaptive query execution handles a skewed key only if neither side is an aggregate and the next
operator doesn't reuse the join's partitioning. Salting works regardless of the surrounding plan.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType

HOT_ROWS_SETTING = "spark.moorline.hotKeyRows"
DEFAULT_HOT_ROWS = 1000


@dataclass(frozen=True)
class HotKeys:
    """The join key columns (``on``) and the salt bucket count per hot key (``shares``), if any."""

    on: list[str]
    shares: DataFrame | None = None

    @classmethod
    def among(cls, key_counts: DataFrame) -> "HotKeys":
        """Detect hot keys in a DataFrame of distinct keys whose last column is the row count.

        A key is hot if it has more rows than the session's ``spark.moorline.hotKeyRows`` and would
        fill over a quarter of an average shuffle partition. This allows at most four hot keys per
        partition regardless of data size, so they are safe to collect and broadcast.
        """
        spark, (*on, count_col) = key_counts.sparkSession, key_counts.columns
        threshold = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
        max_hot_keys = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        top_keys = (
            key_counts.filter(col(count_col) > threshold)
            .orderBy(desc(count_col))
            .limit(max_hot_keys)
        )
        top_keys = top_keys.toArrow()
        if not top_keys.num_rows:
            return cls(on)
        rows_per_salt = key_counts.agg(F.sum(count_col)).first()[0] / max_hot_keys
        loads = [
            row_count / rows_per_salt for row_count in top_keys[count_col].to_pylist()
        ]
        num_salts = pa.array(
            [math.ceil(load) for load in loads if load > 1], pa.int32()
        )
        hot_keys = (
            top_keys.select(on)
            .slice(0, len(num_salts))
            .append_column("_shares", num_salts)
        )
        return cls(on, spark.createDataFrame(hot_keys) if hot_keys.num_rows else None)

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        hint: str | None = None,
    ) -> DataFrame:
        """Inner- or left-join ``df`` to ``lookup``, which must have one row per key.

        Rows with a hot key are salted, and the matching ``lookup`` row is replicated for each salt.
        The salt is a hash of the row's atomic columns and input partition id, so it also spreads
        identical rows and is stable across task retries. ``hint`` is a join hint for ``lookup``.
        """
        on = self.on
        if self.shares is not None:
            hot_keys = broadcast(self.shares)
            num_salts = expr("coalesce(_shares, 1)")
            atomic_cols = [
                field.name
                for field in df.schema
                if isinstance(field.dataType, AtomicType)
            ]
            salt = pmod(xxhash64(spark_partition_id(), *atomic_cols), num_salts).cast(
                "int"
            )
            all_salts = explode(sequence(lit(0), num_salts - 1))
            df = df.join(hot_keys, on, "left").withColumn("_salt", salt).drop("_shares")
            lookup = (
                lookup.join(hot_keys, on, "left")
                .withColumn("_salt", all_salts)
                .drop("_shares")
            )
            on = [*on, "_salt"]
        return df.join(lookup.hint(hint) if hint else lookup, on, how).drop("_salt")
