"""Broadcast and salted lookup joins for large DataFrames whose join keys may be skewed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moorline.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.moorline.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# An upper estimate of the memory that a row takes in a hash table.
ROW_BYTES_EXPR = "(octet_length(to_json(struct(*))) + 32)"


@dataclass(frozen=True)
class Lookup:
    """A lookup table of measured size. Small tables are broadcast; larger ones use a salted join.

    Adaptive query execution alone isn't enough for larger tables. It won't split a skewed partition
    when the other side is an aggregate, or when the next step reuses the join's partitioning.
    """

    table: DataFrame
    size_bytes: int

    @classmethod
    def measure(cls, table: DataFrame) -> "Lookup":
        """Create a lookup without materializing ``table``, which should be cheap to recompute."""
        return cls(table, table.selectExpr(f"sum({ROW_BYTES_EXPR})").first()[0] or 0)

    @classmethod
    def store(cls, table: DataFrame, label: str) -> "Lookup":
        """Create a lookup, eagerly materializing ``table`` so that it is computed only once."""
        return cls.measure(materialize(table, label))

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        conf = self.table.sparkSession.conf
        threshold = conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
        return self.size_bytes <= int(threshold)

    def hinted(self) -> DataFrame:
        """Return the table with a join hint based on its measured size, not Spark's estimate."""
        return self.table.hint("broadcast" if self.is_small else "merge")

    def join(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        where: str = "true",
    ) -> DataFrame:
        """Inner, left, semi or anti join ``df`` to the table on ``join_keys`` and ``where``."""
        if self.is_small or df.isStreaming:
            table = self.hinted()
        else:
            df, table = _salt_hot_keys(df, self.table, list(join_keys))
            join_keys = [*join_keys, "_salt"]
        key_aliases = {key: f"_their_{key}" for key in join_keys}
        join_condition = " AND ".join(
            [*map(" = ".join, key_aliases.items()), f"({where})"]
        )
        joined = df.join(
            table.withColumnsRenamed(key_aliases), expr(join_condition), how
        )
        return joined.drop(*key_aliases.values(), "_salt")


def _salt_hot_keys(
    df: DataFrame, table: DataFrame, join_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``df`` and replicate their rows in ``table`` for each salt value.

    A key is hot if it fills over a quarter of an average partition. That limits the number of hot
    keys to four times the partition count, so they are safe to broadcast.
    """
    target_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = materialize(df.groupBy(*join_keys).count(), "key-counts")
    total_rows = key_counts.selectExpr("sum(count)").first()[0] or 1
    salt_counts = key_counts.selectExpr(
        *join_keys, f"int(ceil(count / {total_rows} * {target_buckets})) AS _shares"
    )
    hot_keys = salt_counts.filter("_shares > 1").hint("broadcast")

    hash_cols = ", ".join(f"`{name}`" for name in df.columns)
    salted = df.join(hot_keys, join_keys, "left").selectExpr(
        *df.columns, f"pmod(hash({hash_cols}), coalesce(_shares, 1)) AS _salt"
    )
    replicated = table.join(hot_keys, join_keys, "left").selectExpr(
        *table.columns, "explode(sequence(0, coalesce(_shares, 1) - 1)) AS _salt"
    )
    return salted, replicated.hint("merge")
