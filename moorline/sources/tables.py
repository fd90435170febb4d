"""Persisted Parquet tables that reruns overwrite in full or by date partition."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from moorline.functions.times import day_of, is_in_days
from moorline.sources.files import HadoopPath

COMPRESSION = "zstd"

# Partition column of stored tables, holding a date or "all". Each partition is replaced as a unit.
_PART = "stored_part"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognises as an empty relation."""
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")


def days_table(spark: SparkSession, days: Iterable[date], column: str) -> DataFrame:
    """Return a DataFrame with one row per date in ``days``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return spark.sql(
        f"SELECT explode(CAST(array({date_literals}) AS ARRAY<DATE>)) AS {column}"
    )


def distinct_days(df: DataFrame, day: str) -> list[date]:
    """Collect the sorted, distinct, non-null values of the date expression ``day``.

    Dates have low cardinality, so the result is safe to collect on the driver.
    """
    return sorted(df.selectExpr(f"collect_set({day})").first()[0])


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

    Tasks write to a hidden staging directory, and the partitions are committed only after all tasks
    have succeeded. A failed job leaves the existing partitions unchanged.
    """
    writer = df.write.options(partitionOverwriteMode="dynamic", compression=COMPRESSION)
    writer.partitionBy(*partition_cols).parquet(path, mode="overwrite")


def replace_partitions(
    df: DataFrame, path: str, partition_col: str, folders: Iterable[str]
) -> None:
    """Call :func:`overwrite_partitions`, then truncate any of ``folders`` that received no rows.

    A stale partition is detected by checking whether one of its old files survived the write.
    """
    spark = df.sparkSession
    old_files = {
        folder: HadoopPath(spark, folder).any_data_file() for folder in folders
    }
    overwrite_partitions(df, path, partition_col)
    for folder, old_file in old_files.items():
        if old_file and HadoopPath(spark, old_file).exists():
            _write_empty_partition(df.drop(partition_col), folder)


def _write_empty_partition(template_df: DataFrame, folder: str) -> None:
    empty_df = empty_table(template_df.sparkSession, template_df.schema)
    empty_df.write.parquet(folder, mode="overwrite", compression=COMPRESSION)


@dataclass(frozen=True)
class TableStore:
    """A directory of tables, accessed by name."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table has been written successfully at least once."""
        return bool(self._folders(name))

    def write(
        self, name: str, df: DataFrame, timestamp_col: str | None = None
    ) -> DataFrame:
        """Overwrite a whole table and return a scan of it. A failed write changes nothing.

        If ``timestamp_col`` is given, the table is partitioned by that column's date.
        """
        partition = (
            expr(f"string({day_of(timestamp_col)})") if timestamp_col else lit("all")
        )
        output_df = df.withColumn(_PART, partition)
        replace_partitions(output_df, self.path(name), _PART, self._folders(name))
        if not self.has(name):
            _write_empty_partition(df, f"{self.path(name)}/{_PART}=all")
        return self.read(name, df.schema)

    def read(
        self, name: str, schema: StructType | None = None, day: date | None = None
    ) -> DataFrame:
        """Read a table or its partition for ``day``. Pass ``schema`` to skip schema inference."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        df = reader.parquet(self.path(name))
        return (df.filter(f"string({_PART}) = '{day}'") if day else df).drop(_PART)

    def _folders(self, name: str) -> list[str]:
        children = HadoopPath(self.spark, self.path(name)).children()
        return [
            f"{self.path(name)}/{child}"
            for child in children
            if child.startswith(_PART)
        ]


@dataclass(frozen=True)
class DayTable:
    """A date-partitioned table, with directories named ``<day_column>=<date>``."""

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all partitions, or only those for ``days``. The result is empty if none exist."""
        existing_days = [day for day in self.days() if days is None or day in days]
        if not existing_days:
            return empty_table(self.spark, self.schema)
        paths = [self.path] if days is None else map(self._folder, existing_days)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def days(self) -> list[date]:
        """Return the sorted dates of the existing partitions."""
        return self._days_among(HadoopPath(self.spark, self.path).children())

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions for ``days`` with their rows in ``df``, leaving others intact."""
        if not days:
            return
        output_df = df.filter(is_in_days(self.day_column, days)).selectExpr(
            *self.schema.names
        )
        existing_paths = map(self._folder, set(days).intersection(self.days()))
        replace_partitions(output_df, self.path, self.day_column, existing_paths)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table. Existing partitions are deleted even if the write fails."""
        writer = df.selectExpr(*self.schema.names).write.options(
            partitionOverwriteMode="static"
        )
        writer.parquet(self.path, "overwrite", self.day_column, COMPRESSION)

    def add_batch(self, df: DataFrame, batch_id: int) -> list[date]:
        """Append a micro-batch idempotently and return the dates of the affected partitions."""
        output_df = df.selectExpr(*self.schema.names, f"{batch_id} AS batch")
        overwrite_partitions(output_df, self.path, self.day_column, "batch")
        batch_glob = HadoopPath(self.spark, f"{self.path}/*/batch={batch_id}")
        return self._days_among(batch_glob.parents_of_matches())

    def _days_among(self, names: list[str]) -> list[date]:
        prefix = f"{self.day_column}="
        values = (
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )
        return sorted(map(date.fromisoformat, values))

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.day_column}={day}"
