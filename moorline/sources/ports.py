"""CSV import and export for the manually maintained port list."""

from pyspark.sql import DataFrame, SparkSession

from moorline import schemas

# RFC 4180 CSV in UTF-8 with a header. Leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_ports(spark: SparkSession, path: str) -> DataFrame:
    """Read a port list with an explicit schema. A mismatched header or malformed row fails the job.

    No string value is treated as null, including the empty string.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return reader.schema(schemas.PORTS).csv(path).fillna("")


def write_ports(ports: DataFrame, path: str) -> None:
    """Export a port list for editing, as CSV that round-trips through :func:`read_ports`."""
    ports.selectExpr(*schemas.PORTS.names).write.options(**_CSV_OPTIONS).csv(path)
