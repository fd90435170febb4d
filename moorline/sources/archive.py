"""Access to an archive directory containing the feed history and its reference tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moorline import schemas
from moorline.sources.files import HadoopPath

LANDED_REPORTS = "landed_reports"


class PartialFeedError(ValueError):
    """Raised when a job that requires the full feed is given a warehouse."""


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains a loaded port list or landed reports."""
    return not {"ports", LANDED_REPORTS}.isdisjoint(
        HadoopPath(spark, folder).children()
    )


def filter_by_mmsi(df: DataFrame, mmsi: int | None) -> DataFrame:
    """Filter to a single MMSI, or return all rows if ``mmsi`` is None."""
    return df if mmsi is None else df.filter(f"mmsi = {int(mmsi)}")


@dataclass(frozen=True)
class Archive:
    """Reader for the five input tables, each a Parquet file or directory named ``<table>.parquet``.

    A warehouse can't be used as an archive, since it contains only near-port reports.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        if is_warehouse(self.spark, self.folder):
            raise PartialFeedError(
                f"{self.folder} is a warehouse, which holds only near-port reports; "
                "this job needs an archive of the whole feed"
            )

    @property
    def reports(self) -> DataFrame:
        """The original version of every daily file, unfiltered."""
        return self._read("ais_reports", schemas.REPORTS)

    @property
    def reissues(self) -> DataFrame:
        """Later revisions of daily files, each covering a full day."""
        return self._read("ais_reissues", schemas.REISSUES)

    @property
    def feed_files(self) -> DataFrame:
        """The publisher's manifest of completed files."""
        return self._read("feed_files", schemas.FEED_FILES)

    @property
    def ports(self) -> DataFrame:
        """The manually maintained port list, with a center and radius for each port."""
        return self._read("ports", schemas.PORTS)

    @property
    def geofences(self) -> DataFrame:
        """A large table of circular geofences: berths, terminals, anchorages and sea areas."""
        return self._read("geofences", schemas.GEOFENCES)

    def stream_path(self, table: str) -> str:
        """Return a table's streaming source path. Spark accepts a single file only as a glob."""
        name = f"{table}.parquet"
        is_file = HadoopPath(self.spark, f"{self.folder}/{name}").is_file()
        return f"{self.folder}/{{{name}}}" if is_file else f"{self.folder}/{name}"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
