"""Access to the publisher's daily GeoParquet files."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from moorline import schemas
from moorline.sources.files import HadoopPath
from moorline.sources.tables import DayTable, empty_table

_ISO_DATE = re.compile(r"\d{4}-\d{2}-\d{2}")


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end`` inclusive, or an empty list if ``end < start``."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def read_daily_file(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Read one source file, setting ``file_date`` to ``day`` regardless of event time."""
    df = spark.read.schema(schemas.DAILY_FILE).parquet(path)
    return df.selectExpr(*schemas.DAILY_FILE.names, f"DATE '{day}' AS file_date")


@dataclass(frozen=True)
class DailyFeed:
    """One file or folder per day, found by a template such as ``/feed/{year}/{date}.parquet``."""

    spark: SparkSession
    template: str

    def __post_init__(self) -> None:
        if "{date}" not in self.template:
            raise ValueError(f"the path template lacks {{date}}: {self.template}")

    @classmethod
    def unpack(
        cls, reports: DataFrame, output_dir: str
    ) -> tuple["DailyFeed", list[date]]:
        """Split archived reports into daily files, and return the resulting feed and its dates."""
        spark = reports.sparkSession
        reports.write.partitionBy("file_date").parquet(output_dir)
        days = DayTable(spark, output_dir, schemas.REPORTS, "file_date").days()
        return cls(spark, output_dir + "/file_date={date}"), days

    def publish(self, reports: DataFrame, day: date) -> None:
        """Write one day's file from archived reports, even if it is empty."""
        reports.filter(f"file_date = DATE '{day}'").drop("file_date").write.parquet(
            self.path(day)
        )

    def path(self, day: date) -> str:
        """Return the file path for ``day``."""
        return _format_template(self.template, day)

    def published(self, days: Iterable[date]) -> list[date]:
        """Return the subset of ``days`` for which a file exists."""
        return [day for day in days if HadoopPath(self.spark, self.path(day)).exists()]

    def require(self, days: Sequence[date]) -> Sequence[date]:
        """Return ``days``, or raise :class:`FileNotFoundError` if any day's file is missing."""
        if missing := sorted(set(days).difference(self.published(days))):
            raise FileNotFoundError(
                f"{len(missing)} of {len(days)} days have no file, first {self.path(missing[0])}"
            )
        return days

    def read(self, days: Sequence[date]) -> DataFrame:
        """Read the files for ``days`` in one scan, deriving ``file_date`` from each file's path."""
        if not days:
            return empty_table(self.spark, schemas.REPORTS)
        if len(days) == 1:
            return read_daily_file(self.spark, self.path(days[0]), days[0])
        df = self.spark.read.schema(schemas.DAILY_FILE).parquet(*map(self.path, days))
        sample_row = df.selectExpr("_metadata.file_path").first()
        if sample_row is None:
            return empty_table(self.spark, schemas.REPORTS)
        date_expr = f"substring(_metadata.file_path, {self._date_offset(sample_row[0]) + 1}, 10)"
        return df.selectExpr(
            *schemas.DAILY_FILE.names, f"CAST({date_expr} AS DATE) AS file_date"
        )

    def _date_offset(self, file_uri: str) -> int:
        """Return the date's offset in a file URI. Dates are fixed-width, so all files share it."""
        prefix = _format_template(self.template.partition("{date}")[0], date.max) or "."
        prefix_date_count = len(
            _ISO_DATE.findall(HadoopPath(self.spark, prefix).qualified())
        )
        return list(_ISO_DATE.finditer(file_uri))[prefix_date_count].start()


def _format_template(template: str, day: date) -> str:
    return template.replace("{year}", f"{day.year:04d}").replace(
        "{date}", day.isoformat()
    )
