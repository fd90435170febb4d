"""Jobs that replay landing from an archive by unpacking its tables into source files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moorline.operators.boxes import PortAreas, with_bounding_boxes
from moorline.plans import landing
from moorline.plans.warehouse import Warehouse
from moorline.queries.support import output_root
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.archive import Archive
from moorline.sources.feed import DailyFeed, date_range
from moorline.sources.ports import write_ports
from moorline.sources.scratch import scratch_path
from moorline.sources.tables import distinct_days


def load_port_seed(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load and store the port list from CSV, and return it with each port's landing bounding box."""
    csv_path = scratch_path(spark, "ports-csv")
    write_ports(Archive(spark, folder).ports, csv_path)
    return with_bounding_boxes(
        Warehouse(spark, output_root(spark, output), rules).load_ports(csv_path), rules
    )


def land_day(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    day: date = date(2024, 1, 15),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Land one day's near-port reports from its daily file and return the landed rows.

    No cleaning is applied: duplicates and rows without an MMSI or timestamp are landed as is.
    """
    archive = Archive(spark, folder)
    feed = DailyFeed(
        spark, scratch_path(spark, "feed") + "/{year}/reports-{date}.parquet"
    )
    feed.publish(archive.reports, day)
    landed = Warehouse(spark, output_root(spark, output), rules).landed
    landing.land_day(landed, feed, day, PortAreas.around(archive.ports, rules))
    return landed.read([day])


def land_date_range(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill all days in the archive and summarize the source and landed counts for each.

    Returns one row per calendar day, with zero counts for days without a file.
    """
    archive = Archive(spark, folder)
    feed, days = DailyFeed.unpack(archive.reports, scratch_path(spark, "feed"))
    landed = Warehouse(spark, output_root(spark, output), rules).landed
    start = min(days, default=date.max)
    end = max(days, default=date.min)
    landing.land_date_range(
        landed, feed, PortAreas.around(archive.ports, rules), start, end
    )
    return landing.landing_summary(landed, feed, date_range(start, end))


def reland_reissued_days(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Land the original files, overwrite the reissued days and reconcile the row counts.

    Returns one row per day, with the current revision and the counts of rows before, after, added
    and removed. A reissue overwrites the day's entire partition, even if the reissue is empty.
    """
    archive = Archive(spark, folder)
    areas = PortAreas.around(archive.ports, rules)
    landed = Warehouse(spark, output_root(spark, output), rules).landed
    days = distinct_days(archive.reports, "file_date")
    landing.land_reports(landed, archive.reports, days, areas)
    return landing.reland_reissued_days(
        landed, archive.reissues, archive.feed_files, areas, days
    )
