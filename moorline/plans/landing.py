"""Land each daily file's near-port reports, unmodified, in that day's partition.

Rows go straight from the scan to the writer, without a shuffle. Each partition is overwritten in
full, so landing is idempotent and an interrupted run can be recovered by rerunning it.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from moorline import schemas
from moorline.functions.scalars import exprs
from moorline.operators.boxes import PortAreas, filter_near_ports
from moorline.sources.feed import DailyFeed, date_range, read_daily_file
from moorline.sources.scratch import materialize
from moorline.sources.tables import DayTable, days_table, distinct_days

log = logging.getLogger(__name__)


def landed_table(spark: SparkSession, root: str) -> DayTable:
    """Return the landing table at ``root``. ``file_date`` comes from the partition directory."""
    return DayTable(spark, root, schemas.REPORTS, "file_date")


def land_reports(
    table: DayTable, reports: DataFrame, days: Collection[date], areas: PortAreas
) -> None:
    """Overwrite the partitions for ``days`` with their near-port ``reports``."""
    table.replace_days(filter_near_ports(reports, areas), days)


def land_day(
    table: DayTable, source: DailyFeed | str, day: date, areas: PortAreas
) -> int:
    """Land one day from a feed or an explicit path, and return the landed row count."""
    path = source.path(day) if isinstance(source, DailyFeed) else source
    land_reports(table, read_daily_file(table.spark, path, day), [day], areas)
    row_count = table.read([day]).count()
    log.info("%s: %d rows landed from %s", day, row_count, path)
    return row_count


def land_date_range(
    table: DayTable,
    feed: DailyFeed,
    areas: PortAreas,
    start: date,
    end: date | None = None,
    days_per_commit: int = 31,
) -> list[date]:
    """Land the days from ``start`` to ``end`` inclusive, and return those that had a file.

    ``end`` defaults to ``start``. Partitions without a source file are left unchanged. Days are
    committed in batches, so a long backfill uses the whole cluster and keeps its progress on
    failure.
    """
    requested_days = date_range(start, end or start)
    available_days = feed.published(requested_days)
    for day in sorted(set(requested_days).difference(available_days)):
        log.warning("%s: no file at %s", day, feed.path(day))
    land_days(table, feed, areas, available_days, days_per_commit)
    return available_days


def land_days(
    table: DayTable,
    feed: DailyFeed,
    areas: PortAreas,
    days: Sequence[date],
    days_per_commit: int = 31,
) -> None:
    """Land ``days``, committing in batches. Every day must have a source file."""
    for offset in range(0, len(days), days_per_commit):
        batch = days[offset : offset + days_per_commit]
        land_reports(table, feed.read(batch), batch, areas)
        log.info("landed %s to %s", batch[0], batch[-1])


def landing_summary(
    table: DayTable, feed: DailyFeed, days: Collection[date]
) -> DataFrame:
    """Return the source row count and current partition statistics for each of ``days``."""
    source_by_date = feed.read(feed.published(days)).groupBy("file_date")
    landed_by_date = table.read(days).groupBy("file_date")
    metrics = exprs(
        "count(*) AS landed_rows",
        "count(DISTINCT mmsi) AS landed_vessels",
        "min(base_date_time) AS first_report_at",
        "max(base_date_time) AS last_report_at",
    )
    return (
        days_table(table.spark, days, "file_date")
        .join(source_by_date.agg(expr("count(*) AS source_rows")), "file_date", "left")
        .join(landed_by_date.agg(*metrics), "file_date", "left")
        .fillna(0)
    )


def current_revisions(feed_files: DataFrame) -> DataFrame:
    """Return the latest completed revision for each listed day, where 0 is the original."""
    return feed_files.groupBy("file_date").agg(
        expr("greatest(max(revision), 0) AS revision")
    )


def reissued_days(feed_files: DataFrame) -> list[date]:
    """Return the days whose original revision has been superseded."""
    return distinct_days(feed_files.filter("revision > 0"), "file_date")


def current_reissues(reissues: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Filter reissued reports to current revisions, excluding superseded and incomplete ones."""
    latest_revisions = current_revisions(feed_files).filter("revision > 0")
    return reissues.join(latest_revisions, ["file_date", "revision"], "left_semi").drop(
        "revision"
    )


def reland_reissued_days(
    table: DayTable,
    reissues: DataFrame,
    feed_files: DataFrame,
    areas: PortAreas,
    extra_days: Collection[date] = (),
) -> DataFrame:
    """Overwrite each reissued day with its current revision, and return a change summary.

    The summary has a row for every day that is landed, listed in ``feed_files`` or in
    ``extra_days``. Only overwritten partitions are diffed row by row; the rest are just counted.
    """
    days = reissued_days(feed_files)
    incoming = materialize(
        filter_near_ports(current_reissues(reissues, feed_files), areas), "reissued"
    )
    diff_counts = (
        incoming.selectExpr("*", "1 AS sign")
        .unionByName(table.read(days).selectExpr("*", "-1 AS sign"))
        .groupBy(*schemas.REPORTS.names)
        .agg(expr("sum(sign) AS net"))
        .groupBy("file_date")
        .agg(
            *exprs(
                "sum(greatest(net, 0)) AS rows_added",
                "sum(greatest(-net, 0)) AS rows_removed",
            )
        )
    )
    pre_overwrite_stats = materialize(
        _rows_per_day(table, "rows_before").join(diff_counts, "file_date", "full"),
        "balance",
    )
    table.replace_days(incoming, days)
    return (
        days_table(table.spark, extra_days, "file_date")
        .join(current_revisions(feed_files), "file_date", "full")
        .join(pre_overwrite_stats, "file_date", "full")
        .join(_rows_per_day(table, "rows_after"), "file_date", "left")
        .fillna(0)
        .select(
            "file_date",
            "revision",
            "rows_before",
            "rows_after",
            "rows_added",
            "rows_removed",
        )
    )


def _rows_per_day(table: DayTable, alias: str) -> DataFrame:
    return table.read().groupBy("file_date").agg(expr(f"count(*) AS {alias}"))
