"""End-to-end warehouse jobs: full rebuilds, quality checks, daily upserts and backfills."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moorline import schemas
from moorline.operators.boxes import PortAreas
from moorline.plans import funnel, landing
from moorline.plans.port_changes import change_ports
from moorline.plans.refresh import CallTable
from moorline.plans.warehouse import Warehouse, table_sizes
from moorline.queries.support import built_warehouse, landed_warehouse, output_root
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.archive import Archive
from moorline.sources.feed import DailyFeed
from moorline.sources.ports import write_ports
from moorline.sources.scratch import scratch_path
from moorline.sources.tables import distinct_days


def build_warehouse(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the seven derived tables from the landed reports and return their sizes.

    Unlike in :mod:`moorline.queries.core`, only reports near a port are used to determine adjacent
    pings, vessel profiles and the data's time range.
    """
    return table_sizes(landed_warehouse(spark, folder, output, rules).build())


def run_quality_checks(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build a warehouse and return the results of the twenty data quality checks.

    Failed checks are non-blocking. The failing rows are written to ``check_violations``.
    """
    warehouse = landed_warehouse(spark, folder, output, rules)
    warehouse.build()
    return warehouse.check().results


def feed_to_call_facts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full pipeline, from daily files and a port list in CSV to stored, checked port calls.

    Returns the port call fact table. Failed checks are logged and stored, but no rows are dropped.
    """
    archive = Archive(spark, folder)
    feed, days = DailyFeed.unpack(archive.reports, scratch_path(spark, "feed"))
    warehouse = Warehouse(spark, output_root(spark, output), rules)
    warehouse.run(
        feed, _write_ports_csv(archive.ports), *_date_bounds(days), allow_missing=True
    )
    return warehouse.store.read("port_call_facts", schemas.PORT_CALLS)


def daily_call_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the daily upsert for the archive's last day and return all calls with their change type.

    The table is first loaded as of the previous day. ``change_type`` is ``insert``, ``update`` or
    ``unchanged``; calls invalidated by late reports are deleted and not returned.
    """
    archive = Archive(spark, folder)
    warehouse = Warehouse(spark, output_root(spark, output), rules)
    landed = warehouse.landed
    areas = PortAreas.around(archive.ports, rules)
    calls = CallTable(warehouse.live_calls_root, archive.ports, rules)
    days = distinct_days(archive.reports, "file_date")
    historical_days = days[:-1]
    incremental_days = days[-1:]

    landing.land_reports(landed, archive.reports, historical_days, areas)
    calls.refresh(landed, historical_days)

    landing.land_reports(landed, archive.reports, incremental_days, areas)
    changes = calls.refresh(landed, incremental_days).selectExpr(
        "port_call_id", "change_type"
    )
    return (
        calls.read()
        .join(changes, "port_call_id", "left")
        .fillna("unchanged", "change_type")
    )


def refresh_calls_after_reissue(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply corrected and withdrawn files, and return the call inserts, updates and deletes.

    A call's ID depends on its entry time, so a changed entry time produces a delete and an insert.
    """
    archive = Archive(spark, folder)
    warehouse = landed_warehouse(spark, folder, output, rules)
    calls = warehouse.live_calls()
    calls.refresh(warehouse.landed, warehouse.landed.days())

    days = landing.reissued_days(archive.feed_files)
    corrected_reports = landing.current_reissues(archive.reissues, archive.feed_files)
    landing.land_reports(warehouse.landed, corrected_reports, days, warehouse.areas())
    return calls.refresh(warehouse.landed, days)


def report_funnel(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the reports remaining after each pipeline stage, from daily file to port call.

    One row per file. Counts are non-increasing from left to right, showing where rows are dropped.
    """
    archive = Archive(spark, folder)
    return funnel.report_funnel(archive.reports, archive.ports, rules)


def backfill_new_ports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    initial_port_count: int = 5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build a warehouse for a subset of ports, backfill the rest and return the changes per port.

    The initial ports are the first by port code. Their calls can change too, because reports near
    the new ports affect tracks and vessel profiles.
    """
    archive = Archive(spark, folder)
    warehouse = Warehouse(spark, output_root(spark, output), rules)
    feed, days = DailyFeed.unpack(archive.reports, scratch_path(spark, "feed"))
    warehouse.load_ports(
        _write_ports_csv(archive.ports.orderBy("port_code").limit(initial_port_count))
    )
    warehouse.land(feed, *_date_bounds(days), allow_missing=True)
    warehouse.build()
    return change_ports(warehouse, feed, _write_ports_csv(archive.ports))


def describe_warehouse(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Describe the type, unit, meaning, nulls and range of each column in the seven derived tables.

    Only those tables are read. The result is also written alongside them as ``data_dictionary``.
    """
    return built_warehouse(spark, folder, rules).describe()


def _write_ports_csv(ports: DataFrame) -> str:
    path = scratch_path(ports.sparkSession, "ports-csv")
    write_ports(ports, path)
    return path


def _date_bounds(days: list[date]) -> tuple[date, date]:
    return min(days, default=date.max), max(days, default=date.min)
