"""Helpers shared by the built-in jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moorline.operators.boxes import PortAreas
from moorline.operators.cleaning import clean_positions
from moorline.operators.timeline import Timeline
from moorline.plans.checks import publish_checked, require_invariants
from moorline.plans.landing import land_reports
from moorline.plans.model import TrafficModel
from moorline.plans.warehouse import Warehouse
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.archive import Archive, is_warehouse, filter_by_mmsi
from moorline.sources.scratch import ScratchTable, scratch_path, scratch_scope
from moorline.sources.tables import TableStore, distinct_days


def output_root(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new path in the shared scratch space."""
    return output or scratch_path(spark, "output")


def output_store(spark: SparkSession, output: str | None) -> TableStore:
    """Return a table store rooted at :func:`output_root`."""
    return TableStore(spark, output_root(spark, output))


def raw_reports(
    spark: SparkSession, folder: str, mmsi: int | None = None
) -> tuple[DataFrame, Timeline]:
    """Return an archive's raw reports, optionally filtered by MMSI, and their timeline."""
    reports = filter_by_mmsi(Archive(spark, folder).reports, mmsi)
    return reports, Timeline.measure(reports, "base_date_time")


def port_model(
    spark: SparkSession,
    folder: str,
    *extra_columns: str,
    rules: Rules = DEFAULT_RULES,
    mmsi: int | None = None,
) -> TrafficModel:
    """Return the traffic model of an archive or warehouse, for jobs that only need port data."""
    if is_warehouse(spark, folder):
        return Warehouse(spark, folder, rules).model(*extra_columns, mmsi=mmsi)
    return TrafficModel.of_archive(
        spark, folder, *extra_columns, rules=rules, mmsi=mmsi
    )


def landed_warehouse(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> Warehouse:
    """Create a warehouse with the archive's ports and land each daily file's original version."""
    archive = Archive(spark, folder)
    warehouse = Warehouse(spark, output_root(spark, output), rules)
    areas = PortAreas.around(warehouse.store.write("ports", archive.ports), rules)
    days = distinct_days(archive.reports, "file_date")
    land_reports(warehouse.landed, archive.reports, days, areas)
    return warehouse


def built_warehouse(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> Warehouse:
    """Open the warehouse in ``folder``, or build a temporary one if ``folder`` is an archive."""
    if is_warehouse(spark, folder):
        return Warehouse(spark, folder, rules)
    warehouse = landed_warehouse(spark, folder, rules=rules)
    warehouse.build()
    return warehouse


def publish(
    spark: SparkSession,
    output: str | None,
    name: str,
    build_table: Callable[[], DataFrame],
    **parent_tables: DataFrame,
) -> DataFrame:
    """Build, validate and write a table, then clean up its intermediate scratch data."""
    result = ScratchTable(spark, name)
    with scratch_scope(spark):
        if output:
            return publish_checked(
                TableStore(spark, output), name, build_table(), **parent_tables
            )
        return require_invariants(name, result.append(build_table()), **parent_tables)


def unmaterialized_pings(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Return the given columns of an archive's cleaned pings, for jobs that read them only once."""
    return clean_positions(*raw_reports(spark, folder), columns=columns)


def slow_pings(spark: SparkSession, folder: str, threshold_knots: float) -> DataFrame:
    """Return the MMSI, timestamp, position and speed of an archive's pings below a speed threshold.

    Deduplication keeps the slowest conflicting report, so the filter can be pushed to the scan.
    """
    reports = Archive(spark, folder).reports.filter(f"sog < {threshold_knots}")
    columns = ["mmsi", "observed_at", "lat", "lon", "sog_knots"]
    return clean_positions(
        reports, Timeline.measure(reports, "base_date_time"), columns=columns
    )
