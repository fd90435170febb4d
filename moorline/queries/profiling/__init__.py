"""Profiling queries for the feed's contents, data quality and reporting intervals."""

from pyspark.sql import DataFrame, SparkSession

from moorline.operators import gaps, profiling
from moorline.operators.profiling import Area
from moorline.plans.model import TrafficModel
from moorline.queries.support import port_model, raw_reports
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.archive import Archive


def profile_raw_feed(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count duplicates, implausible speeds, blank IMO numbers and invalid coordinates.

    One row per daily file, computed on raw rows. Review outlier files before landing them.
    """
    return profiling.profile_files(Archive(spark, folder).reports, rules)


def duplicate_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinguish exact duplicate reports from conflicting ones.

    Counts duplicate keys by their number of distinct position and speed versions. Keys with a
    single version are harmless.
    """
    return profiling.duplicate_versions(Archive(spark, folder).reports)


def late_report_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile late-arriving reports to help size the daily run's lookback window.

    One row per file and delay in days; the delay is negative for reports dated after their file.
    """
    return profiling.late_report_profile(Archive(spark, folder).reports)


def speeding_by_type(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top eight vessel types by number of implausible speed reports.

    High-speed craft can exceed 50 knots, but on a tanker that speed indicates a faulty sensor.
    """
    return profiling.speeding_by_type(Archive(spark, folder).reports, rules)


def approx_heavy_transmitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter MMSIs that account for about 1% or more of a daily file.

    One row per file and MMSI, with an estimated row count. These are usually factory defaults.
    """
    return profiling.frequent_transmitters(Archive(spark, folder).reports)


def area_reports(spark: SparkSession, folder: str, area: Area = Area()) -> DataFrame:
    """Return the raw cargo ship reports for one harbour.

    ``area`` specifies the harbour and the vessel types. No cleaning is applied.
    """
    return profiling.filter_area(Archive(spark, folder).reports, area).selectExpr(
        "mmsi",
        "base_date_time",
        "lat",
        "lon",
        "sog",
        "status",
        "vessel_type",
        "vessel_name",
    )


def status_distribution(
    spark: SparkSession, folder: str, area: Area = Area()
) -> DataFrame:
    """Count the harbour's cargo ship reports and vessels by navigational status.

    Shows how reliable this manually set field is. A vessel counts under every status it reported.
    """
    return profiling.status_distribution(area_reports(spark, folder, area))


def busiest_vessels(spark: SparkSession, folder: str, area: Area = Area()) -> DataFrame:
    """Return the top five cargo ships in the harbour by report count."""
    return profiling.busiest_vessels(area_reports(spark, folder, area))


def vessels_that_moved(
    spark: SparkSession, folder: str, area: Area = Area(), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top five cargo ships by report count that both moved and stopped in the harbour.

    Vessels that never moved are excluded because they have no arrivals or departures to analyse.
    """
    return profiling.vessels_that_moved(area_reports(spark, folder, area), rules)


def state_changes(
    spark: SparkSession,
    folder: str,
    mmsi: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reduce each raw track to its stops, departures and status changes.

    Keeps each vessel's first report and any whose state or status differs from the previous one.
    """
    return profiling.state_changes(*raw_reports(spark, folder, mmsi=mmsi), rules=rules)


def ping_gap_stats(
    spark: SparkSession, folder: str, mmsi: int | None = None
) -> DataFrame:
    """Compute the median, 95th percentile and maximum gap between reports for each vessel.

    Gaps are measured in seconds between raw reports, so a duplicate timestamp gives a gap of zero.
    """
    return gaps.ping_gap_stats(*raw_reports(spark, folder, mmsi=mmsi))


def fleet_gap_stats(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the exact fleet-wide distribution of gaps between pings, in seconds.

    One row for each of ``cargo``, ``tanker``, ``other`` and ``all``.
    ``gaps_over_limit`` counts the gaps long enough to split a visit.
    """
    model = TrafficModel.of_archive(spark, folder, rules=rules)
    return gaps.fleet_gap_stats(model.pings, model.vessels, model.timeline, rules)


def approx_gap_quantiles(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate ping gap quantiles for each port, as a measure of receiver coverage.

    Gaps are the seconds between one vessel's pings at the port. Their count and maximum are exact.
    """
    model = port_model(spark, folder, rules=rules)
    return gaps.estimate_port_gaps(model.port_positions, model.timeline)
