"""Standalone data quality checks, and drill-down queries for diagnosing failures."""

from pyspark.sql import DataFrame, SparkSession

from moorline.operators import overlaps, quality, spatial, vessels
from moorline.plans.model import StoredModel, TrafficModel
from moorline.queries.support import built_warehouse, port_model, unmaterialized_pings
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.archive import Archive
from moorline.sources.scratch import materialize


def check_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls and placeholder values in every column of each daily file.

    One row per file and column. ``failed`` is set if the MMSI, timestamp or position is ever null.
    """
    return quality.profile_missing_values(Archive(spark, folder).reports)


def check_accepted_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find values in the feed's coded fields that the AIS standard doesn't allow.

    One row per field and invalid value, with report and vessel counts. Nulls pass.
    """
    return quality.find_invalid_codes(Archive(spark, folder).reports)


def check_repeated_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (vessel, timestamp) keys in the feed.

    Only valid reports are checked. File dates distinguish within-file from cross-file duplicates.
    """
    return quality.find_duplicate_reports(Archive(spark, folder).reports)


def check_unique_imo(spark: SparkSession, folder: str) -> DataFrame:
    """Find IMO numbers shared by multiple MMSIs.

    One row per IMO number, based on the vessel profiles. These suggest reflagging or corrupt MMSIs.
    """
    pings = unmaterialized_pings(spark, folder, "mmsi", *vessels.PROFILE_COLUMNS)
    return quality.find_shared_imo_numbers(vessels.vessel_profiles(pings))


def check_zone_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Find geofences that reference a port missing from the port list.

    Codes must match exactly, so case and whitespace mismatches also fail. Null codes pass.
    """
    archive = Archive(spark, folder)
    zones = archive.geofences.selectExpr(
        "zone_id", "zone_name", "zone_kind", "port_code"
    )
    return quality.check_relationship(zones, "port_code", archive.ports)


def check_geofences_disjoint(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of overlapping geofences, which would double-count pings.

    Each pair is returned once. Zones without a valid centre and radius are ignored.
    """
    return spatial.overlapping_circles(Archive(spark, folder).geofences, "zone_id")


def check_overlapping_visits(
    spark: SparkSession,
    folder: str,
    mmsi: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find pairs of visits by the same trusted vessel that overlap in time.

    The check passes if the result is empty. Failures usually come from overlapping port circles.
    """
    visits = materialize(
        port_model(spark, folder, mmsi=mmsi, rules=rules).visits, "visits"
    )
    return quality.check_no_overlapping_visits(visits)


def overlap_report(
    spark: SparkSession,
    folder: str,
    mmsi: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List all pairs of overlapping visits, with every vessel name reported under their MMSI.

    Includes visits with an identity conflict. Multiple names suggest multiple vessels.
    """
    model = port_model(spark, folder, "vessel_name", mmsi=mmsi, rules=rules)
    return overlaps.overlap_report(_overlaps(model), model.pings)


def overlap_pings(
    spark: SparkSession,
    folder: str,
    mmsi: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the first 80 pings around each overlap, with port, implied speeds and spike flag.

    The window starts an hour before the earlier visit. Pings that fall only in a third port are
    excluded.
    """
    model = port_model(spark, folder, mmsi=mmsi, rules=rules)
    return overlaps.overlap_pings(
        _overlaps(model), model.tracks, model.port_index, model.timeline
    )


def diagnose_visit_overlaps(
    spark: SparkSession,
    folder: str,
    mmsi: int | None = None,
    port: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Classify each pair of overlapping visits in a warehouse by root cause.

    The causes are a shared MMSI, overlapping port circles, a bad position fix and a round trip. All
    except a shared MMSI fail the overlap check. One row per pair; only stored tables are read.
    """
    model = StoredModel(built_warehouse(spark, folder, rules).store, rules, mmsi)
    return overlaps.diagnose_overlaps(
        model.visits, model.tracks, model.port_positions, model.timeline, rules, port
    )


def _overlaps(model: TrafficModel) -> DataFrame:
    intervals = model.visits.selectExpr("mmsi", *overlaps.PAIR_COLUMNS)
    return materialize(
        overlaps.find_overlapping_visits(materialize(intervals, "visits")), "overlaps"
    )
