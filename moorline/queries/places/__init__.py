"""Geospatial queries on vessel movement, stops and encounters beyond the port circles."""

from pyspark.sql import DataFrame, SparkSession

from moorline.functions.times import day_of
from moorline.operators import places, visits
from moorline.operators.tracks import FIX_COLUMNS
from moorline.plans.model import TrafficModel
from moorline.queries.support import slow_pings, unmaterialized_pings
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.archive import Archive
from moorline.sources.tables import distinct_days


def geofence_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Join each cleaned ping to every geofence that contains it.

    Includes all vessel types. Zones may be nested or duplicated, cross the antimeridian or cover a
    pole.
    """
    pings = unmaterialized_pings(spark, folder, "mmsi", *FIX_COLUMNS)
    return places.match_geofences(pings, Archive(spark, folder).geofences)


def berth_stays(
    spark: SparkSession,
    folder: str,
    mmsi: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the berth stays of cargo ships and tankers, with their durations.

    One row per run of consecutive pings at one berth with at least an hour at rest.
    """
    model = TrafficModel.of_archive(spark, folder, mmsi=mmsi, rules=rules)
    return places.berth_stays(
        model.trusted, Archive(spark, folder).geofences, model.timeline, rules
    )


def berth_utilisation(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the fraction of each day that each berth is occupied by cargo ships or tankers.

    One row per berth, including idle berths, for each day with any ping. Overlapping stays are not
    double-counted.
    """
    model = TrafficModel.of_archive(spark, folder, rules=rules)
    zones = Archive(spark, folder).geofences
    stays = places.berth_stays(model.trusted, zones, model.timeline, rules)
    return places.berth_utilisation(
        stays, zones, distinct_days(model.pings, day_of("observed_at"))
    )


def nearest_zone_to_stops(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the nearest geofence for each stationary ping outside all geofences.

    A distance just over the radius indicates an undersized geofence; a large distance indicates a
    missing one.
    """
    pings = slow_pings(spark, folder, rules.rest_knots)
    return places.find_nearest_zone_to_stops(
        pings, Archive(spark, folder).geofences, rules
    )


def vessel_encounters(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find pairs of vessels that loitered close together at sea, by day.

    A contact is two pings below 2 knots, within 500 metres and ten minutes, away from all ports.
    Such encounters allow ship-to-ship cargo transfers without a port call.
    """
    approach_index = visits.index_ports(
        Archive(spark, folder).ports, rules.port_margin_km
    )
    return places.find_vessel_encounters(
        slow_pings(spark, folder, places.LOITERING_KNOTS), approach_index
    )


def traffic_density_grid(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate moving and stationary cargo ship and tanker traffic at three grid resolutions.

    One row per non-empty cell, at 1, 8 and 64 cells per degree.
    """
    return places.traffic_density_grid(
        TrafficModel.of_archive(spark, folder, rules=rules).trusted, rules
    )


def discover_stop_areas(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect quays and anchorages by clustering stationary pings.

    One row per cell of about 400 metres with at least five stationary pings. Adjacent cells form an
    area, identified by its first cell from the south-west.
    """
    model = TrafficModel.of_archive(spark, folder, rules=rules)
    return places.discover_stop_areas(model.trusted, model.port_index, rules)
