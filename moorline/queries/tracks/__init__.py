"""Queries on per-vessel tracks and identity history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moorline.functions.times import day_of
from moorline.operators import cleaning, identities, logbook, trajectories
from moorline.plans.model import StoredModel, TrafficModel
from moorline.queries.support import built_warehouse, raw_reports, unmaterialized_pings
from moorline.rules import DEFAULT_RULES, Rules


def vessel_daily_activity(
    spark: SparkSession,
    folder: str,
    mmsi: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute daily distance, at-rest and anomaly metrics for each cargo ship and tanker.

    One row per vessel and day. Impossible jumps are counted but excluded from the distance.
    """
    model = TrafficModel.of_archive(spark, folder, mmsi=mmsi, rules=rules)
    return trajectories.vessel_daily_activity(model.tracks, model.timeline, rules)


def resample_tracks(
    spark: SparkSession,
    folder: str,
    mmsi: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Resample tracks to 30-minute intervals, giving point-in-time snapshots of the fleet.

    Positions are interpolated only between pings at most six hours apart, with an implied speed of
    at most 60 knots.
    """
    model = TrafficModel.of_archive(spark, folder, mmsi=mmsi, rules=rules)
    return trajectories.resample_tracks(model.trusted, model.timeline, rules)


def simplify_tracks(
    spark: SparkSession,
    folder: str,
    mmsi: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Simplify tracks with an error tolerance of 200 metres.

    Returns the retained pings unchanged. The error is measured at each dropped ping's timestamp.
    """
    model = TrafficModel.of_archive(spark, folder, mmsi=mmsi, rules=rules)
    return trajectories.simplify_tracks(model.trusted, model.timeline, rules)


def vessel_name_history(
    spark: SparkSession, folder: str, mmsi: int | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each vessel's name, IMO number and call sign.

    One row per vessel, attribute and validity period. ``valid_to`` is null for the current value.
    """
    reports, timeline = raw_reports(spark, folder, mmsi=mmsi)
    candidates = timeline.sliced(cleaning.valid_reports(reports))
    pings = cleaning.deduplicate_pings(candidates, timeline, cleaning.TEXT_COLUMNS)
    return identities.vessel_name_history(pings, timeline)


def vessel_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group MMSIs into connected components linked by shared IMO numbers or call signs.

    One row per MMSI. Links are transitive, and each group is identified by its smallest MMSI.
    """
    pings = unmaterialized_pings(spark, folder, "mmsi", "imo", "call_sign")
    return identities.group_vessel_identities(pings)


def split_shared_identities(
    spark: SparkSession,
    folder: str,
    mmsi: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Split the pings of each day with an identity conflict into one sub-track per transmitter.

    One row per ping. Sub-tracks are numbered from 1 each day and contain no impossible jumps.
    """
    model = TrafficModel.of_archive(spark, folder, mmsi=mmsi, rules=rules)
    return identities.split_shared_identities(
        model.tracks, model.conflicts, model.timeline, rules
    )


def vessel_logbook(
    spark: SparkSession,
    folder: str,
    mmsi: int | None = None,
    day: date | None = None,
    port: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each vessel's state intervals: at rest, moving, unseen or quarantined.

    A vessel's intervals are contiguous. Only the stored warehouse tables are read. ``day`` and
    ``port`` filter to the matching intervals without clipping them.
    """
    model = StoredModel(built_warehouse(spark, folder, rules).store, rules, mmsi)
    entries = logbook.build_vessel_logbook(
        model.trusted, model.port_positions, model.conflicts, model.timeline, rules
    )
    if day is not None:
        overlaps_day = (
            f"DATE '{day}' BETWEEN {day_of('started_at')} AND {day_of('ended_at')}"
        )
        entries = entries.filter(overlaps_day)
    return entries if port is None else entries.filter(entries["port_code"] == port)
