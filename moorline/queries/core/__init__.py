"""Core pipeline jobs from raw reports to port calls, writing and validating one table at a time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moorline import schemas
from moorline.operators import cleaning, vessels
from moorline.plans.model import TrafficModel
from moorline.plans.warehouse import PORT_POSITION_COLUMNS, TRACK_COLUMNS
from moorline.queries.support import (
    output_store,
    publish,
    raw_reports,
    unmaterialized_pings,
)
from moorline.rules import DEFAULT_RULES, Rules


def clean_positions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Clean and deduplicate reports into one typed row per vessel and timestamp.

    Reports without an MMSI, a timestamp or valid coordinates are dropped, and blank strings become
    null. Deduplication uses a deterministic ordering, so reruns produce the same result.
    """
    reports, timeline = raw_reports(spark, folder)
    build_positions = partial(cleaning.clean_positions, reports, timeline, rules)
    return publish(spark, output, "clean_positions", build_positions)


def quarantine_reports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine every report dropped during cleaning, with its rejection reason.

    The stored table includes all raw columns. Each dropped occurrence gets its own row, so the
    quarantined and clean row counts add up to the feed's row count.
    """
    rejected = cleaning.rejected_reports(*raw_reports(spark, folder))
    quarantined = output_store(spark, output).write("quarantine_reports", rejected)
    return quarantined.selectExpr(
        "mmsi", "base_date_time", "lat", "lon", "sog", "status", "file_date", "reason"
    )


def vessel_profiles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build a profile of each vessel's type, name, hull number and length.

    Individual reports can have missing or corrupt values, so the most frequent value across pings
    is used. Length is the maximum reported value.
    """
    pings = unmaterialized_pings(spark, folder, "mmsi", *vessels.PROFILE_COLUMNS)
    return publish(
        spark, output, "vessel_profiles", lambda: vessels.vessel_profiles(pings)
    )


def flag_position_spikes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute implied speeds for cargo and tanker tracks and flag implausible positions.

    Returns one row per ping for vessels profiled as cargo ships or tankers, regardless of the type
    in the ping itself. Spikes are retained so that they can be inspected.
    """
    model = TrafficModel.of_archive(
        spark, folder, *schemas.POSITIONS.names, rules=rules
    )
    return publish(
        spark,
        output,
        "flag_position_spikes",
        lambda: model.tracks.selectExpr(*TRACK_COLUMNS),
    )


def identity_conflicts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find vessel-days on which one MMSI was broadcast from multiple locations at once.

    A single bad position fix causes two impossible jumps, away from the track and back. Five in a
    day suggest a second vessel.
    """
    model = TrafficModel.of_archive(spark, folder, rules=rules)
    return publish(spark, output, "identity_conflicts", lambda: model.conflicts)


def port_positions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Match trusted cargo and tanker pings to ports, with one row per ping and containing port.

    ``vessel_type`` comes from the vessel profile, and ``vessel_type_code`` from the ping itself.
    """
    model = TrafficModel.of_archive(
        spark, folder, *schemas.POSITIONS.names, rules=rules
    )

    def build_port_positions() -> DataFrame:
        return model.port_positions.selectExpr(*PORT_POSITION_COLUMNS)

    return publish(
        spark, output, "port_positions", build_port_positions, ports=model.ports
    )


def port_visits(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sessionize in-port pings into visits, with stationary time and quality flags.

    Only a gap of over six hours splits a visit; speed changes and day boundaries do not. Each
    stationary ping adds the interval until the visit's next ping to the stationary time.
    """
    model = TrafficModel.of_archive(spark, folder, rules=rules)
    return publish(spark, output, "port_visits", lambda: model.visits)


def port_call_facts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the fact table of cargo and tanker port calls and their durations.

    Returns one row per visit with at least an hour of stationary time and no identity conflict.
    Calls near either end of the data's time range are kept with ``is_complete`` set to false;
    exclude them when comparing durations.
    """
    model = TrafficModel.of_archive(
        spark, folder, *vessels.PROFILE_COLUMNS, rules=rules
    )
    return publish(
        spark, output, "port_call_facts", lambda: model.call_facts, ports=model.ports
    )
