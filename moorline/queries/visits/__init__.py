"""Port visit analyses: feed outages, threshold sensitivity and activity during visits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moorline.functions.times import micros_to_seconds
from moorline.operators import outages, visit_studies, visits
from moorline.operators.tracks import FIX_COLUMNS
from moorline.plans.model import TrafficModel
from moorline.queries.support import output_store, port_model, unmaterialized_pings
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.archive import Archive
from moorline.sources.scratch import materialize


def hourly_port_activity(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    day: date = date(2024, 1, 14),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count one day's in-port pings by hour and port, and also write a copy pivoted by port.

    Consecutive zeros at one port while others are active indicate an outage. Hours with no pings at
    any port are omitted.
    """
    model = port_model(spark, folder, rules=rules)
    store = output_store(spark, output)
    counts = outages.hourly_port_activity(
        model.port_positions_on(day), model.ports, day
    )
    stored_counts = store.write("hourly_port_activity", counts)
    port_codes = sorted(
        port.port_code for port in model.ports.select("port_code").collect()
    )
    store.write(
        "hourly_port_activity_wide", outages.pivot_ports(stored_counts, port_codes)
    )
    return stored_counts


def feed_outages(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect periods when one port had no pings while other ports were still active.

    One row per gap of over three hours between a port's pings, across all vessel types.
    """
    port_index = visits.index_ports(Archive(spark, folder).ports)
    active_periods = outages.port_spells(
        port_index.match(unmaterialized_pings(spark, folder, *FIX_COLUMNS)), rules
    )
    return outages.detect_feed_outages(materialize(active_periods, "spells"), rules)


def outage_aware_visits(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build visits without splitting on outages, marking those adjacent to an outage as incomplete.

    A port's outage time is excluded from gaps and time at rest, and reported as ``outage_hours``.
    """
    model = port_model(spark, folder, rules=rules)
    return outages.build_outage_aware_visits(
        model.port_positions,
        _outage_context(model),
        model.bounds,
        model.timeline,
        rules,
    )


def vessel_silences(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find reporting gaps of cargo ships and tankers, and flag those an outage may explain.

    One row per gap of over six hours between trusted pings, with the port at either end, if any.
    """
    model = TrafficModel.of_archive(spark, folder, rules=rules)
    gaps = materialize(
        outages.vessel_silences(model.trusted, model.timeline, rules), "silences"
    )
    return outages.explain_silences(
        gaps, model.port_index, _outage_context(model), rules
    )


def number_visits(
    spark: SparkSession,
    folder: str,
    mmsi: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Label each in-port ping with its visit number and gaps to adjacent pings in that visit."""
    model = port_model(spark, folder, mmsi=mmsi, rules=rules)
    return visits.number_visits(model.port_positions, model.timeline, rules).selectExpr(
        "mmsi",
        "port_code",
        "observed_at",
        "visit_seq",
        f"{micros_to_seconds('micros_since_prev')} AS seconds_since_prev",
        f"{micros_to_seconds('micros_to_next')} AS seconds_to_next",
    )


def visit_gap_sweep(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure the sensitivity of each port's visits and calls to the visit gap threshold.

    One row per port and threshold, from 30 minutes to a day. Choose a threshold where the counts
    plateau.
    """
    model = port_model(spark, folder, rules=rules)
    return visit_studies.visit_gap_sweep(
        model.port_positions, model.conflicts, model.timeline, rules
    )


def port_radius_sweep(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure the sensitivity of each port's visits and calls to its radius.

    One row per port and radius, from 0.25 to 2 times the configured radius.
    """
    model = TrafficModel.of_archive(spark, folder, rules=rules)
    return visit_studies.port_radius_sweep(
        model.trusted, model.ports, model.conflicts, model.timeline, rules
    )


def call_threshold_sweep(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure the sensitivity of the call count to the at-rest speed and minimum time at rest.

    One row per combination of four speeds and four durations, around the defaults of 0.5 knots and
    one hour.
    """
    model = port_model(spark, folder, rules=rules)
    visit_pings = visits.number_visits(model.port_positions, model.timeline, rules)
    return visit_studies.call_threshold_sweep(visit_pings, model.conflicts)


def visit_outcomes(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each port's visits by the reason they did or didn't qualify as calls.

    Each visit has exactly one outcome: quarantined, passing through, too short, incomplete call or
    complete call.
    """
    model = port_model(spark, folder, rules=rules)
    return visit_studies.visit_outcomes(model.visits, model.ports, rules)


def status_lag(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure how far the crew-reported status lags behind the actual stop for each call.

    The lag runs from the first stationary ping to the first with status "moored" or "at anchor".
    This lag is why stops are detected from speed rather than status.
    """
    model = port_model(spark, folder, "nav_status_code", rules=rules)
    return visit_studies.status_lag(
        model.calls, model.port_positions, model.timeline, rules
    )


def call_draft_changes(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Infer whether each call loaded or discharged cargo from the vessel's reported draft.

    One row per call. Draft is entered manually, so many cargo operations show as ``unchanged``.
    """
    model = port_model(spark, folder, "draft_m", rules=rules)
    return visit_studies.call_draft_changes(
        model.calls, model.port_positions, model.timeline
    )


def rest_episodes(
    spark: SparkSession,
    folder: str,
    mmsi: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the continuous stationary periods within each visit.

    Many short periods indicate speed jitter during berthing; a few long ones indicate a berth
    shift. Their durations sum to the visit's time at rest.
    """
    model = port_model(spark, folder, mmsi=mmsi, rules=rules)
    return visit_studies.rest_episodes(model.port_positions, model.timeline, rules)


def waiting_before_calls(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute how long each vessel waited just outside a port before its call there.

    One row per call. Waiting time is time at rest within 10 km of the port's circle in the 48 hours
    before entry.
    """
    model = TrafficModel.of_archive(spark, folder, rules=rules)
    approach_index = visits.index_ports(model.ports, model.rules.port_margin_km)
    return visit_studies.waiting_before_calls(
        model.calls,
        model.trusted,
        model.port_index,
        approach_index,
        model.timeline,
        rules,
    )


def _outage_context(model: TrafficModel) -> DataFrame:
    active_periods = outages.port_spells(
        model.port_index.match(model.pings), model.rules
    )
    return outages.build_outage_context(
        materialize(active_periods, "spells"), model.rules
    )
