"""Queries on traffic in and between ports."""

from pyspark.sql import DataFrame, SparkSession

from moorline.operators import calls, port_traffic, visits, voyages
from moorline.operators.tracks import FIX_COLUMNS
from moorline.operators.vessels import PROFILE_COLUMNS
from moorline.plans.model import TrafficModel
from moorline.queries.support import output_store, port_model, unmaterialized_pings
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.archive import Archive
from moorline.sources.scratch import materialize


def port_dwell_stats(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute dwell time statistics per port from complete cargo ship and tanker calls.

    One row per port and vessel group, plus a rollup group ``all``. The quantiles are exact.
    """
    return port_traffic.port_dwell_stats(port_model(spark, folder, rules=rules).calls)


def primary_port_calls(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate calls where port circles overlap, keeping the call at the nearer port.

    ``rival_count`` is the number of other calls that share a stationary ping with this one.
    """
    model = port_model(spark, folder, *PROFILE_COLUMNS, rules=rules)
    facts = materialize(model.call_facts, "calls")
    return calls.select_primary_calls(
        facts, model.port_positions, model.timeline, rules
    )


def daily_port_traffic(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate daily arrivals, departures and vessel-hours for each port.

    One row per port and day that a call overlaps, with a rolling seven-day arrival count.
    """
    return port_traffic.daily_port_traffic(port_model(spark, folder, rules=rules).calls)


def hourly_port_occupancy(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the average and peak number of calling vessels per port and hour.

    A call occupies its port for the half-open interval [entry, exit). Empty hours are omitted.
    """
    return port_traffic.hourly_port_occupancy(
        port_model(spark, folder, rules=rules).calls
    )


def approx_distinct_vessels(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and all-time distinct vessels per port from stored daily sketches.

    One row per port and day, for all vessel types. Sketches are merged without rescanning pings.
    """
    port_index = visits.index_ports(Archive(spark, folder).ports)
    pings = port_index.match(unmaterialized_pings(spark, folder, "mmsi", *FIX_COLUMNS))
    sketches = port_traffic.daily_vessel_sketches(pings)
    stored_sketches = output_store(spark, output).write(
        "daily_vessel_sketches", sketches
    )
    return port_traffic.estimate_distinct_vessels(stored_sketches)


def voyage_legs(
    spark: SparkSession,
    folder: str,
    mmsi: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Link each call to the vessel's next call, with the time and distance between them.

    The next call may be at the same port. ``sailed_km`` is the distance along the track, and
    ``direct_km`` is the point-to-point distance.
    """
    model = TrafficModel.of_archive(spark, folder, mmsi=mmsi, rules=rules)
    return voyages.voyage_legs(model.calls, model.trusted, model.ports, model.timeline)


def port_flow_matrix(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the origin-destination matrix of traffic between ports.

    One row per pair that has legs. ``origin_share`` is its fraction of all legs from the origin.
    """
    return voyages.port_flow_matrix(port_model(spark, folder, rules=rules).legs)


def port_rank(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each port's centrality in the voyage graph.

    The score is PageRank, weighted by the legs between different ports. Scores sum to 1.
    """
    model = port_model(spark, folder, rules=rules)
    return voyages.port_rank(model.legs, model.ports)


def earliest_port_reach(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the earliest arrival from each port to every other over time-respecting paths.

    Models the spread of cargo or pests, which can transfer in port only to a ship that departs
    later. The minimum leg count and the earliest arrival may come from different paths.
    """
    return voyages.earliest_port_reach(port_model(spark, folder, rules=rules).legs)
