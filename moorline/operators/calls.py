"""Build port calls: visits that meet the minimum time at rest and have no identity conflict."""

from pyspark.sql import DataFrame

from moorline import schemas
from moorline.functions.ais import is_at_rest, vessel_group
from moorline.functions.scalars import exprs, round_scaled
from moorline.functions.times import (
    hours_to_micros,
    hours_between,
    micros_to_minutes,
    to_micros,
    micros_between,
)
from moorline.operators.timeline import Timeline
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.scratch import ScratchTable, materialize

MILESTONES = ("entered_at", "first_at_rest_at", "last_at_rest_at", "exited_at")
IS_COMPLETE = "NOT (starts_at_window_edge OR ends_at_window_edge)"


def meets_min_rest(rules: Rules) -> str:
    """Return a SQL predicate checking that unrounded ``at_rest_hours`` meets the call minimum."""
    return f"({hours_to_micros('at_rest_hours')} >= {to_micros(rules.min_call_rest)})"


def filter_qualifying_visits(
    visits: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep the visits that qualify as port calls."""
    return visits.filter(f"{meets_min_rest(rules)} AND NOT has_identity_conflict")


def classify_vessel_group(df: DataFrame) -> DataFrame:
    """Add ``vessel_group`` based on ``vessel_type_code``: cargo, tanker, or null."""
    return df.selectExpr("*", f"{vessel_group('vessel_type_code')} AS vessel_group")


def with_call_metrics(visits: DataFrame) -> DataFrame:
    """Add the rounded output durations and ``is_complete`` to visits."""
    approach_minutes = micros_to_minutes(
        micros_between("entered_at", "first_at_rest_at")
    )
    return visits.selectExpr(
        "* EXCEPT (at_rest_hours)",
        f"{round_scaled(hours_between('entered_at', 'exited_at'), 2)} AS time_in_port_hours",
        f"{round_scaled('at_rest_hours', 2)} AS at_rest_hours",
        f"{round_scaled(approach_minutes, 1)} AS approach_minutes",
        f"{IS_COMPLETE} AS is_complete",
    )


def build_base_calls(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build port calls without the vessel and port dimension attributes."""
    calls = with_call_metrics(
        classify_vessel_group(filter_qualifying_visits(visits, rules))
    )
    return calls.withColumnRenamed("visit_id", "port_call_id")


def build_port_calls(
    visits: DataFrame,
    vessels: DataFrame,
    ports: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the fact table: one row per call, with its vessel, port, milestones and durations."""
    return (
        build_base_calls(visits, rules)
        .join(vessels.selectExpr("mmsi", "imo", "vessel_name", "length_m"), "mmsi")
        .join(ports.selectExpr("port_code", "port_name"), "port_code")
        .selectExpr(*schemas.PORT_CALLS.names)
    )


def join_pings_to_calls(
    calls: DataFrame, port_positions: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return the in-port pings that belong to a call, each with that call's id and milestones."""
    periods = calls.selectExpr("port_call_id", "mmsi", "port_code", *MILESTONES)
    return timeline.join_periods(
        port_positions, periods, "entered_at", "exited_at", "port_code"
    )


def select_primary_calls(
    calls: DataFrame,
    port_positions: DataFrame,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Deduplicate calls where overlapping port circles produce several calls for one stop.

    Calls conflict if they share an at-rest ping. They are ranked by ``rest_distance_m``, the mean
    distance of their at-rest pings from the port, and then by port code. A call is kept unless it
    conflicts with a higher-ranked call that is kept. This is resolved by iterating over the
    conflicting pairs only, with one iteration for every two edges of the longest chain.
    """
    rest_pings = join_pings_to_calls(
        calls, port_positions.filter(is_at_rest(rules)), timeline
    )
    rest_pings = rest_pings.select(
        "port_call_id", "mmsi", "observed_at", "distance_to_port_km"
    )
    rest_pings = materialize(rest_pings, "resting")
    distance = "floor(avg(distance_to_port_km) * 1000 + 0.5) AS rest_distance_m"
    scored = calls.join(
        rest_pings.groupBy("port_call_id").agg(*exprs(distance)), "port_call_id"
    )
    scored = materialize(scored, "calls")

    ranks = scored.selectExpr(
        "port_call_id", "struct(rest_distance_m, port_code) AS rank"
    )
    ranked = rest_pings.join(ranks, "port_call_id")
    better, worse = (
        ranked.selectExpr(
            "mmsi", "observed_at", f"port_call_id AS {side}", f"rank AS {side}_rank"
        )
        for side in ("better", "worse")
    )
    conflicts = better.join(worse, ["mmsi", "observed_at"]).filter(
        "better_rank < worse_rank"
    )
    conflicts = materialize(conflicts.select("better", "worse").distinct(), "rivals")

    pending = conflicts
    dropped_table = ScratchTable(calls.sparkSession, "beaten")
    dropped_ids = None
    while dropped_ids is None or not pending.isEmpty():
        resolved = pending.join(
            pending.selectExpr("worse AS better"), "better", "left_anti"
        )
        dropped_ids = dropped_table.append(resolved.selectExpr("worse AS port_call_id"))
        pending = conflicts.join(dropped_ids.toDF("better"), "better", "left_anti")
        pending = pending.join(dropped_ids.toDF("worse"), "worse", "left_anti")

    counts = conflicts.selectExpr("explode(array(better, worse)) AS port_call_id")
    counts = counts.groupBy("port_call_id").agg(*exprs("count(*) AS rival_count"))
    primary_calls = scored.join(dropped_ids, "port_call_id", "left_anti")
    return primary_calls.join(counts, "port_call_id", "left").fillna(0, "rival_count")


def call_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two call tables into inserts, updates and deletes, labelled by ``change_type``.

    Deletes carry the old values; inserts and updates carry the new values.
    """
    call_struct = f"struct({', '.join(schemas.PORT_CALLS.names)})"
    before = old.selectExpr("port_call_id", f"{call_struct} AS old")
    after = new.selectExpr("port_call_id", f"{call_struct} AS new")
    return (
        before.join(after, "port_call_id", "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "coalesce(new, old) AS call",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' "
            "ELSE 'update' END AS change_type",
        )
        .selectExpr("call.*", "change_type")
    )


def apply_call_changes(calls: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from :func:`call_changes` to a call table. Idempotent."""
    upserts = changes.filter("change_type != 'delete'").drop("change_type")
    return calls.join(changes, "port_call_id", "left_anti").unionByName(upserts)
