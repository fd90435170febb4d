"""Contiguous state intervals for each vessel: at rest, moving, unseen or quarantined."""

from pyspark.sql import DataFrame

from moorline.functions.ais import is_at_rest
from moorline.functions.scalars import exprs
from moorline.functions.times import day_of, hours_between, to_micros, micros_between
from moorline.operators.timeline import Timeline
from moorline.rules import DEFAULT_RULES, Rules


def build_vessel_logbook(
    trusted_pings: DataFrame,
    port_positions: DataFrame,
    conflicts: DataFrame,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge a vessel's consecutive ping-to-ping steps with the same state and port into one row.

    A step is ``unseen`` if it exceeds the visit gap, and ``quarantined`` if it starts or ends on a
    day with an MMSI conflict. All other steps use the speed and nearest port of their first ping.
    """
    ping_cols = ["mmsi", "observed_at", "sog_knots"]
    candidates = port_positions.select(
        *ping_cols, "port_code", "distance_to_port_km"
    ).unionByName(trusted_pings.select(*ping_cols), allowMissingColumns=True)
    dated = candidates.selectExpr("*", f"{day_of('observed_at')} AS conflict_date")
    conflict_days = conflicts.selectExpr("mmsi", "conflict_date", "true AS shared")
    flagged = timeline.sliced(
        timeline.join(dated, conflict_days, "conflict_date", how="left")
    )
    pings = timeline.first_per_instant(flagged, ["distance_to_port_km", "port_code"])
    steps = timeline.with_neighbours(
        timeline.settle(pings, "logbook-pings"),
        previous=["observed_at", "sog_knots", "port_code", "shared"],
        following=["observed_at", "shared"],
    ).filter("next.observed_at IS NOT NULL")

    entries = steps.selectExpr("*", f"{_step_state_expr('', 'next.', rules)} AS entry")
    entry_changed = f"entry IS DISTINCT FROM {_step_state_expr('prev.', '', rules)}"
    return (
        timeline.with_running_counts(entries, {"run": entry_changed})
        .groupBy("mmsi", "run", "entry")
        .agg(
            *exprs(
                "min(observed_at) AS started_at",
                "max(next.observed_at) AS ended_at",
                "count(*) AS step_count",
            )
        )
        .selectExpr(
            *("mmsi", "started_at", "ended_at", "entry.*"),
            f"{hours_between('started_at', 'ended_at')} AS duration_hours",
            "step_count",
        )
    )


def _step_state_expr(start_prefix: str, end_prefix: str, rules: Rules) -> str:
    """Return a SQL struct of a step's state and port, given the column prefixes of its two pings."""
    gap = micros_between(f"{start_prefix}observed_at", f"{end_prefix}observed_at")
    state_override = (
        f"CASE WHEN {gap} > {to_micros(rules.visit_gap)} THEN 'unseen' "
        f"WHEN {start_prefix}shared OR {end_prefix}shared THEN 'quarantined' END"
    )
    motion_state = (
        f"IF({is_at_rest(rules, f'{start_prefix}sog_knots')}, 'at rest', 'moving')"
    )
    return (
        f"struct(coalesce({state_override}, {motion_state}) AS state, "
        f"IF({state_override} IS NULL, {start_prefix}port_code, NULL) AS port_code)"
    )
