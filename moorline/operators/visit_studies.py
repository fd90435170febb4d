"""Visit-level diagnostics and threshold sensitivity analysis."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from moorline.functions.ais import STOPPED_STATUSES, is_at_rest, visit_id
from moorline.functions.scalars import exprs, round_scaled
from moorline.functions.times import (
    MINUTE,
    hours_between,
    micros_to_hours,
    micros_to_minutes,
    interval,
    to_micros,
    micros_between,
)
from moorline.operators.calls import IS_COMPLETE, join_pings_to_calls, meets_min_rest
from moorline.operators.spatial import CircleIndex
from moorline.operators.timeline import Timeline
from moorline.operators.visits import (
    flag_conflicted_visits,
    aggregate_stays,
    merge_stays,
    port_stays,
)
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.scratch import materialize


def visit_gap_sweep(
    port_positions_df: DataFrame,
    conflicts_df: DataFrame,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
    gap_minutes: Sequence[int] = (30, 60, 120, 180, 360, 720, 1440),
) -> DataFrame:
    """Compute visits, calls and at-rest hours per port for each visit gap threshold.

    Pings are sessionized once, with the shortest gap. Longer gaps only merge the resulting stays.
    """
    stays_df = port_stays(
        port_positions_df, timeline, timedelta(minutes=min(gap_minutes)), rules
    )
    exploded_df = stays_df.repartition("mmsi", "port_code").selectExpr(
        "*", f"explode({_sql_array(gap_minutes)}) AS gap_minutes"
    )
    visits_df = merge_stays(
        exploded_df, ["mmsi", "port_code", "gap_minutes"], f"gap_minutes * {MINUTE}L"
    )
    return _aggregate_by_port(visits_df, "gap_minutes", conflicts_df, rules)


def port_radius_sweep(
    trusted_df: DataFrame,
    ports_df: DataFrame,
    conflicts_df: DataFrame,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
    percentages: Sequence[int] = (25, 50, 100, 150, 200),
) -> DataFrame:
    """Compute visits, calls and at-rest hours per port with its radius scaled by each percentage.

    Call counts plateau around a well-chosen radius. Further growth indicates excluded berths or a
    nearby anchorage. Pings are matched and shuffled once, using the largest radius.
    """
    port_index = CircleIndex.build(
        ports_df,
        "port_code",
        "radius_km",
        reach_km=f"radius_km * ({max(percentages)} / 100)",
    )
    in_radius = "percent -> distance_km <= radius_km * (percent / 100)"
    pings_df = (
        timeline.sliced(port_index.match(trusted_df))
        .repartition(*timeline.keys("port_code"))
        .selectExpr(
            "*",
            f"explode(filter({_sql_array(percentages)}, {in_radius})) AS radius_percent",
        )
    )
    stays_df = aggregate_stays(
        pings_df, timeline.keys("port_code", "radius_percent"), rules.visit_gap, rules
    )
    visits_df = merge_stays(
        stays_df, ["mmsi", "port_code", "radius_percent"], to_micros(rules.visit_gap)
    )
    return _aggregate_by_port(visits_df, "radius_percent", conflicts_df, rules)


def call_threshold_sweep(
    visit_pings_df: DataFrame,
    conflicts_df: DataFrame,
    rest_knots: Sequence[float] = (0.25, 0.5, 1.0, 2.0),
    min_rest_minutes: Sequence[int] = (30, 60, 120, 240),
) -> DataFrame:
    """Count calls for each at-rest speed and minimum rest time, from pings with ``visit_seq``."""
    speed_literals = [f"{float(knots)}D" for knots in rest_knots]
    rest_times = _sql_array(
        [
            f"struct({speed} AS rest_knots, coalesce(sum(micros_to_next) "
            f"FILTER (WHERE sog_knots < {speed}), 0) AS rest_micros)"
            for speed in speed_literals
        ]
    )
    visits_df = visit_pings_df.groupBy("mmsi", "port_code", "visit_seq").agg(
        *exprs(
            "min(observed_at) AS entered_at",
            "max(observed_at) AS exited_at",
            f"{rest_times} AS rests",
        )
    )
    min_rest_expr = f"explode({_sql_array(min_rest_minutes)}) AS min_rest_minutes"
    param_cols = ["rest_knots", "min_rest_minutes"]
    totals_df = (
        flag_conflicted_visits(visits_df, conflicts_df)
        .filter("NOT has_identity_conflict")
        .selectExpr("mmsi", "inline(rests)")
        .selectExpr("*", min_rest_expr)
        .filter(f"rest_micros >= min_rest_minutes * {MINUTE}L")
        .groupBy(*param_cols)
        .agg(
            *exprs(
                "count(*) AS call_count",
                "count(DISTINCT mmsi) AS vessel_count",
                f"sum({micros_to_hours('rest_micros')}) AS at_rest_hours",
            )
        )
    )
    param_grid_df = visit_pings_df.sparkSession.sql(
        f"SELECT explode({_sql_array(speed_literals)}) AS rest_knots"
    )
    return (
        param_grid_df.selectExpr("*", min_rest_expr)
        .join(totals_df, param_cols, "left")
        .fillna(0)
    )


def visit_outcomes(
    visits_df: DataFrame, ports_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each port's visits by why they did or didn't become calls, using the first match."""
    conditions = {
        "quarantined": "has_identity_conflict",
        "passed_through": "first_at_rest_at IS NULL",
        "short_stops": f"NOT {meets_min_rest(rules)}",
        "incomplete_calls": f"NOT ({IS_COMPLETE})",
        "complete_calls": "true",
    }
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    count_exprs = (f"count_if(outcome = '{name}') AS {name}" for name in conditions)
    counts_df = (
        visits_df.selectExpr("port_code", f"CASE {branches} END AS outcome")
        .groupBy("port_code")
        .agg(*exprs("count(*) AS visit_count", *count_exprs))
    )
    return ports_df.select("port_code").join(counts_df, "port_code", "left").fillna(0)


def status_lag(
    calls_df: DataFrame,
    port_positions_df: DataFrame,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each call's reported navigational status with the stop detected from speed."""
    call_cols = ["port_call_id", "mmsi", "port_code", "first_at_rest_at"]
    pings_df = join_pings_to_calls(calls_df, port_positions_df, timeline)
    stop_declared = f"(nav_status_code IN {STOPPED_STATUSES}) IS TRUE"
    first_declared = f"min(observed_at) FILTER (WHERE {stop_declared})"
    return pings_df.groupBy(*call_cols).agg(
        *exprs(
            f"{first_declared} AS first_declared_at",
            f"{micros_to_minutes(micros_between('first_at_rest_at', first_declared))} AS lag_minutes",
            f"count_if({is_at_rest(rules)} AND NOT {stop_declared}) AS undeclared_rest_pings",
            f"count_if(sog_knots >= {rules.rest_knots} AND {stop_declared}) AS declared_moving_pings",
        )
    )


def call_draft_changes(
    calls_df: DataFrame,
    port_positions_df: DataFrame,
    timeline: Timeline,
    min_change_m: float = 0.3,
) -> DataFrame:
    """Classify each call as loading or discharging cargo from its first and last reported draft.

    Ballast and fuel alone can change the draft slightly, so less than ``min_change_m`` counts as
    ``unchanged``. A call without any draft in the range that AIS can encode is ``unknown``.
    """
    valid_draft_filter = "FILTER (WHERE draft_m > 0 AND draft_m <= 25.5)"
    drafts_df = (
        join_pings_to_calls(calls_df, port_positions_df, timeline)
        .groupBy("port_call_id", "mmsi", "port_code")
        .agg(
            *exprs(
                f"min_by(draft_m, observed_at) {valid_draft_filter} AS draft_in_m",
                f"max_by(draft_m, observed_at) {valid_draft_filter} AS draft_out_m",
            )
        )
    )
    return drafts_df.selectExpr(
        "*",
        f"{round_scaled('draft_out_m - draft_in_m', 1)} AS draft_change_m",
        f"""CASE WHEN draft_change_m IS NULL THEN 'unknown'
                 WHEN draft_change_m >= {min_change_m} THEN 'loaded'
                 WHEN draft_change_m <= -{min_change_m} THEN 'discharged'
                 ELSE 'unchanged' END AS cargo_move""",
    )


def rest_episodes(
    port_positions_df: DataFrame, timeline: Timeline, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group a visit's consecutive at-rest pings into episodes that end at the visit's next ping."""
    within = ["port_code"]
    gap = interval(rules.visit_gap)
    pings_df = port_positions_df.selectExpr(
        "mmsi", "port_code", "observed_at", f"{is_at_rest(rules)} AS resting"
    )
    neighbours_df = timeline.with_neighbours(
        timeline.sliced(pings_df),
        previous=["observed_at", "resting"],
        following=["observed_at"],
        within=within,
    ).selectExpr(
        "*",
        f"(observed_at <= prev.observed_at + {gap}) IS NOT TRUE AS enters",
        f"IF(next.observed_at <= observed_at + {gap}, next.observed_at, observed_at) AS until",
    )
    sessionized_df = timeline.with_running_counts(
        neighbours_df,
        {"visit_seq": "enters", "episodes": "resting AND (enters OR NOT prev.resting)"},
        within=within,
    )

    # Keep each visit's first ping even if it is moving, because the visit id is derived from it.
    visit_keys = ["mmsi", "port_code", "visit_seq"]
    episodes_df = materialize(
        sessionized_df.filter("resting OR enters")
        .groupBy(*exprs(*visit_keys, "IF(resting, episodes, NULL) AS episode"))
        .agg(
            *exprs(
                "min(observed_at) AS observed_at",
                "max(until) AS ended_at",
                "count(*) AS ping_count",
            )
        ),
        "rest-runs",
    )
    visits_df = episodes_df.groupBy(*visit_keys).agg(
        *exprs(
            f"{visit_id(entry='min(observed_at)')} AS visit_id",
            "min(episode) AS first_episode",
        )
    )
    return timeline.join(
        episodes_df.filter("episode IS NOT NULL"), visits_df, *visit_keys[1:]
    ).selectExpr(
        "visit_id",
        "episode - first_episode + 1 AS episode_seq",
        "mmsi",
        "port_code",
        "observed_at AS started_at",
        "ended_at",
        "ping_count",
        f"{hours_between('observed_at', 'ended_at')} AS rest_hours",
    )


def waiting_before_calls(
    calls_df: DataFrame,
    trusted_df: DataFrame,
    port_index: CircleIndex,
    approach_index: CircleIndex,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
    lookback: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Compute the time at rest before each call, in the port's approaches but outside any port.

    Waiting counts from ``lookback`` before the call, or from the end of the vessel's previous
    call there if that is later.
    """
    call_cols = ["port_call_id", "mmsi", "port_code", "entered_at"]
    lookback_df = calls_df.selectExpr(
        *call_cols,
        f"entered_at - {interval(lookback)} AS earliest",
        "lag(exited_at) OVER (PARTITION BY mmsi, port_code ORDER BY entered_at) AS previous_exit",
    )
    tracks_df = trusted_df.selectExpr("mmsi", "observed_at", "lat", "lon", "sog_knots")
    at_rest_df = timeline.with_neighbours(tracks_df, following=["observed_at"]).filter(
        is_at_rest(rules)
    )
    anchored_df = approach_index.match(port_index.outside(at_rest_df))
    gap = micros_between("observed_at", "next.observed_at")
    observed_wait = f"sum({gap}) FILTER (WHERE {gap} <= {to_micros(rules.visit_gap)})"
    waits_df = (
        timeline.join_periods(
            anchored_df, lookback_df, "earliest", "entered_at", "port_code"
        )
        .filter(
            "observed_at < entered_at AND (observed_at > previous_exit) IS NOT FALSE"
        )
        .groupBy("port_call_id")
        .agg(
            *exprs(
                "count(*) AS waiting_pings",
                "min(observed_at) AS first_waiting_at",
                f"{micros_to_hours(observed_wait)} AS waiting_hours",
            )
        )
    )
    call_waits_df = calls_df.selectExpr(*call_cols).join(
        waits_df, "port_call_id", "left"
    )
    return call_waits_df.fillna(0, ["waiting_pings", "waiting_hours"])


def _aggregate_by_port(
    visits_df: DataFrame, param_col: str, conflicts_df: DataFrame, rules: Rules
) -> DataFrame:
    is_call = (
        f"rest_micros >= {to_micros(rules.min_call_rest)} AND NOT has_identity_conflict"
    )
    return (
        flag_conflicted_visits(visits_df, conflicts_df)
        .groupBy(param_col, "port_code")
        .agg(
            *exprs(
                "count(*) AS visit_count",
                "count_if(position_count = 1) AS single_ping_visits",
                f"count_if({is_call}) AS call_count",
                f"sum({micros_to_hours('rest_micros')}) AS at_rest_hours",
            )
        )
    )


def _sql_array(values: Sequence[object]) -> str:
    return f"array({', '.join(map(str, values))})"
