"""Build cargo ship and tanker tracks, and detect anomalies from implied speeds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from moorline.functions.ais import is_jump
from moorline.functions.geo import distance_from_km, knots
from moorline.functions.scalars import exprs
from moorline.functions.times import day_of, epoch_micros
from moorline.operators.timeline import Timeline
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.scratch import ScratchTable

FIX_COLUMNS = ("observed_at", "lat", "lon")
SPEED_COLUMNS = ("knots_from_prev", "knots_to_next")
IS_SEGMENT_ENDPOINT = "(knots_from_prev IS NULL OR knots_to_next IS NULL)"


def in_scope_positions(
    positions_df: DataFrame,
    vessels_df: DataFrame,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Keep pings of vessels whose most frequent type is in scope, adding it as ``vessel_type``."""
    in_scope_df = vessels_df.filter(
        f"vessel_type_code BETWEEN {rules.min_vessel_type} AND {rules.max_vessel_type}"
    )
    return timeline.join(
        positions_df, in_scope_df.selectExpr("mmsi", "vessel_type_code AS vessel_type")
    )


def implied_speeds(
    positions_df: DataFrame, timeline: Timeline, *within: str
) -> DataFrame:
    """Add the implied speeds from the previous ping and to the next one.

    The ``within`` columns further partition each vessel's pings.
    """
    df = positions_df.selectExpr("*", f"{epoch_micros('observed_at')} AS instant")
    fix_cols = ["instant", "lat", "lon"]
    return timeline.with_neighbours(
        df, previous=fix_cols, following=fix_cols, within=within
    ).selectExpr(
        "* EXCEPT (instant, prev, next)",
        f"{knots(distance_from_km('prev'), 'instant - prev.instant')} AS knots_from_prev",
        f"{knots(distance_from_km('next'), 'next.instant - instant')} AS knots_to_next",
    )


def day_with_neighbours(positions_df: DataFrame, day: date) -> DataFrame:
    """Return one day's fixes (``side`` 0) and each vessel's nearest fixes before and after it.

    Lookback and lookahead are unbounded. Each side has one row per reported vessel type, with the
    ``ping_count`` it represents, so the vessel's most frequent type can still be computed exactly.
    """
    side = f"int(sign(date_diff({day_of('observed_at')}, DATE '{day}'))) AS side"
    sort_key = f"side * {epoch_micros('observed_at')}"
    nearest_exprs = (f"min_by({name}, {sort_key}) AS {name}" for name in FIX_COLUMNS)
    return (
        positions_df.selectExpr("*", side, "IF(side = 0, observed_at, NULL) AS _at")
        .groupBy("mmsi", "vessel_type_code", "side", "_at")
        .agg(*exprs(*nearest_exprs, "count(*) AS ping_count"))
        .drop("_at")
    )


def speeds_within_segments(
    positions_df: DataFrame, segment_keys: Sequence[str]
) -> DataFrame:
    """Compute :func:`implied_speeds` within small track segments, without crossing boundaries."""
    return implied_speeds(
        positions_df, Timeline(), *(key for key in segment_keys if key != "mmsi")
    )


def fill_boundary_speeds(endpoints_df: DataFrame) -> DataFrame:
    """Fill in missing speeds, given the first and last pings of all of a vessel's segments."""
    aliases = {speed: f"inward_{speed}" for speed in SPEED_COLUMNS}
    return implied_speeds(
        endpoints_df.withColumnsRenamed(aliases), Timeline()
    ).selectExpr(
        f"* EXCEPT ({', '.join([*aliases, *aliases.values()])})",
        *(f"coalesce({alias}, {speed}) AS {speed}" for speed, alias in aliases.items()),
    )


def store_with_speeds(
    sliced_df: DataFrame, timeline: Timeline, columns: Sequence[str]
) -> DataFrame:
    """Materialize ``columns`` with their :func:`implied_speeds`, reading an expensive input once.

    Each slice is written independently. The few pings at slice boundaries then have their missing
    speeds filled in and are appended again.
    """
    table = ScratchTable(sliced_df.sparkSession, "pings")
    stored_df = table.append(
        speeds_within_segments(sliced_df, timeline.keys()).selectExpr(
            *columns,
            *SPEED_COLUMNS,
            f"{timeline.is_sliced} AND {IS_SEGMENT_ENDPOINT} AS superseded",
        )
    )
    if not timeline.has_slices:
        return stored_df.drop("superseded")
    boundary_df = fill_boundary_speeds(
        stored_df.filter("superseded").drop("superseded")
    )
    if timeline.period_bits:
        boundary_df = boundary_df.repartitionByRange("observed_at", "mmsi")
    stored_df = table.append(boundary_df.selectExpr("*", "false AS superseded"))
    return stored_df.filter("NOT superseded").drop("superseded")


def flag_position_spikes(
    speeds_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``is_position_spike`` to pings with :func:`implied_speeds`.

    A spike implies an impossible speed to both neighbours. A ping with only one impossible speed
    may be a real vessel reappearing after a gap, so it is not flagged.
    """
    is_spike = " AND ".join(is_jump(rules, speed) for speed in SPEED_COLUMNS)
    return speeds_df.selectExpr("*", f"{is_spike} AS is_position_spike")


def trusted_positions(tracks_df: DataFrame) -> DataFrame:
    """Filter out position spikes."""
    return tracks_df.filter("NOT is_position_spike")


def steady_positions(tracks_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep pings with no impossible jump on either side. This also drops pairs of bad fixes."""
    return tracks_df.filter(
        " AND ".join(f"NOT {is_jump(rules, speed)}" for speed in SPEED_COLUMNS)
    )


def identity_conflicts(tracks_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find vessel-days with enough impossible jumps that several transmitters must share the id."""
    jumps_df = tracks_df.filter(is_jump(rules))
    return conflict_days(
        jumps_df.selectExpr("mmsi", f"{day_of('observed_at')} AS day", "1 AS jumps"),
        rules,
    )


def conflict_days(jumps_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute :func:`identity_conflicts` from partial ``jumps`` counts by vessel and ``day``."""
    return (
        jumps_df.filter("jumps > 0")
        .groupBy(*exprs("mmsi", "day AS conflict_date"))
        .agg(*exprs("sum(jumps) AS impossible_jumps"))
        .filter(f"impossible_jumps > {rules.max_daily_jumps}")
    )


def conflict_alerts(
    speeds_df: DataFrame, timeline: Timeline, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return :func:`identity_conflicts` with the threshold breach time and peak implied speed."""
    jumps_df = speeds_df.filter(is_jump(rules)).selectExpr(
        "mmsi",
        "observed_at",
        "knots_from_prev",
        f"{day_of('observed_at')} AS conflict_date",
    )
    running_counts_df = timeline.with_running_counts(
        timeline.settle(jumps_df, "jumps"), {"so_far": "true"}, within=["conflict_date"]
    )
    return (
        running_counts_df.groupBy("mmsi", "conflict_date")
        .agg(
            *exprs(
                "count(*) AS impossible_jumps",
                f"min(observed_at) FILTER (WHERE so_far > {rules.max_daily_jumps}) AS alert_at",
                "max(knots_from_prev) AS max_knots",
            )
        )
        .filter("alert_at IS NOT NULL")
    )
