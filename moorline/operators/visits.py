"""Match pings to ports and sessionize them into visits.

Visits are built in two stages. Pings are first aggregated into *stays* within each time slice of a
track. Consecutive stays separated by a short gap are then merged. The second stage reads only a few
rows per visit, so a vessel's whole history at a port fits in one task even when its pings don't.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from moorline.functions.ais import is_at_rest, visit_id
from moorline.functions.geo import haversine_km
from moorline.functions.scalars import exprs
from moorline.functions.times import (
    day_of,
    micros_to_hours,
    interval,
    to_micros,
    micros_between,
)
from moorline.operators.spatial import CircleIndex
from moorline.operators.timeline import SLICE, Timeline
from moorline.operators.tracks import FIX_COLUMNS
from moorline.rules import DEFAULT_RULES, Rules

_SINCE_PREVIOUS_STAY = micros_between("prev.exited_at", "entered_at")


def index_ports(ports: DataFrame, margin_km: float = 0) -> CircleIndex:
    """Build a spatial index of optionally buffered port circles; matches include ``port_code``."""
    return CircleIndex.build(ports, "port_code", reach_km=f"radius_km + {margin_km}")


def match_ports(positions: DataFrame, port_index: CircleIndex) -> DataFrame:
    """Return a row per ping and containing port, with ``port_code`` and ``distance_to_port_km``."""
    return port_index.match(positions, distance="distance_to_port_km")


def index_port_boundaries(ports: DataFrame) -> CircleIndex:
    """Build the spatial index for :func:`port_crossings`; matches include the ``port`` struct."""
    return CircleIndex.build(ports, "struct(port_code, lat, lon, radius_km) AS port")


def port_crossings(
    positions: DataFrame, boundary_index: CircleIndex, timeline: Timeline
) -> DataFrame:
    """Return an ``enter`` or ``exit`` event per port boundary crossed between consecutive pings.

    Each segment endpoint is matched to its ports, and the other is tested against only those ports.
    """
    segments = timeline.with_neighbours(
        positions.selectExpr("mmsi", *FIX_COLUMNS), previous=FIX_COLUMNS
    )
    endpoints = segments.selectExpr(
        "mmsi",
        "observed_at",
        "prev.observed_at AS previous_at",
        "stack(2, 'enter', lat, lon, prev.lat, prev.lon, 'exit', prev.lat, prev.lon, lat, lon) "
        "AS (crossing, lat, lon, other_lat, other_lon)",
    )
    other_distance_km = haversine_km("port.lat", "port.lon", "other_lat", "other_lon")
    return (
        boundary_index.match(endpoints)
        .filter(f"({other_distance_km} <= port.radius_km) IS NOT TRUE")
        .selectExpr("mmsi", "observed_at", "port.port_code", "crossing", "previous_at")
    )


def data_bounds(positions: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest ping times as ``data_start`` and ``data_end``."""
    return positions.selectExpr(
        "min(observed_at) AS data_start", "max(observed_at) AS data_end"
    )


def with_bounds(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add the single row of ``bounds`` to every row as the struct column ``bounds``."""
    return df.withColumn("bounds", bounds.selectExpr("struct(*)").scalar())


def aggregate_stays(
    pings: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    rules: Rules,
    *extra_aggs: str,
) -> DataFrame:
    """Sessionize pings by ``keys`` into one row per stay, splitting on gaps over ``max_gap``.

    The interval from an at-rest ping to the next ping counts as rest time. That interval isn't yet
    known for a stay's last ping, so ``ends_at_rest`` is kept for :func:`merge_stays`.
    ``extra_aggs`` are additional aggregate expressions.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY observed_at"
    gap = micros_between(f"lag(observed_at) OVER ({window})", "observed_at")
    is_same_stay = f"(_gap <= {to_micros(max_gap)}) IS TRUE"
    at_rest = is_at_rest(rules)
    return (
        pings.selectExpr(
            "*", f"{gap} AS _gap", f"lag({at_rest}) OVER ({window}) AS _was_resting"
        )
        .selectExpr(
            "*",
            f"count_if(NOT {is_same_stay}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS _stay",
        )
        .groupBy(*keys, "_stay")
        .agg(
            *exprs(
                "min(observed_at) AS entered_at",
                "max(observed_at) AS exited_at",
                "count(*) AS position_count",
                f"sum(IF({is_same_stay} AND _was_resting, _gap, 0)) AS rest_micros",
                f"min(observed_at) FILTER (WHERE {at_rest}) AS first_at_rest_at",
                f"max(observed_at) FILTER (WHERE {at_rest}) AS last_at_rest_at",
                f"max_by({at_rest}, observed_at) AS ends_at_rest",
                *extra_aggs,
            )
        )
        .drop("_stay")
    )


def merge_stays(
    stays: DataFrame,
    keys: Sequence[str],
    max_gap_micros: int | str,
    *extra_aggs: str,
    gap: str = _SINCE_PREVIOUS_STAY,
) -> DataFrame:
    """Merge stays at most ``max_gap_micros`` apart into visits, numbered by ``visit_seq``.

    ``gap`` is the SQL expression for the gap before a stay, and may reference any column of the
    previous stay as ``prev.<name>``. ``extra_aggs`` are additional aggregate expressions.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY entered_at"
    is_same_visit = f"({gap} <= {max_gap_micros}) IS TRUE"
    return (
        stays.selectExpr("*", f"lag(struct(*)) OVER ({window}) AS prev")
        .selectExpr(
            "*",
            f"count_if(NOT {is_same_visit}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS visit_seq",
        )
        .groupBy(*keys, "visit_seq")
        .agg(
            *exprs(
                "min(entered_at) AS entered_at",
                "max(exited_at) AS exited_at",
                "sum(position_count) AS position_count",
                f"sum(rest_micros + IF({is_same_visit} AND prev.ends_at_rest, {gap}, 0)) "
                "AS rest_micros",
                "min(first_at_rest_at) AS first_at_rest_at",
                "max(last_at_rest_at) AS last_at_rest_at",
                "max_by(ends_at_rest, entered_at) AS ends_at_rest",
                *extra_aggs,
            )
        )
    )


def port_stays(
    port_positions: DataFrame,
    timeline: Timeline,
    max_gap: timedelta,
    rules: Rules,
    *extra_aggs: str,
) -> DataFrame:
    """Apply :func:`aggregate_stays` per vessel, port and time slice."""
    keys = timeline.keys("port_code")
    return aggregate_stays(
        timeline.sliced(port_positions), keys, max_gap, rules, *extra_aggs
    ).drop(SLICE)


def summarize_visits(
    port_positions: DataFrame, timeline: Timeline, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per visit with its timestamps, ping count, time at rest and vessel type."""
    vessel_type_agg = "max(vessel_type) AS vessel_type"
    stays = port_stays(
        port_positions, timeline, rules.visit_gap, rules, vessel_type_agg
    )
    return merge_stays(
        stays, ["mmsi", "port_code"], to_micros(rules.visit_gap), vessel_type_agg
    )


def number_visits(
    port_positions: DataFrame, timeline: Timeline, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Label each in-port ping with its visit number, for ping-level analysis of visits.

    Adds ``visit_seq``, plus ``micros_since_prev`` and ``micros_to_next``: the gaps to the adjacent
    pings of the same visit, which are null at the visit boundaries.
    """
    partition_cols = ["port_code"]
    max_gap_micros = to_micros(rules.visit_gap)
    prev_gap = micros_between("prev.observed_at", "observed_at")
    next_gap = micros_between("observed_at", "next.observed_at")
    pings_with_gaps = timeline.with_neighbours(
        timeline.sliced(port_positions),
        previous=["observed_at"],
        following=["observed_at"],
        within=partition_cols,
    ).selectExpr(
        "* EXCEPT (prev, next)",
        f"IF({prev_gap} <= {max_gap_micros}, {prev_gap}, NULL) AS micros_since_prev",
        f"IF({next_gap} <= {max_gap_micros}, {next_gap}, NULL) AS micros_to_next",
    )
    start_conditions = {"visit_seq": "micros_since_prev IS NULL"}
    return timeline.with_running_counts(
        pings_with_gaps, start_conditions, within=partition_cols
    ).drop(SLICE)


def flag_window_edges(
    visits: DataFrame, bounds: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag visits that may be truncated by the start or end of the data's time range."""
    margin = interval(rules.visit_gap)
    return with_bounds(visits, bounds).selectExpr(
        "* EXCEPT (bounds)",
        f"entered_at <= bounds.data_start + {margin} AS starts_at_window_edge",
        f"exited_at >= bounds.data_end - {margin} AS ends_at_window_edge",
    )


def flag_conflicted_visits(visits: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Flag visits that overlap a day on which several transmitters shared their MMSI.

    Each vessel's collected list of conflict dates is bounded by the number of days in the history.
    """
    conflict_dates = conflicts.groupBy("mmsi").agg(
        *exprs("collect_list(conflict_date) AS _days")
    )
    has_conflict = f"exists(_days, day -> day BETWEEN {day_of('entered_at')} AND {day_of('exited_at')})"
    return visits.join(conflict_dates, "mmsi", "left").selectExpr(
        "* EXCEPT (_days)", f"{has_conflict} IS TRUE AS has_identity_conflict"
    )


def port_visits(
    port_positions: DataFrame,
    bounds: DataFrame,
    conflicts: DataFrame,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build all visits, flagged for possible truncation and MMSI conflicts."""
    return flag_visits(
        summarize_visits(port_positions, timeline, rules), bounds, conflicts, rules
    )


def flag_visits(
    visits: DataFrame,
    bounds: DataFrame,
    conflicts: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add the id and all flags to summarised visits, and project to the stored table's schema."""
    return flag_conflicted_visits(
        flag_window_edges(visits, bounds, rules), conflicts
    ).selectExpr(
        f"{visit_id()} AS visit_id",
        "mmsi",
        "port_code",
        "visit_seq",
        "entered_at",
        "exited_at",
        "position_count",
        f"{micros_to_hours('rest_micros')} AS at_rest_hours",
        "first_at_rest_at",
        "last_at_rest_at",
        "vessel_type AS vessel_type_code",
        "starts_at_window_edge",
        "ends_at_window_edge",
        "has_identity_conflict",
    )
