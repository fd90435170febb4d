"""Derive typical sea lanes between ports as centre lines with corridor widths."""

from datetime import timedelta

from pyspark.sql import DataFrame

from moorline.functions.geo import (
    bearing_deg,
    cartesian_km,
    distance_from_km,
    wrap_degrees,
)
from moorline.functions.scalars import exprs
from moorline.functions.times import interval, to_micros, period_number
from moorline.operators.lookup import Lookup
from moorline.operators.timeline import Timeline
from moorline.operators.tracks import FIX_COLUMNS
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.scratch import materialize

_ROUTE_KEYS = ["from_port", "to_port"]


def compute_voyage_waypoints(
    legs: DataFrame,
    trusted_pings: DataFrame,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
    num_segments: int = 20,
    resolution: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Resample each voyage to equidistant points, numbered ``waypoint`` 0 to ``num_segments``.

    Resampling by distance aligns voyages regardless of speed and waiting time. Legs that return to
    the same port follow no lane and are excluded. Waypoints are not interpolated across reporting
    gaps longer than ``rules.visit_gap``. Pings are averaged per ``resolution`` period, which bounds
    the size of a voyage's window partition regardless of its reporting rate.
    """
    voyage_keys = ["from_call_id", *_ROUTE_KEYS]
    pings = timeline.join_periods(
        trusted_pings.selectExpr("mmsi", *FIX_COLUMNS),
        legs.filter("from_port != to_port"),
        "departed_at",
        "arrived_at",
    )
    downsampled = pings.groupBy(
        *exprs(
            *voyage_keys,
            f"{period_number('observed_at', to_micros(resolution))} AS period",
        )
    ).agg(*exprs("min(observed_at) AS observed_at", *_centre("avg({})")))

    voyage_window = "PARTITION BY from_call_id"
    running_window = "PARTITION BY from_call_id ORDER BY period"
    within_max_gap = f"observed_at <= prev.observed_at + {interval(rules.visit_gap)}"
    steps = (
        downsampled.selectExpr(
            "*",
            f"lag(struct({', '.join(FIX_COLUMNS)})) OVER ({running_window}) AS prev",
        )
        .selectExpr(
            "*",
            f"sum(coalesce({distance_from_km('prev')}, 0)) OVER ({running_window}) AS sailed_km",
        )
        .selectExpr(
            "*",
            f"try_divide(sailed_km, max(sailed_km) OVER ({voyage_window})) * {num_segments} AS reached",
        )
        .selectExpr("*", f"lag(reached) OVER ({running_window}) AS started")
        .filter(f"reached > started AND {within_max_gap}")
    )
    step_fraction = "(waypoint - started) / (reached - started)"
    return (
        steps.selectExpr(
            "*", "explode(sequence(int(started), int(reached))) AS waypoint"
        )
        .filter("waypoint > started OR started = 0")
        .selectExpr(
            *voyage_keys,
            "waypoint",
            f"prev.lat + (lat - prev.lat) * {step_fraction} AS lat",
            f"prev.lon + {wrap_degrees('lon - prev.lon')} * {step_fraction} AS lon",
        )
    )


def build_sea_lanes(
    waypoints: DataFrame, min_voyages: int = 3, coverage: float = 0.9
) -> DataFrame:
    """Compute the lane's centre, course and width for each route and waypoint.

    The centre is the median position, so it is robust to occasional detours. ``width_km`` is the
    cross-track width of the corridor that contains the ``coverage`` fraction of voyages.
    """
    waypoints = materialize(waypoints, "waypoints")
    waypoint_keys = [*_ROUTE_KEYS, "waypoint"]
    route_window = f"PARTITION BY {', '.join(_ROUTE_KEYS)} ORDER BY waypoint"
    neighbour_window = f"{route_window} ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING"
    centres = (
        waypoints.groupBy(*waypoint_keys)
        .agg(*exprs("count(*) AS voyage_count", *_centre("percentile_approx({}, 0.5)")))
        .filter(f"voyage_count >= {min_voyages}")
        .selectExpr(
            "*",
            f"first(struct(lat, lon)) OVER ({neighbour_window}) AS behind",
            f"last(struct(lat, lon)) OVER ({neighbour_window}) AS ahead",
        )
        .selectExpr(
            *waypoint_keys,
            "voyage_count",
            "struct(lat, lon) AS centre",
            f"sum({distance_from_km('behind')}) OVER ({route_window}) AS along_km",
            f"pmod({bearing_deg('behind.lat', 'behind.lon', 'ahead.lat', 'ahead.lon')}, 360) "
            "AS course_deg",
        )
    )
    bearing = bearing_deg("centre.lat", "centre.lon", "lat", "lon")
    cross_track_km = (
        f"abs({distance_from_km('centre')} * sin(radians({bearing} - course_deg)))"
    )
    return (
        Lookup.store(centres, "lane-centres")
        .join(waypoints, waypoint_keys)
        .groupBy(*centres.columns)
        .agg(*exprs(f"2 * percentile_approx({cross_track_km}, {coverage}) AS width_km"))
        .selectExpr(
            *waypoint_keys,
            "centre.*",
            "along_km",
            "course_deg",
            "width_km",
            "voyage_count",
        )
    )


def _centre(agg_template: str) -> list[str]:
    """Build aggregate expressions for the ``lat`` and ``lon`` of a group's centre.

    Aggregating in Cartesian coordinates avoids the discontinuity at the antimeridian.
    """
    x, y, z = (agg_template.format(axis) for axis in cartesian_km())
    return [
        f"degrees(atan2({z}, hypot({x}, {y}))) AS lat",
        f"degrees(atan2({y}, {x})) AS lon",
    ]
