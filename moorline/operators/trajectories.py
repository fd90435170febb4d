"""Aggregate, resample and simplify vessel tracks."""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moorline.functions.ais import is_at_rest, is_jump
from moorline.functions.geo import (
    EARTH_RADIUS_KM,
    haversine_km,
    distance_from_km,
    knots,
    wrap_degrees,
)
from moorline.functions.scalars import exprs
from moorline.functions.times import (
    day_of,
    epoch_micros,
    to_micros,
    micros_between,
    period_number,
    period_start,
)
from moorline.operators.batches import (
    group_starts,
    map_groups_in_order,
    align_batches_to_groups,
)
from moorline.operators.timeline import SLICE, Timeline
from moorline.operators.tracks import FIX_COLUMNS
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.scratch import materialize

# Distance from a ping to its time-interpolated position between the ``before`` and ``after`` pings.
_INTERPOLATION_FRACTION = (
    "((instant - before.instant) / (after.instant - before.instant))"
)
_ERROR_KM = haversine_km(
    f"(before.lat + (after.lat - before.lat) * {_INTERPOLATION_FRACTION})",
    f"(before.lon + {wrap_degrees('after.lon - before.lon')} * {_INTERPOLATION_FRACTION})",
    "lat",
    "lon",
)


def vessel_daily_activity(
    tracks_df: DataFrame, timeline: Timeline, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate ping and anomaly counts, distance sailed and a stationary flag per vessel-day."""
    return (
        timeline.with_neighbours(tracks_df, previous=["lat", "lon"])
        .groupBy(*exprs("mmsi", f"{day_of('observed_at')} AS activity_date"))
        .agg(
            *exprs(
                "count(*) AS ping_count",
                "count_if(is_position_spike) AS spike_count",
                f"count_if({is_jump(rules)}) AS impossible_jumps",
                f"count_if(sog_knots > {rules.max_reported_knots}) AS implausible_speeds",
                f"sum(IF(prev.lat IS NULL OR {is_jump(rules)}, 0, {distance_from_km('prev')})) AS sailed_km",
                f"{is_at_rest(rules, 'max(sog_knots)')} AS is_stationary",
            )
        )
    )


def resample_tracks(
    trusted_df: DataFrame,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
    interval: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Resample positions at a fixed interval, interpolating between plausibly connected pings."""
    step_micros = to_micros(interval)
    gap = micros_between("observed_at", "next.observed_at")
    speed = knots(distance_from_km("next"), gap)
    is_connected = f"{gap} <= {to_micros(rules.visit_gap)} AND {speed} <= {rules.max_implied_knots}"
    first_tick = period_number("observed_at", step_micros)
    last_tick = period_number(
        f"IF({is_connected}, next.observed_at, observed_at)", step_micros
    )
    fraction = f"{micros_between('observed_at', 'tick_at')} / {gap}"
    return (
        timeline.with_neighbours(
            trusted_df.selectExpr("mmsi", *FIX_COLUMNS), following=FIX_COLUMNS
        )
        .selectExpr("*", f"explode(sequence({first_tick}, {last_tick})) AS tick")
        .selectExpr("*", f"{period_start('tick', step_micros)} AS tick_at")
        .filter(
            "tick_at = observed_at OR (tick_at > observed_at AND tick_at < next.observed_at)"
        )
        .selectExpr(
            "mmsi",
            "tick_at",
            f"lat + coalesce((next.lat - lat) * ({fraction}), 0) AS lat",
            f"lon + coalesce({wrap_degrees('next.lon - lon')} * ({fraction}), 0) AS lon",
            "tick_at != observed_at AS is_interpolated",
        )
        .selectExpr(
            "mmsi", "tick_at", "lat", f"{wrap_degrees('lon')} AS lon", "is_interpolated"
        )
    )


def simplify_tracks(
    trusted_df: DataFrame,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
    tolerance_km: float = 0.2,
) -> DataFrame:
    """Keep only the pings needed to interpolate all others by time to within ``tolerance_km``.

    Uses Douglas-Peucker with the synchronised distance of Meratnia and de By (2004). Gaps longer
    than the visit gap are never interpolated across. Hot keys are simplified per slice, and pings
    at slice boundaries are then dropped wherever the original pings stay within tolerance.
    """
    keys = timeline.keys()
    max_gap = to_micros(rules.visit_gap)
    fixes_df = timeline.sliced(trusted_df).selectExpr(
        *keys, *FIX_COLUMNS, f"{epoch_micros('observed_at')} AS instant"
    )
    simplify_fn = partial(
        _simplify_batches, keys=keys, max_gap=max_gap, tolerance_km=tolerance_km
    )
    schema = ", ".join([*map(" ".join, fixes_df.dtypes), "at_cut boolean"])
    simplified_df = timeline.settle(
        map_groups_in_order(fixes_df, keys, "instant", simplify_fn, schema), "kept"
    )
    if timeline.has_slices:
        sliced_df = materialize(fixes_df.filter(timeline.is_sliced), "heavy-fixes")
        boundary_df = _required_boundary_pings(
            simplified_df.filter(timeline.is_sliced), sliced_df, max_gap, tolerance_km
        )
        simplified_df = simplified_df.filter(
            f"NOT (at_cut AND {timeline.is_sliced})"
        ).unionByName(boundary_df)
    return simplified_df.selectExpr("mmsi", *FIX_COLUMNS)


def _required_boundary_pings(
    simplified_df: DataFrame, fixes_df: DataFrame, max_gap: int, tolerance_km: float
) -> DataFrame:
    """Return the slice boundary pings that the simplified track must retain.

    All but the clearly required ones are dropped first. Each resulting span is checked against its
    original pings, per slice. If it exceeds the tolerance, the dropped ping nearest to the maximum
    error is restored, as in Douglas-Peucker. The track windows process at most four rows per slice.
    """
    slice_window = f"OVER (PARTITION BY mmsi, {SLICE}, at_cut)"
    outermost_expr = f"instant IN (min(instant) {slice_window}, max(instant) {slice_window}) AS outermost"
    fix = f"struct(instant, lat, lon, {SLICE} AS slice)"
    track_window = "PARTITION BY mmsi ORDER BY instant"
    is_endpoint = " OR ".join(
        f"({side}.slice != {SLICE} AND abs({side}.instant - instant) > {max_gap}) IS NOT FALSE"
        for side in ("before", "after")
    )
    anchors_df = (
        simplified_df.selectExpr("*", outermost_expr)
        .filter("outermost")
        .selectExpr(
            "*",
            f"lag({fix}) OVER ({track_window}) before",
            f"lead({fix}) OVER ({track_window}) after",
        )
        .selectExpr(
            *simplified_df.columns,
            f"NOT at_cut OR {is_endpoint} OR {_ERROR_KM} > {2 * tolerance_km} firm",
        )
    )
    while True:
        anchors_df = materialize(anchors_df, "anchors")
        dropped_df = anchors_df.selectExpr(
            "*",
            f"lag(IF(firm, {fix}, NULL)) IGNORE NULLS OVER ({track_window}) AS before",
            f"lead(IF(firm, {fix}, NULL)) IGNORE NULLS OVER ({track_window}) AS after",
        ).filter("NOT firm")
        spans_df = dropped_df.select("mmsi", SLICE, "before", "after").distinct()
        violations_df = (
            fixes_df.join(spans_df, ["mmsi", SLICE])
            .filter("instant BETWEEN before.instant AND after.instant")
            .filter(f"{_ERROR_KM} > {tolerance_km}")
            .groupBy("mmsi", "before")
            .agg(*exprs(f"max(struct({_ERROR_KM}, instant)).instant AS worst"))
        )
        nearest_expr = "min(struct(abs(instant - worst), instant)).instant AS instant"
        restored_df = dropped_df.join(violations_df, ["mmsi", "before"]).groupBy(
            "mmsi", "before"
        )
        restored_df = materialize(
            restored_df.agg(*exprs(nearest_expr, "true AS restored")), "restored"
        )
        if restored_df.isEmpty():
            return anchors_df.filter("at_cut AND firm").drop("firm")
        anchors_df = anchors_df.join(
            restored_df, ["mmsi", "instant"], "left"
        ).selectExpr(*simplified_df.columns, "firm OR restored IS TRUE AS firm")


def _simplify_batches(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    max_gap: int,
    tolerance_km: float,
) -> Iterator[pa.RecordBatch]:
    for tracks in align_batches_to_groups(batches, keys):
        time, lat, lon = (tracks[name].to_numpy() for name in ("instant", "lat", "lon"))
        is_start = group_starts(*(tracks[key].to_numpy() for key in keys))
        after_gap = ~is_start & (np.diff(time, prepend=time[:1]) > max_gap)
        at_boundary = is_start | np.roll(is_start, -1)
        at_gap = after_gap | np.roll(after_gap, -1)
        keep_mask = _douglas_peucker(at_boundary | at_gap, time, lat, lon, tolerance_km)
        yield from tracks.append_column("at_cut", [at_boundary & ~at_gap]).filter(
            keep_mask
        ).to_batches()


def _douglas_peucker(
    keep_mask: np.ndarray,
    time: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    tolerance_km: float,
) -> np.ndarray:
    """Split spans at their maximum-error ping, vectorized, until all are within tolerance."""
    candidates = np.flatnonzero(~keep_mask)
    while candidates.size:
        anchors = np.flatnonzero(keep_mask)
        span_ids = np.searchsorted(anchors, candidates)
        before = anchors[span_ids - 1]
        after = anchors[span_ids]
        fraction = (time[candidates] - time[before]) / (time[after] - time[before])
        delta_lon = lon[after] - lon[before]
        delta_lon -= 360 * np.sign(delta_lon) * (np.abs(delta_lon) > 180)
        error = _arc_km(
            lat[before] + (lat[after] - lat[before]) * fraction,
            lon[before] + delta_lon * fraction,
            lat[candidates],
            lon[candidates],
        )
        is_start = group_starts(span_ids)
        max_error = np.maximum.reduceat(error, np.flatnonzero(is_start))[
            np.cumsum(is_start) - 1
        ]
        exceeds_tolerance = max_error > tolerance_km
        split_indices = np.flatnonzero(exceeds_tolerance & (error == max_error))
        keep_mask[candidates[split_indices[group_starts(span_ids[split_indices])]]] = (
            True
        )
        candidates = candidates[exceeds_tolerance & ~keep_mask[candidates]]
    return keep_mask


def _arc_km(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    """Compute haversine distances in kilometres between arrays of points."""
    hav_lat = np.sin(np.radians(lat2 - lat1) / 2) ** 2
    hav_lon = np.sin(np.radians(lon2 - lon1) / 2) ** 2
    hav_angle = hav_lat + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * hav_lon
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(hav_angle, 1)))
