"""Exact spatial joins, implemented as equi-joins on grid cells followed by a distance filter.

Circles are indexed in a grid of cubes in Earth-centred Cartesian coordinates. The grid has no
discontinuities, so the antimeridian and the poles need no special handling. Each grid level is four
times as coarse as the previous one, and a circle is indexed at the level that matches its radius.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from moorline.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    distance_from_km,
    is_valid_coordinate,
)
from moorline.functions.scalars import exprs
from moorline.operators.lookup import ROW_BYTES_EXPR, Lookup

_FINEST_CUBE_KM = 0.5
_LEVEL_RATIO = 4
_DIAMETER_KM = 2 * EARTH_RADIUS_KM
_CUBES_PER_AXIS = 2**18
_MAX_CUBES_PER_CIRCLE = 27
_SAMPLE_BYTES = 56
_TOLERANCE_KM = 1e-6
_AXES = ("_x", "_y", "_z")


def filter_valid_circles(circles: DataFrame) -> DataFrame:
    """Keep circles with valid centre coordinates and a finite, positive radius."""
    return circles.filter(
        f"{is_valid_coordinate()} AND radius_km > 0 AND radius_km < double('infinity')"
    )


def grid_level(reach_km: float) -> int:
    """Return the finest grid level whose cells are at least ``reach_km`` wide."""
    return math.ceil(math.log(max(reach_km / _FINEST_CUBE_KM, 1), _LEVEL_RATIO))


def grid_level_expr(reach_km: str) -> str:
    """Build the SQL expression equivalent of :func:`grid_level`."""
    width_ratio = f"greatest({_half_width(reach_km)} / {_FINEST_CUBE_KM}D, 1)"
    return f"CAST(ceil(log({_LEVEL_RATIO}, {width_ratio})) AS INT)"


def with_containing_cell(points: DataFrame, levels: list[int]) -> DataFrame:
    """Return one row per point and level, with the ``cell`` that contains the point."""
    cell_exprs = ", ".join(map(_containing_cell, levels))
    return _with_cartesian(points).selectExpr(
        f"* EXCEPT ({', '.join(_AXES)})", f"explode(array({cell_exprs})) AS cell"
    )


def with_candidate_cells(points: DataFrame, reach_km: str, level: str) -> DataFrame:
    """Return one row per point and ``cell`` at ``level`` that may be within ``reach_km`` of it.

    A chord is shorter than its arc, so a bounding box with half-width ``reach_km`` is sufficient.
    """
    rows = _with_cartesian(points).selectExpr(
        "*", f"{_half_width(reach_km)} AS _reach", f"{level} AS _level"
    )
    for axis in _AXES:
        low, high = (
            f"floor(({axis} {sign} _reach) / {_cube_km('_level')})" for sign in "-+"
        )
        rows = rows.selectExpr(
            f"* EXCEPT ({axis})", f"explode(sequence({low}, {high})) AS {axis}"
        )
    return rows.selectExpr(
        f"* EXCEPT (_reach, _level, {', '.join(_AXES)})",
        f"{_encode_cell_id('_level', *_AXES)} AS cell",
    )


@dataclass(frozen=True)
class CircleIndex:
    """A spatial index of circles, keyed by the grid cells they may intersect."""

    cells: Lookup
    levels: list[int]

    @classmethod
    def build(
        cls, circles: DataFrame, *columns: str, reach_km: str = "radius_km"
    ) -> "CircleIndex":
        """Index ``circles`` centred at ``lat`` and ``lon``; matches include their ``columns``."""
        entries = circles.selectExpr(*columns, "lat", "lon", f"{reach_km} AS _reach_km")
        level = grid_level_expr("_reach_km")
        levels, size_bytes = entries.selectExpr(
            f"collect_set({level})", f"sum({ROW_BYTES_EXPR}) * {_MAX_CUBES_PER_CIRCLE}"
        ).first()
        cells = with_candidate_cells(entries, "_reach_km", level).selectExpr(
            "* EXCEPT (lat, lon)", "struct(lat, lon) AS _centre"
        )
        return cls(Lookup(cells, size_bytes or 0), sorted(levels) or [0])

    def match(self, points: DataFrame, distance: str = "distance_km") -> DataFrame:
        """Join each point to the circles containing it, adding the ``distance`` from the centre."""
        return (
            self.cells.join(with_containing_cell(points, self.levels), ["cell"])
            .selectExpr("*", f"{distance_from_km('_centre')} AS {distance}")
            .filter(f"{distance} <= _reach_km")
            .drop("cell", "_centre", "_reach_km")
        )

    def outside(self, points: DataFrame) -> DataFrame:
        """Return points outside every circle. One anti join per level avoids an aggregation."""
        unmatched = _with_cartesian(points)
        within_circle = f"{distance_from_km('_centre')} <= _reach_km"
        for level in reversed(self.levels):
            probes = unmatched.selectExpr("*", f"{_containing_cell(level)} AS cell")
            unmatched = self.cells.join(
                probes, ["cell"], "left_anti", where=within_circle
            ).drop("cell")
        return unmatched.drop(*_AXES)


def overlapping_circles(circles: DataFrame, key: str) -> DataFrame:
    """Find pairs of valid circles whose centres are closer than the sum of their radii.

    The smaller circle's centre then lies within twice the larger one's radius, so each pair is
    found exactly once, via the larger circle. Returns ``key``, the smaller of the two keys, with
    ``overlapping_<key>``, ``distance_km`` and ``radius_sum_km``.
    """
    valid_circles = filter_valid_circles(circles)
    sort_key = f"struct(radius_km, {key})"
    index = CircleIndex.build(
        valid_circles, f"{sort_key} AS larger", reach_km="2 * radius_km"
    )
    return (
        index.match(valid_circles.selectExpr(f"{sort_key} AS smaller", "lat", "lon"))
        .filter(
            "smaller < larger AND distance_km < smaller.radius_km + larger.radius_km"
        )
        .selectExpr(
            f"least(smaller.{key}, larger.{key}) AS {key}",
            f"greatest(smaller.{key}, larger.{key}) AS overlapping_{key}",
            "distance_km",
            "smaller.radius_km + larger.radius_km AS radius_sum_km",
        )
    )


def nearest_sites(
    points: DataFrame, sites: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Find the nearest site, at any distance, for each distinct ``lat`` and ``lon`` in ``points``.

    Returns the coordinates with ``distance_km`` and the site's ``key`` and ``columns``; ties go to
    the smaller key. The search uses two joins. The first matches each point to one representative
    nearby site per cell, across levels, to get an upper bound on the distance. The second compares
    the point with all sites within that bound.
    """
    levels = list(range(grid_level(_DIAMETER_KM) + 1))
    distinct_sites = sites.groupBy("lat", "lon").agg(
        *exprs(f"min(struct({', '.join([key, *columns])})) AS site")
    )
    site_count, site_bytes = distinct_sites.selectExpr(
        "count(*)", f"sum({ROW_BYTES_EXPR})"
    ).first()

    # Skip the finest levels: they produce the most rows, for bounds no tighter than one cell.
    coarse_levels = levels[2:]
    sites_by_level = distinct_sites.selectExpr(
        "lat",
        "lon",
        f"explode(sequence({coarse_levels[0]}, {coarse_levels[-1]})) AS level",
    )
    samples = (
        with_candidate_cells(sites_by_level, _cube_km("level"), "level")
        .groupBy("cell")
        .agg(*exprs("min(struct(lat, lon)) AS centre"))
    )
    upper_bounds = (
        Lookup(
            samples,
            site_count * len(coarse_levels) * _MAX_CUBES_PER_CIRCLE * _SAMPLE_BYTES,
        )
        .join(
            with_containing_cell(points.select("lat", "lon"), coarse_levels), ["cell"]
        )
        .groupBy("lat", "lon")
        .agg(*exprs(f"min({distance_from_km('centre')}) AS bound_km"))
    )
    indexed_sites = with_containing_cell(distinct_sites, levels).selectExpr(
        "cell", "site", "struct(lat, lon) AS centre"
    )
    return (
        Lookup(indexed_sites, (site_bytes or 0) * len(levels))
        .join(
            with_candidate_cells(
                upper_bounds, "bound_km", grid_level_expr("bound_km / 2")
            ),
            ["cell"],
        )
        .selectExpr(
            "lat",
            "lon",
            "bound_km",
            "site",
            f"{distance_from_km('centre')} AS distance_km",
        )
        .filter("distance_km <= bound_km")
        .groupBy("lat", "lon")
        .agg(*exprs("min(struct(distance_km, site)) AS nearest"))
        .selectExpr("lat", "lon", "nearest.distance_km", "nearest.site.*")
    )


def _with_cartesian(points: DataFrame) -> DataFrame:
    return points.selectExpr("*", *map(" AS ".join, zip(cartesian_km(), _AXES)))


def _half_width(reach_km: str) -> str:
    return f"(least(greatest({reach_km}, 0D), {_DIAMETER_KM}D) + {_TOLERANCE_KM}D)"


def _cube_km(level: str) -> str:
    return f"({_FINEST_CUBE_KM}D * pow({_LEVEL_RATIO}, {level}))"


def _containing_cell(level: int) -> str:
    return _encode_cell_id(
        str(level), *(f"floor({axis} / {_cube_km(str(level))})" for axis in _AXES)
    )


def _encode_cell_id(level: str, x: str, y: str, z: str) -> str:
    """Pack a grid level and three cell indices into one collision-free integer id."""
    radix = f"{_CUBES_PER_AXIS}L"
    return f"((({level} * {radix} + {x}) * {radix} + {y}) * {radix} + {z})"
