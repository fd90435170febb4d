"""Cheap bounding-box prefilter that selects the feed's reports near a port."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from moorline.operators.cleaning import extract_coordinates
from moorline.operators.lookup import Lookup
from moorline.rules import DEFAULT_RULES, Rules

KM_PER_DEGREE = 111.0


def with_bounding_boxes(ports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a bounding box for each port's radius plus margin, without wrapping or clamping."""
    buffered_radius = f"(radius_km + {rules.port_margin_km})"
    half_extents = {
        "lat": f"{buffered_radius} / {KM_PER_DEGREE}",
        "lon": f"{buffered_radius} / ({KM_PER_DEGREE} * cos(radians(lat)))",
    }
    return ports.selectExpr(
        "*",
        *(
            f"round({axis} {sign} {half_extent}, 6) AS {bound}_{axis}"
            for axis, half_extent in half_extents.items()
            for bound, sign in (("min", "-"), ("max", "+"))
        ),
    )


@dataclass(frozen=True)
class PortAreas:
    """Port bounding boxes, indexed by the one-degree grid cells that they intersect."""

    squares: Lookup

    @classmethod
    def around(cls, ports: DataFrame, rules: Rules = DEFAULT_RULES) -> "PortAreas":
        """Build the grid index for the given ports."""
        bbox_columns = ["min_lat", "max_lat", "min_lon", "max_lon"]
        cells = with_bounding_boxes(ports, rules).selectExpr("port_code", *bbox_columns)
        for axis in ("lat", "lon"):
            buckets = f"sequence({_degree_bucket(f'min_{axis}')}, {_degree_bucket(f'max_{axis}')})"
            cells = cells.selectExpr("*", f"explode({buckets}) AS square_{axis}")
        return cls(Lookup.measure(cells))


def filter_near_ports(reports: DataFrame, areas: PortAreas) -> DataFrame:
    """Return reports inside any bounding box, unchanged and once each. Supports streaming."""
    return _join_boxes(reports, areas, "left_semi")


def count_reports_by_port(reports: DataFrame, areas: PortAreas) -> DataFrame:
    """Return the report ``count`` per port bounding box. A report in two boxes counts for both."""
    return _join_boxes(reports, areas, "inner").groupBy("port_code").count()


def _join_boxes(reports: DataFrame, areas: PortAreas, how: str) -> DataFrame:
    cell_keys = {f"square_{axis}": _degree_bucket(axis) for axis in ("lat", "lon")}
    with_cells = extract_coordinates(reports).selectExpr(
        "*", *(f"{bucket} AS {name}" for name, bucket in cell_keys.items())
    )
    in_bbox = "lat BETWEEN min_lat AND max_lat AND lon BETWEEN min_lon AND max_lon"
    matched = areas.squares.join(with_cells, list(cell_keys), how, where=in_bbox)
    return matched.drop("lat", "lon", *cell_keys)


def _degree_bucket(coordinate: str) -> str:
    """Return SQL flooring a coordinate. Out-of-range values are clamped to the outermost bucket."""
    return f"CAST(floor(least(greatest({coordinate}, -181), 181)) AS INT)"
