"""Spatial analysis of vessel positions: geofencing, berth usage, traffic density and encounters."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from moorline.functions.ais import is_at_rest, plausible_speed
from moorline.functions.geo import distance_from_km
from moorline.functions.scalars import exprs
from moorline.functions.times import (
    DAY,
    day_of,
    date_range,
    micros_to_hours,
    interval,
    to_micros,
    micros_between,
    period_number,
)
from moorline.operators import spatial
from moorline.operators.components import label_components
from moorline.operators.lookup import Lookup
from moorline.operators.spatial import CircleIndex, filter_valid_circles
from moorline.operators.timeline import Timeline
from moorline.operators.tracks import FIX_COLUMNS
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.scratch import materialize

LOITERING_KNOTS = 2.0

# Maximum number of vessels that each task compares a dense cell's pings against.
_VESSELS_PER_BLOCK = 64


def match_geofences(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per ping and valid zone that contains it."""
    index = CircleIndex.build(filter_valid_circles(zones), "zone_id", "zone_kind")
    return index.match(positions.selectExpr("mmsi", *FIX_COLUMNS)).drop("lat", "lon")


def berth_stays(
    trusted_pings: DataFrame,
    zones: DataFrame,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sessionize consecutive pings at a berth, keeping stays with enough time at rest for a call.

    A ping inside several berths is assigned to the one with the nearest centre.
    """
    berths = CircleIndex.build(
        filter_valid_circles(zones).filter("zone_kind = 'berth'"), "zone_id"
    )
    pings = trusted_pings.selectExpr(
        "mmsi", *FIX_COLUMNS, f"{is_at_rest(rules)} AS resting"
    )
    candidates = (
        berths.match(pings)
        .unionByName(pings, allowMissingColumns=True)
        .drop("lat", "lon")
    )
    deduplicated = timeline.first_per_instant(
        timeline.sliced(candidates), ["distance_km", "zone_id"]
    )
    sequenced = timeline.with_neighbours(
        timeline.settle(deduplicated.drop("distance_km"), "berth-pings"),
        previous=["observed_at", "zone_id", "resting"],
    )
    gap = micros_between("prev.observed_at", "observed_at")
    is_same_stay = (
        f"(zone_id = prev.zone_id AND {gap} <= {to_micros(rules.visit_gap)}) IS TRUE"
    )
    return (
        timeline.with_running_counts(
            sequenced.filter("zone_id IS NOT NULL"), {"stay": f"NOT {is_same_stay}"}
        )
        .groupBy("mmsi", "zone_id", "stay")
        .agg(
            *exprs(
                "min(observed_at) AS arrived_at",
                "max(observed_at) AS left_at",
                "count(*) AS position_count",
                f"sum(IF({is_same_stay} AND prev.resting, {gap}, 0)) AS rest_micros",
            )
        )
        .filter(f"rest_micros >= {to_micros(rules.min_call_rest)}")
        .selectExpr(
            "* EXCEPT (stay, rest_micros)",
            f"{micros_to_hours('rest_micros')} AS at_rest_hours",
        )
    )


def berth_utilisation(
    stays: DataFrame, zones: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute how long each valid berth was occupied on each of ``days``.

    Stays are split at midnight and ordered by arrival. Each adds only time no earlier stay covers.
    """
    berth_day_keys = ["zone_id", "utilisation_date"]
    midnight = "CAST(utilisation_date AS TIMESTAMP_NTZ)"
    preceding_window = (
        f"PARTITION BY {', '.join(berth_day_keys)} ORDER BY since "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    occupancy = (
        stays.selectExpr(
            "*", f"explode({date_range('arrived_at', 'left_at')}) utilisation_date"
        )
        .selectExpr(
            *(*berth_day_keys, "mmsi"),
            f"greatest({micros_between(midnight, 'arrived_at')}, 0) AS since",
            f"least({micros_between(midnight, 'left_at')}, {DAY}) AS until",
        )
        .filter("since < until")
        .selectExpr(
            "*",
            f"until - greatest(since, max(until) OVER ({preceding_window})) AS beyond",
        )
        .groupBy(*berth_day_keys)
        .agg(
            *exprs(
                "count(*) AS stay_count",
                "count(DISTINCT mmsi) AS vessel_count",
                f"{micros_to_hours('sum(greatest(beyond, 0))')} AS occupied_hours",
            )
        )
    )
    date_spine = explode(lit(list(days)).cast("array<date>")).alias("utilisation_date")
    berths = filter_valid_circles(zones).filter("zone_kind = 'berth'")
    berth_days = berths.select("zone_id", date_spine, "port_code").join(
        occupancy, berth_day_keys, "left"
    )
    return berth_days.fillna(0).selectExpr("*", "occupied_hours / 24 AS utilisation")


def find_nearest_zone_to_stops(
    positions: DataFrame, zones: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the zone with the nearest centre for each at-rest ping outside all valid zones."""
    valid_zones = filter_valid_circles(zones)
    at_rest_pings = positions.filter(is_at_rest(rules)).selectExpr("mmsi", *FIX_COLUMNS)
    unmatched_pings = materialize(
        CircleIndex.build(valid_zones).outside(at_rest_pings), "stray-stops"
    )
    nearest_zones = Lookup.store(
        spatial.nearest_sites(unmatched_pings, valid_zones, "zone_id", "radius_km"),
        "nearest",
    )
    return nearest_zones.join(unmatched_pings, ["lat", "lon"]).selectExpr(
        "mmsi", "observed_at", "zone_id", "distance_km", "radius_km"
    )


def traffic_density_grid(
    trusted_pings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    cells_per_degree: Sequence[int] = (1, 8, 64),
) -> DataFrame:
    """Compute ping, vessel and at-rest counts and mean speed per cell at several grid resolutions.

    Pings are pre-aggregated by vessel and finest cell before being expanded to each resolution.
    """
    cell_exprs = [
        f"CAST(floor({coordinate} * {scale}) AS INT) AS {coordinate}_{scale}"
        for scale in cells_per_degree
        for coordinate in ("lat", "lon")
    ]
    speed = plausible_speed(rules)
    pre_aggregated = trusted_pings.groupBy(*exprs("mmsi", *cell_exprs)).agg(
        *exprs(
            "count(*) AS pings",
            f"count_if({is_at_rest(rules)}) AS resting",
            f"sum({speed}) AS speed_sum",
            f"count({speed}) AS speeds",
        )
    )
    stack_args = ", ".join(
        f"{scale}, lat_{scale}, lon_{scale}" for scale in cells_per_degree
    )
    cell_keys = ["cells_per_degree", "cell_y", "cell_x"]
    return (
        pre_aggregated.selectExpr(
            "*",
            f"stack({len(cells_per_degree)}, {stack_args}) AS ({', '.join(cell_keys)})",
        )
        .groupBy(*cell_keys)
        .agg(
            *exprs(
                "sum(pings) AS ping_count",
                "count(DISTINCT mmsi) AS vessel_count",
                "sum(resting) AS rest_pings",
                "try_divide(sum(speed_sum), sum(speeds)) AS mean_sog",
            )
        )
    )


def discover_stop_areas(
    trusted_pings: DataFrame,
    ports: CircleIndex,
    rules: Rules = DEFAULT_RULES,
    cells_per_degree: int = 256,
    min_pings: int = 5,
) -> DataFrame:
    """Cluster adjacent grid cells with at least ``min_pings`` at-rest pings into stop areas.

    ``outside_pings`` identifies quays and anchorages that the port circles don't cover.
    """
    width = 360 * cells_per_degree
    half_width = width // 2
    cell_keys = ["cell_y", "cell_x"]
    at_rest_pings = trusted_pings.filter(is_at_rest(rules)).selectExpr(
        "*",
        f"CAST(floor(lat * {cells_per_degree}) AS INT) AS cell_y",
        f"CAST(floor(IF(lon = 180, -180, lon) * {cells_per_degree}) AS INT) AS cell_x",
    )
    outside_counts = (
        ports.outside(at_rest_pings)
        .groupBy(*cell_keys)
        .agg(expr("count(*) AS outside_pings"))
    )

    def cell_id_expr(dy: int, dx: int) -> str:
        row = f"cell_y + {dy + half_width}"
        column = f"pmod(cell_x + {dx + half_width}, {width})"
        return f"(({row}) * {width}L + {column})"

    dense_cells = materialize(
        at_rest_pings.groupBy(*cell_keys)
        .agg(*exprs("count(*) AS ping_count", "count(DISTINCT mmsi) AS vessel_count"))
        .filter(f"ping_count >= {min_pings}")
        .join(outside_counts, cell_keys, "left")
        .selectExpr("*", f"{cell_id_expr(0, 0)} AS number"),
        "dense-cells",
    )
    neighbour_ids = ", ".join(
        cell_id_expr(*offset) for offset in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    edges = dense_cells.selectExpr(
        "number AS own", f"explode(array({neighbour_ids})) AS number"
    ).join(dense_cells, "number", "left_semi")
    return label_components(dense_cells, "number", edges).selectExpr(
        *cell_keys,
        f"CAST(component div {width} - {half_width} AS INT) AS area_y",
        f"CAST(component % {width} - {half_width} AS INT) AS area_x",
        "component_size AS area_cells",
        "ping_count",
        "vessel_count",
        "coalesce(outside_pings, 0) AS outside_pings",
    )


def find_vessel_encounters(
    positions: DataFrame,
    port_approaches: CircleIndex,
    max_knots: float = LOITERING_KNOTS,
    max_km: float = 0.5,
    max_delay: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Find pairs of vessels loitering close together away from all ports, aggregated by day."""
    slow_pings = positions.filter(f"sog_knots < {max_knots}").selectExpr(
        "mmsi", *FIX_COLUMNS
    )
    loitering_pings = materialize(port_approaches.outside(slow_pings), "loitering")
    return (
        find_nearby_ping_pairs(loitering_pings, max_km, max_delay)
        .groupBy(
            *exprs(
                "least(mmsi, other.mmsi) AS mmsi_a",
                "greatest(mmsi, other.mmsi) AS mmsi_b",
                f"{day_of('observed_at')} AS encounter_date",
            )
        )
        .agg(
            *exprs(
                "count(*) AS contact_count",
                "min(observed_at) AS first_contact_at",
                "max(observed_at) AS last_contact_at",
                "CAST(round(min(distance_km) * 1000) AS INT) AS min_distance_m",
            )
        )
    )


def find_nearby_ping_pairs(
    pings: DataFrame, max_km: float, max_delay: timedelta
) -> DataFrame:
    """Return unique pairs of pings from different vessels within ``max_km`` and ``max_delay``.

    Each row holds the earlier ping, with the later one in the ``other`` struct. A ping is joined
    first to the *other vessels* in nearby cells and only then to their pings, so a vessel with many
    pings in one cell is never paired with itself. The vessels in a dense cell are split into blocks
    to spread the work across tasks.
    """
    level = spatial.grid_level(4 * max_km)
    period = period_number("observed_at", to_micros(max_delay))
    bucket_keys = ["cell", "period"]
    indexed_pings = spatial.with_containing_cell(pings, [level]).selectExpr(
        "cell",
        f"{period} AS period",
        "mmsi AS other_mmsi",
        f"struct(mmsi, {', '.join(FIX_COLUMNS)}) AS other",
    )
    vessel_rank = "row_number() OVER (PARTITION BY cell, period ORDER BY other_mmsi)"
    vessel_blocks = materialize(
        indexed_pings.select(*bucket_keys, "other_mmsi")
        .distinct()
        .selectExpr("*", f"{vessel_rank} div {_VESSELS_PER_BLOCK} AS block"),
        "residents",
    )
    probes = spatial.with_candidate_cells(
        pings, f"{float(max_km)}D", str(level)
    ).selectExpr("*", f"explode(array({period}, {period} + 1)) AS period")
    return (
        probes.join(vessel_blocks.select(*bucket_keys, "block").distinct(), bucket_keys)
        .repartition(*bucket_keys, "block")
        .join(vessel_blocks, [*bucket_keys, "block"])
        .filter("mmsi != other_mmsi")
        .join(indexed_pings, [*bucket_keys, "other_mmsi"])
        .filter(
            "(observed_at, mmsi) < (other.observed_at, other.mmsi) "
            f"AND other.observed_at <= observed_at + {interval(max_delay)}"
        )
        .selectExpr(
            *pings.columns, "other", f"{distance_from_km('other')} AS distance_km"
        )
        .filter(f"distance_km <= {max_km}")
    )
