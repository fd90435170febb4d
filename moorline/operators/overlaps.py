"""Detect and diagnose visits by the same vessel that overlap in time.

The joins here use sort-merge hints because Spark estimates an exploded input from its size
before the explode, and might otherwise broadcast it.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from moorline.functions.ais import is_jump
from moorline.functions.scalars import exprs, round_scaled
from moorline.functions.times import day_of, date_range, interval
from moorline.operators.lookup import Lookup
from moorline.operators.spatial import CircleIndex
from moorline.operators.timeline import Timeline
from moorline.operators.tracks import SPEED_COLUMNS, trusted_positions
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.scratch import materialize

PAIR_COLUMNS = {
    "visit_id": "visit_id",
    "port_code": "port",
    "entered_at": "in",
    "exited_at": "out",
    "position_count": "pings",
}


def find_overlapping_visits(
    visits: DataFrame, column_aliases: Mapping[str, str] = PAIR_COLUMNS
) -> DataFrame:
    """Return each pair of a vessel's visits that strictly overlap; ``a`` has the smaller id.

    The later visit always starts on a day that the earlier one spans. Using that day as a join
    key finds each pair once and avoids comparing visits that are weeks apart.
    """
    visit_struct = f"struct({', '.join(column_aliases)})"
    visit_days = visits.selectExpr(
        "mmsi",
        f"explode({date_range('entered_at', 'exited_at')}) AS day",
        f"{visit_struct} AS earlier",
    )
    visit_starts = visits.selectExpr(
        "mmsi", f"{day_of('entered_at')} AS day", f"{visit_struct} AS later"
    )
    return (
        visit_days.join(visit_starts.hint("merge"), ["mmsi", "day"])
        .filter(
            "(earlier.entered_at, earlier.visit_id) < (later.entered_at, later.visit_id) "
            "AND later.entered_at < earlier.exited_at AND earlier.entered_at < later.exited_at"
        )
        .selectExpr(
            "mmsi", "least(earlier, later) AS a", "greatest(earlier, later) AS b"
        )
        .selectExpr(
            "mmsi",
            *(
                f"{side}.{field} AS {side}_{alias}"
                for side in "ab"
                for field, alias in column_aliases.items()
            ),
        )
    )


def overlap_report(overlaps: DataFrame, positions: DataFrame) -> DataFrame:
    """Add all names reported by each overlap's MMSI; multiple names suggest multiple vessels.

    A shared MMSI has both the most pairs and the longest name list, so the narrow pair rows are
    range-partitioned before the names are joined, unless the names are too large to broadcast.
    """
    names = (
        positions.filter("vessel_name IS NOT NULL")
        .selectExpr("mmsi", "vessel_name")
        .distinct()
        .join(overlaps, "mmsi", "left_semi")
        .groupBy("mmsi")
        .agg(
            expr(
                "listagg(vessel_name, ' / ') WITHIN GROUP (ORDER BY vessel_name) AS names_reported"
            )
        )
    )
    lookup = Lookup.store(names, "names")
    sort_cols = ["mmsi", "a_in", "a_visit_id", "b_visit_id"]
    if not lookup.is_small:
        return lookup.join(overlaps, ["mmsi"], "left").orderBy(*sort_cols)
    partitioned = overlaps.repartitionByRange(*sort_cols)
    return lookup.join(partitioned, ["mmsi"], "left").sortWithinPartitions(*sort_cols)


def diagnose_overlaps(
    visits: DataFrame,
    tracks: DataFrame,
    port_positions: DataFrame,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
    port: str | None = None,
) -> DataFrame:
    """Return each overlap's likely ``cause`` and supporting counts, optionally for one ``port``.

    The counts cover pings matched to both ports and pings adjacent to an impossible jump. Each is
    the difference in a running count between marker rows at the overlap's start and end. This
    avoids a many-to-many join between a shared MMSI's overlaps and its pings.
    """
    pairs = find_overlapping_visits(
        visits, {**PAIR_COLUMNS, "has_identity_conflict": "conflicted"}
    )
    if port is not None:
        pairs = pairs.filter(lit(port).isin(col("a_port"), col("b_port")))
    overlap_bounds = (
        "greatest(a_in, b_in) AS overlap_from",
        "least(a_out, b_out) AS overlap_to",
    )
    pairs = materialize(pairs.selectExpr("*", *overlap_bounds), "overlaps")
    affected_mmsis = pairs.select("mmsi").distinct()
    pair_keys = ["a_visit_id", "b_visit_id"]

    port_pair_expr = "to_json(sort_array(array(a_port, b_port)))"
    port_pings = timeline.join(port_positions, affected_mmsis, how="left_semi")
    a_pings, b_pings = (
        port_pings.selectExpr("mmsi", "observed_at", f"port_code {side}_port")
        for side in "ab"
    )
    shared_pings = a_pings.join(b_pings, ["mmsi", "observed_at"]).filter(
        "a_port < b_port"
    )
    jump_pings = tracks.filter(
        " OR ".join(is_jump(rules, speed_col) for speed_col in SPEED_COLUMNS)
    )
    pings = shared_pings.selectExpr(
        "mmsi", "observed_at", f"{port_pair_expr} AS lane", "0 AS edge"
    ).union(jump_pings.selectExpr("mmsi", "observed_at", "'jumps'", "0"))
    markers = pairs.selectExpr(
        "*", f"explode(array({port_pair_expr}, 'jumps')) AS lane"
    ).selectExpr(
        "mmsi",
        "lane",
        *pair_keys,
        "stack(2, overlap_from, -1, overlap_to, 1) AS (observed_at, edge)",
    )
    events = timeline.settle(
        markers.unionByName(pings, allowMissingColumns=True), "lanes"
    )
    running_counts = timeline.with_running_counts(
        events, {"so_far": "edge = 0"}, within=["lane"], then_by=["edge"]
    )
    count_exprs = exprs(
        "sum(IF(lane = 'jumps', 0, edge * so_far)) AS shared_pings",
        "sum(IF(lane = 'jumps', edge * so_far, 0)) AS jump_pings",
    )
    return pairs.join(
        running_counts.filter("edge != 0").groupBy(*pair_keys).agg(*count_exprs),
        pair_keys,
    ).selectExpr(
        *pair_keys,
        *(
            "mmsi",
            "a_port",
            "b_port",
            "overlap_from",
            "overlap_to",
            "shared_pings",
            "jump_pings",
        ),
        """CASE WHEN a_conflicted OR b_conflicted THEN 'identity_conflict'
                WHEN shared_pings > 0 THEN 'overlapping_circles'
                WHEN jump_pings > 0 THEN 'bad_fix'
                ELSE 'round_trip' END AS cause""",
    )


def overlap_pings(
    overlaps: DataFrame,
    tracks: DataFrame,
    ports: CircleIndex,
    timeline: Timeline,
    limit: int = 80,
    margin: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return the first ``limit`` pings around each overlap that are in either port or at sea.

    A shared MMSI has many overlaps that each span most of its pings, so a range join would be
    quadratic. Instead, pings are numbered within each location (``lane``): a port or the open sea.
    A marker row sorted among them gives each overlap's starting offset, and an equi-join fetches
    the next ``limit`` pings from each of its three locations.
    """
    affected_tracks = timeline.join(
        tracks, overlaps.select("mmsi").distinct(), how="left_semi"
    )
    trusted_pings = trusted_positions(affected_tracks)
    at_sea = ports.outside(trusted_pings).unionByName(
        affected_tracks.filter("is_position_spike")
    )
    pings = (
        ports.match(trusted_pings)
        .unionByName(at_sea, allowMissingColumns=True)
        .selectExpr(
            "mmsi",
            f"{_location_label('port_code')} AS lane",
            "observed_at",
            "struct(lat, lon, sog_knots, port_code, knots_from_prev, knots_to_next, "
            "is_position_spike) AS ping",
        )
    )
    markers = overlaps.selectExpr(
        "mmsi",
        f"explode(array({_location_label('a_port')}, {_location_label('b_port')}, {_location_label('NULL')})) AS lane",
        f"least(a_in, b_in) - {interval(margin)} AS observed_at",
        "struct(a_visit_id, b_visit_id, "
        f"greatest(a_out, b_out) + {interval(margin)} AS ends_at) AS pair",
    )
    events = timeline.settle(
        pings.unionByName(markers, allowMissingColumns=True), "lanes"
    )
    numbered = materialize(
        timeline.with_running_counts(
            events, {"number": "pair IS NULL"}, within=["lane"], then_by=["pair"]
        ),
        "numbered-lanes",
    )
    candidate_keys = numbered.filter("pair IS NOT NULL").selectExpr(
        "mmsi",
        "lane",
        f"explode(sequence(number + 1, number + {limit})) AS number",
        "pair.*",
    )
    pair_window = (
        "PARTITION BY a_visit_id, b_visit_id ORDER BY observed_at, ping.port_code"
    )
    return (
        candidate_keys.join(
            numbered.filter("pair IS NULL").hint("merge"), ["mmsi", "lane", "number"]
        )
        .filter("observed_at <= ends_at")
        .selectExpr("*", f"row_number() OVER ({pair_window}) AS row_seq")
        .filter(f"row_seq <= {limit}")
        .selectExpr(
            "a_visit_id",
            "b_visit_id",
            "row_seq",
            "mmsi",
            "observed_at",
            f"{round_scaled('ping.lat', 3)} AS lat",
            f"{round_scaled('ping.lon', 3)} AS lon",
            "ping.sog_knots",
            "ping.port_code",
            "round(ping.knots_from_prev) AS kn_from_prev",
            "round(ping.knots_to_next) AS kn_to_next",
            "ping.is_position_spike",
        )
    )


def _location_label(port_code: str) -> str:
    return f"coalesce('in ' || {port_code}, 'at sea')"
