"""Build voyage legs between port calls and analyse the resulting port graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from moorline.functions.geo import haversine_km, distance_from_km
from moorline.functions.scalars import exprs
from moorline.functions.times import HOUR, hours_between, period_number
from moorline.operators.lookup import Lookup
from moorline.operators.quantiles import exact_quantiles
from moorline.operators.timeline import Timeline
from moorline.operators.tracks import FIX_COLUMNS
from moorline.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 10


def link_calls(calls: DataFrame) -> DataFrame:
    """Return a leg from each call to the vessel's first call that starts after it ends, if any.

    Calls can overlap where port circles do, so the successor isn't always the next row. Instead,
    entry and exit events are scanned in reverse time order, and each exit is paired with the
    earliest entry seen so far. The visit gap limits a vessel to a few calls per day and port,
    regardless of ping volume.
    """
    events = calls.selectExpr(
        "mmsi",
        "struct(entered_at, port_code, port_call_id) AS call",
        "stack(2, entered_at, false, exited_at, true) AS (happened_at, is_exit)",
    )
    reverse_window = "PARTITION BY mmsi ORDER BY happened_at DESC, is_exit DESC ROWS UNBOUNDED PRECEDING"
    return (
        events.selectExpr(
            "*", f"min(IF(is_exit, NULL, call)) OVER ({reverse_window}) AS successor"
        )
        .filter("is_exit AND successor IS NOT NULL")
        .selectExpr(
            "call.port_call_id AS from_call_id",
            "successor.port_call_id AS to_call_id",
            "mmsi",
            "call.port_code AS from_port",
            "successor.port_code AS to_port",
            "happened_at AS departed_at",
            "successor.entered_at AS arrived_at",
            f"{hours_between('happened_at', 'successor.entered_at')} AS transit_hours",
        )
    )


def with_port_centres(legs: DataFrame, ports: DataFrame) -> DataFrame:
    """Add the ``origin`` and ``destination`` port centres and their distance, ``direct_km``."""
    for join_key, alias in (("from_port", "origin"), ("to_port", "destination")):
        centres = ports.selectExpr(
            "port_code", f"struct(lat, lon, radius_km) AS {alias}"
        )
        legs = legs.join(centres, expr(f"{join_key} = port_code")).drop("port_code")
    direct_km = haversine_km(
        "origin.lat", "origin.lon", "destination.lat", "destination.lon"
    )
    return legs.selectExpr("*", f"{direct_km} AS direct_km")


def voyage_legs(
    calls: DataFrame, trusted_pings: DataFrame, ports: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return the legs from :func:`link_calls` with their direct and along-track distances."""
    legs = link_calls(calls)
    segments = timeline.with_neighbours(
        trusted_pings.selectExpr("mmsi", *FIX_COLUMNS), previous=FIX_COLUMNS
    ).selectExpr("mmsi", "observed_at", f"{distance_from_km('prev')} AS step_km")
    legs_with_distance = (
        timeline.join_periods(segments, legs, "departed_at", "arrived_at")
        .groupBy(*legs.columns)
        .agg(expr("sum(IF(observed_at > departed_at, step_km, 0)) AS sailed_km"))
    )
    return with_port_centres(legs_with_distance, ports).selectExpr(
        *legs.columns, "direct_km", "sailed_km"
    )


def pings_under_way(
    legs: DataFrame, trusted_pings: DataFrame, timeline: Timeline
) -> DataFrame:
    """Join each leg to its vessel's pings strictly between departure and arrival."""
    leg_pings = timeline.join_periods(trusted_pings, legs, "departed_at", "arrived_at")
    return leg_pings.filter("observed_at NOT IN (departed_at, arrived_at)")


def port_flow_matrix(legs: DataFrame) -> DataFrame:
    """Aggregate leg counts, vessel counts and transit times per origin-destination pair."""
    route_keys = ["from_port", "to_port"]
    counts = legs.groupBy(*route_keys).agg(
        *exprs("count(*) AS leg_count", "count(DISTINCT mmsi) AS vessel_count")
    )
    quantiles = {"min_transit_hours": 0.0, "median_transit_hours": 0.5}
    return counts.join(
        exact_quantiles(legs, route_keys, "transit_hours", quantiles), route_keys
    ).selectExpr(
        "* EXCEPT (value_count)",
        "leg_count / sum(leg_count) OVER (PARTITION BY from_port) AS origin_share",
    )


def port_rank(
    legs: DataFrame, ports: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute each port's in-degree, out-degree and PageRank, weighted by leg count.

    Self-loops are excluded. Legs are pre-aggregated by route, so each power iteration costs one row
    per route and two per port, regardless of traffic volume. Iteration stops once the total
    absolute change in scores is at most ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    routes = materialize(
        legs.filter("from_port != to_port").groupBy("from_port", "to_port").count(),
        "routes",
    )
    degrees = (
        routes.selectExpr(
            "stack(2, to_port, count, 0L, from_port, 0L, count) AS (port_code, came, went)"
        )
        .groupBy("port_code")
        .agg(*exprs("sum(came) AS legs_in", "sum(went) AS legs_out"))
    )
    nodes = ports.selectExpr("port_code", f"{1 / max(ports.count(), 1)}D AS even_share")
    nodes = materialize(
        nodes.join(degrees, "port_code", "left").fillna(0), "ranked-ports"
    )
    transitions = Lookup.store(
        _transition_probabilities(nodes, routes, damping), "moves"
    )
    return nodes.drop("even_share").join(
        _iterate_ranks(nodes, transitions, tolerance), "port_code"
    )


def earliest_port_reach(legs: DataFrame) -> DataFrame:
    """Find the earliest arrival and fewest legs for each port pair with a time-respecting path.

    Iteration k holds the earliest arrivals using at most k legs, and extends only those improved by
    the previous iteration. The state is one row per port pair, regardless of the number of paths.
    """
    pruned_legs = materialize(
        _drop_dominated_legs(legs.filter("from_port != to_port")), "useful-legs"
    )
    pair_keys = ["origin_port", "reached_port"]
    reached = pruned_legs.groupBy(
        *exprs("from_port AS origin_port", "to_port AS reached_port")
    ).agg(
        *exprs(
            "min(arrived_at) AS earliest_arrival_at",
            "1 AS fewest_legs",
            "true AS improved",
        )
    )
    leg_count = 1
    while not (frontier := reached.filter("improved")).isEmpty():
        leg_count += 1
        join_condition = (
            "from_port = reached_port AND departed_at >= earliest_arrival_at"
        )
        candidates = frontier.join(
            pruned_legs, expr(f"{join_condition} AND to_port != origin_port")
        ).selectExpr(
            "origin_port",
            "to_port AS reached_port",
            "arrived_at AS offered_at",
            f"{leg_count} AS fewest_legs",
        )
        merged = (
            reached.unionByName(candidates, allowMissingColumns=True)
            .groupBy(*pair_keys)
            .agg(
                *exprs(
                    "least(min(earliest_arrival_at), min(offered_at)) AS earliest_arrival_at",
                    "min(fewest_legs) AS fewest_legs",
                    "min(earliest_arrival_at) IS NULL "
                    "OR min(offered_at) < min(earliest_arrival_at) AS improved",
                )
            )
        )
        reached = materialize(merged, "reached")
    return reached.drop("improved")


def _drop_dominated_legs(legs: DataFrame) -> DataFrame:
    """Drop each leg for which another on the same route departs no earlier and arrives no later.

    Legs are pruned per departure hour first, to keep window partitions small on busy routes.
    """
    route_keys = "from_port, to_port"
    pruned_legs = legs.selectExpr("from_port", "to_port", "departed_at", "arrived_at")
    for partition_keys in (
        f"{route_keys}, {period_number('departed_at', HOUR)}",
        route_keys,
    ):
        window = (
            f"PARTITION BY {partition_keys} ORDER BY departed_at DESC, arrived_at "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        pruned_legs = (
            pruned_legs.selectExpr(
                "*", f"min(arrived_at) OVER ({window}) <= arrived_at AS overtaken"
            )
            .filter("overtaken IS NOT TRUE")
            .drop("overtaken")
        )
    return pruned_legs


def _iterate_ranks(
    nodes: DataFrame, transitions: Lookup, tolerance: float
) -> DataFrame:
    """Run power iteration until convergence, then normalise the port scores to sum to 1.

    Several iterations are chained into one query plan. Only its result is materialized and
    compared with the previous checkpoint.
    """
    scores = nodes.selectExpr("port_code", "even_share AS score")
    while True:
        previous_scores = scores
        for _ in range(_CHECKPOINT_INTERVAL):
            contributions = scores.join(
                transitions.hinted(), expr("port_code <=> from_port")
            )
            scores = contributions.groupBy(expr("to_port AS port_code")).agg(
                expr("sum(score * share) AS score")
            )
        scores = materialize(scores, "ranks")
        signed_scores = scores.union(previous_scores.selectExpr("port_code", "-score"))
        deltas = signed_scores.groupBy("port_code").agg(
            expr("abs(sum(score)) AS change")
        )
        if (deltas.agg(F.sum("change")).first()[0] or 0) <= tolerance:
            port_scores = scores.filter("port_code IS NOT NULL")
            total = port_scores.selectExpr("sum(score)").scalar()
            return port_scores.withColumn("score", col("score") / total)


def _transition_probabilities(
    nodes: DataFrame, routes: DataFrame, damping: float
) -> DataFrame:
    """Build the PageRank edge list, with each transition probability in ``share``.

    Teleportation goes through a virtual hub node with a null port code, which avoids a row per port
    pair and a global sum per iteration. The hub has a 0.5 self-loop to prevent oscillation.
    """
    route_edges = routes.selectExpr(
        "from_port",
        "to_port",
        f"{damping}D * count / sum(count) OVER (PARTITION BY from_port) AS share",
    )
    teleport_edges = nodes.selectExpr(
        f"stack(2, port_code, NULL, IF(legs_out = 0, 1, 1 - {damping}D), "
        "NULL, port_code, even_share / 2)"
    )
    return route_edges.union(teleport_edges).union(
        nodes.sparkSession.sql("SELECT NULL, NULL, 0.5D")
    )
