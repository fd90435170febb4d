"""Tests comparing the general-purpose operators with brute-force implementations."""

import itertools
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from moorline.operators import spatial
from moorline.operators.components import label_components
from moorline.operators.lookup import Lookup
from moorline.operators.places import find_nearby_ping_pairs
from moorline.operators.quantiles import exact_quantiles, small_group_quantiles
from tests.comparison import assert_same_table
from tests.rows import at, km, table, values

CIRCLES_SCHEMA = "id long, lat double, lon double, radius_km double"


def random_circles(seed: int, count: int) -> list[dict]:
    """Generate circles of varying radii near the poles, the date line and a mid-latitude point."""
    rng = random.Random(seed)
    circles = []
    for circle_id in range(count):
        lat, lon, lon_spread = rng.choice(
            [(90, 0, 180), (-90, 0, 180), (10, 180, 1), (45, 7, 1)]
        )
        circles.append(
            {
                "id": circle_id,
                "lat": float(np.clip(lat + rng.uniform(-1, 1), -90, 90)),
                "lon": (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
                "radius_km": 10 ** rng.uniform(-1, 1.7),
            }
        )
    return circles


def distance_km(point_a: dict, point_b: dict) -> float:
    return km(point_a["lat"], point_a["lon"], point_b["lat"], point_b["lon"])


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_circle_index_matches_points_to_containing_circles(request, session):
    spark = request.getfixturevalue(session)
    circles = random_circles(1, 80)
    points = random_circles(2, 200)
    index = spatial.CircleIndex.build(
        table(spark, circles, CIRCLES_SCHEMA), "id AS circle"
    )
    points_df = table(spark, points, CIRCLES_SCHEMA)
    expected = [
        (point["id"], circle["id"])
        for point, circle in itertools.product(points, circles)
        if distance_km(point, circle) <= circle["radius_km"]
    ]
    assert values(index.match(points_df), "id", "circle") == expected
    assert values(index.outside(points_df), "id") == sorted(
        set(range(200)) - dict(expected).keys()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_lookup_spreads_skewed_key_across_partitions(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 900, 1)) AS key"
    )
    lookup_df = session.range(1000).selectExpr("id div 2 AS key", "id AS entry")
    joined_df = Lookup(lookup_df, size_bytes=2**40).join(
        df, ["key"], how, where="entry < id % 999"
    )

    condition = expr("key = other AND entry < id % 999")
    expected_df = df.join(
        lookup_df.withColumnRenamed("key", "other"), condition, how
    ).drop("other")
    assert_same_table(joined_df, expected_df)
    hot_key_df = joined_df.selectExpr("key", "spark_partition_id() AS task").filter(
        "key = 0"
    )
    assert len(set(values(hot_key_df, "task"))) >= 4


def test_circle_can_cover_the_globe(spark):
    globe_df = table(
        spark, [{"id": 0, "lat": 3, "lon": 4, "radius_km": 1e9}], CIRCLES_SCHEMA
    )
    index = spatial.CircleIndex.build(globe_df)
    assert (
        index.match(table(spark, random_circles(3, 50), CIRCLES_SCHEMA)).count() == 50
    )


def test_each_pair_of_overlapping_circles_is_found_once(spark):
    circles = random_circles(4, 120)
    circles.append({**circles[0], "id": 120})
    expected = [
        (left["id"], right["id"])
        for left, right in itertools.combinations(circles, 2)
        if distance_km(left, right) < left["radius_km"] + right["radius_km"]
    ]
    overlaps_df = spatial.overlapping_circles(
        table(spark, circles, CIRCLES_SCHEMA), "id"
    )
    assert values(overlaps_df, "id", "overlapping_id") == expected


@pytest.mark.parametrize("site_count", [1, 60])
def test_nearest_site_is_found_at_any_distance(spark, site_count):
    sites = random_circles(5, site_count)
    points = random_circles(6, 150)
    points.append({"lat": -sites[0]["lat"], "lon": sites[0]["lon"] % 360 - 180})
    nearest_df = spatial.nearest_sites(
        table(spark, points, CIRCLES_SCHEMA), table(spark, sites, CIRCLES_SCHEMA), "id"
    )
    expected = {
        (point["lat"], point["lon"]): min(distance_km(point, site) for site in sites)
        for point in points
    }
    assert {
        (row.lat, row.lon): row.distance_km for row in nearest_df.collect()
    } == pytest.approx(expected, abs=1e-3)


def test_nearby_pings_are_paired_once_in_dense_cluster_on_date_line(spark):
    rng = random.Random(7)
    pings = [
        {
            "mmsi": mmsi,
            "observed_at": at(seconds=seconds),
            "lat": rng.uniform(10, 10.012),
            "lon": (rng.uniform(179.99, 180.01) + 180) % 360 - 180,
        }
        for mmsi in range(200)
        for seconds in rng.sample(range(-300, 900, 100), 2)
    ]
    pings.sort(key=lambda ping: (ping["observed_at"], ping["mmsi"]))
    lat, lon = (np.array([ping[name] for ping in pings]) for name in ("lat", "lon"))
    nearby_mask = np.triu(km(lat[:, None], lon[:, None], lat, lon) <= 0.5, k=1)
    expected = [
        (first["mmsi"], first["observed_at"], second["mmsi"], second["observed_at"])
        for first, second in ((pings[i], pings[j]) for i, j in np.argwhere(nearby_mask))
        if first["mmsi"] != second["mmsi"]
        and second["observed_at"] - first["observed_at"] <= timedelta(minutes=10)
    ]
    pings_df = table(
        spark, pings, "mmsi long, observed_at timestamp_ntz, lat double, lon double"
    )
    pairs_df = find_nearby_ping_pairs(pings_df, 0.5, timedelta(minutes=10))
    pairs = values(pairs_df, "mmsi", "observed_at", "other.mmsi", "other.observed_at")
    assert pairs == sorted(expected)


@pytest.mark.parametrize("quantiles", [exact_quantiles, small_group_quantiles])
def test_quantiles_are_exact_for_weighted_and_clustered_values(spark, quantiles):
    rng = random.Random(8)
    samplers = {
        "wide": lambda: rng.uniform(-1e6, 1e6),
        "crowded": lambda: 1200 + rng.random() / 100,
        None: lambda: float(rng.randrange(3)),
    }
    rows = [
        {"kind": kind, "x": sampler(), "times": rng.randrange(4)}
        for kind, sampler in samplers.items()
        for _ in range(200)
    ]
    rows += [
        {"kind": "single", "x": 4.0, "times": 1},
        {"kind": "none", "x": None, "times": 5},
    ]
    probabilities = {"least": 0.0, "middle": 0.5, "high": 0.987, "most": 1.0}
    samples_df = table(spark, rows, "kind string, x double, times int")
    result_df = quantiles(samples_df, ["kind"], "x", probabilities, "times")
    actual = {row.kind: row[1:] for row in result_df.collect()}
    assert actual.pop("none") == (0, None, None, None, None)
    assert actual.keys() == {*samplers, "single"}
    for kind, stats in actual.items():
        expanded = [
            row["x"] for row in rows if row["kind"] == kind for _ in range(row["times"])
        ]
        expected = (len(expanded), *np.quantile(expanded, list(probabilities.values())))
        assert stats == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("edges_per_batch", [7, 10_000])
def test_connected_components_handle_long_chains_and_hubs(spark, edges_per_batch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    rng = random.Random(9)
    nodes = rng.sample(range(-1000, 1000), 600)
    edges = [
        *itertools.pairwise(nodes[:200]),
        *((nodes[200], spoke) for spoke in nodes[200:300]),
    ]
    edges += [tuple(rng.choices(nodes[300:], k=2)) for _ in range(150)] * 2

    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    components_df = label_components(
        table(session, ({"node": node} for node in nodes), "node long"),
        "node",
        table(session, ({"a": src, "b": dst} for src, dst in edges), "a long, b long"),
    )
    expected = sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )
    assert values(components_df, "node", "component", "component_size") == expected
