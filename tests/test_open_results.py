"""Test jobs with no SQL equivalent against brute-force results or their documented error bounds."""

import itertools
import math
from collections import Counter
from operator import itemgetter
from unittest.mock import Mock

import numpy as np
import pytest

from moorline.operators import trajectories, voyages
from moorline.operators.strands import TrackSplitter
from moorline.operators.timeline import Timeline
from moorline.queries import profiling, tracks, traffic
from tests.comparison import expected_rows
from tests.rows import km, table, values


@pytest.fixture(params=["sample", "awkward"])
def archive(request, spark, strained) -> tuple:
    """Return a session and an archive path. `strained` also splits groups across many Arrow batches."""
    return spark if request.param == "sample" else strained, request.getfixturevalue(
        request.param
    )


def group_rows(rows: list[dict], *keys: str) -> dict:
    return {
        key: list(group) for key, group in itertools.groupby(rows, itemgetter(*keys))
    }


def interpolation_errors_km(pings: list[dict]) -> np.ndarray:
    """Return each ping's distance from its position interpolated between the first and last pings."""
    start = pings[0]["observed_at"]
    elapsed = np.array(
        [(ping["observed_at"] - start).total_seconds() for ping in pings]
    )
    lat, lon = (np.array([ping[name] for ping in pings]) for name in ("lat", "lon"))
    endpoints = [0, -1]
    interpolated_lon = np.interp(
        elapsed, elapsed[endpoints], np.unwrap(lon[endpoints], period=360)
    )
    return km(
        np.interp(elapsed, elapsed[endpoints], lat[endpoints]),
        interpolated_lon,
        lat,
        lon,
    )


def count_required_inner_pings(pings: list[dict]) -> int:
    errors = interpolation_errors_km(pings)
    split = errors.argmax()
    if errors[split] <= 0.2:
        return 0
    return (
        1
        + count_required_inner_pings(pings[: split + 1])
        + count_required_inner_pings(pings[split:])
    )


def test_simplified_tracks_stay_within_200_metres_and_are_small(archive):
    pings = expected_rows(
        archive[1],
        """SELECT mmsi, observed_at, lat, lon,
                  count(*) FILTER (ahead.time > observed_at + INTERVAL 6 HOURS)
                      OVER (PARTITION BY mmsi ORDER BY observed_at DESC) AS segment
           FROM trusted_pings ORDER BY mmsi, observed_at""",
    )
    get_fix = itemgetter("mmsi", "observed_at", "lat", "lon")
    actual = [
        get_fix(row) for row in tracks.simplify_tracks(*archive).toArrow().to_pylist()
    ]
    retained_fixes = set(actual)
    assert len(retained_fixes) == len(actual) and retained_fixes <= set(
        map(get_fix, pings)
    )

    required_count = 0
    for segment in group_rows(pings, "mmsi", "segment").values():
        retained_indices = [
            index
            for index, ping in enumerate(segment)
            if get_fix(ping) in retained_fixes
        ]
        assert retained_indices[0] == 0 and retained_indices[-1] == len(segment) - 1
        for first, last in itertools.pairwise(retained_indices):
            assert interpolation_errors_km(segment[first : last + 1]).max() <= 0.2
        required_count += min(len(segment), 2) + count_required_inner_pings(segment)
    assert len(retained_fixes) <= 1.25 * required_count


def test_track_splitting_matches_sequential_reference(archive):
    pings = expected_rows(
        archive[1],
        """SELECT mmsi, observed_at, conflict_date, lat, lon
           FROM flag_position_spikes JOIN identity_conflicts USING (mmsi)
           WHERE observed_at::DATE = conflict_date ORDER BY mmsi, observed_at""",
    )
    for daily_pings in group_rows(pings, "mmsi", "conflict_date").values():
        last_ping_by_strand = {}
        for ping in daily_pings:
            reachable = {}
            for strand, last_ping in last_ping_by_strand.items():
                distance = km(
                    last_ping["lat"], last_ping["lon"], ping["lat"], ping["lon"]
                )
                hours = (
                    ping["observed_at"] - last_ping["observed_at"]
                ).total_seconds() / 3600
                if distance / 1.852 / hours <= 60:
                    reachable[strand] = distance
            tie_threshold = min(reachable.values(), default=0) + 1e-6
            nearest = (
                strand
                for strand, distance in reachable.items()
                if distance <= tie_threshold
            )
            ping["strand"] = min(nearest, default=len(last_ping_by_strand) + 1)
            last_ping_by_strand[ping["strand"]] = ping
    actual = tracks.split_shared_identities(*archive).toArrow()
    assert (
        actual.sort_by(
            [("mmsi", "ascending"), ("observed_at", "ascending")]
        ).to_pylist()
        == pings
    )


def test_approx_gap_quantiles_are_within_rank_error_bound(archive):
    exact = expected_rows(
        archive[1],
        """SELECT port_code, list(since / 1e6 ORDER BY since) AS gaps
           FROM port_steps WHERE since NOTNULL GROUP BY ALL ORDER BY ALL""",
    )
    actual = sorted(profiling.approx_gap_quantiles(*archive).collect())
    for row, port in zip(actual, exact, strict=True):
        gaps, count = port["gaps"], len(port["gaps"])
        assert (row.port_code, row.gap_count, row.max_gap) == (
            port["port_code"],
            count,
            gaps[-1],
        )
        for q, estimate in (
            (0.5, row.median_gap),
            (0.95, row.p95_gap),
            (0.99, row.p99_gap),
        ):
            low = math.floor((q - 0.005) * count)
            high = math.ceil((q + 0.005) * count) + 1
            assert gaps[max(low, 1) - 1] <= estimate <= gaps[min(high, count) - 1]


def test_approx_distinct_vessel_counts_are_within_five_percent(archive):
    port_days = expected_rows(
        archive[1],
        """SELECT port_code, observed_at::DATE AS day, list(mmsi) AS pings
           FROM port_pings GROUP BY ALL ORDER BY ALL""",
    )
    actual = sorted(traffic.approx_distinct_vessels(*archive).collect())
    for row, current in zip(actual, port_days, strict=True):
        assert row[:3] == (current["port_code"], current["day"], len(current["pings"]))
        for window_days, estimate in zip((1, 7, math.inf), row[3:]):
            distinct_mmsis = {
                mmsi
                for other in port_days
                if other["port_code"] == row.port_code
                and 0 <= (current["day"] - other["day"]).days < window_days
                for mmsi in other["pings"]
            }
            assert estimate == pytest.approx(len(distinct_mmsis), rel=0.05, abs=2)


def test_heavy_transmitters_have_no_false_negatives_or_false_positives(archive):
    rows = expected_rows(
        archive[1], "SELECT file_date, mmsi FROM ais_reports WHERE mmsi NOTNULL"
    )
    rows_per_file = Counter(row["file_date"] for row in rows)
    counts = Counter((row["file_date"], row["mmsi"]) for row in rows)
    actual = {
        row[:2]: row for row in profiling.approx_heavy_transmitters(*archive).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * rows_per_file[key[0]]
    } <= actual.keys()
    for key, row in actual.items():
        assert row.file_rows == rows_per_file[row.file_date]
        assert (
            counts[key]
            >= 0.005 * row.file_rows
            >= abs(row.estimated_rows - counts[key])
        )


def test_primary_calls_match_sequential_greedy_selection(archive):
    calls = expected_rows(
        archive[1],
        """SELECT port_call_id, list(mmsi || '|' || observed_at) AS resting,
                  floor(avg(inside.distance_to_port_km) * 1000 + 0.5) AS metres
           FROM port_call_facts JOIN port_positions inside USING (mmsi, port_code)
           WHERE observed_at BETWEEN entered_at AND exited_at AND sog_knots < 0.5
           GROUP BY port_call_id, port_code ORDER BY metres, port_code""",
    )
    assigned_pings, expected = set(), []
    for call in calls:
        at_rest_pings = set(call["resting"])
        if assigned_pings.isdisjoint(at_rest_pings):
            assigned_pings |= at_rest_pings
            overlap_count = (
                sum(not at_rest_pings.isdisjoint(other["resting"]) for other in calls)
                - 1
            )
            expected.append((call["port_call_id"], call["metres"], overlap_count))
    actual_df = traffic.primary_port_calls(*archive)
    assert values(
        actual_df, "port_call_id", "rest_distance_m", "rival_count"
    ) == sorted(expected)


def test_port_ranks_satisfy_pagerank_equation(archive):
    legs = expected_rows(
        archive[1], "SELECT * FROM voyage_legs WHERE from_port != to_port"
    )
    ports = {row.port_code: row for row in traffic.port_rank(*archive).collect()}
    assert len(ports) == len(expected_rows(archive[1], "SELECT * FROM ports"))
    dangling_mass = sum(port.score for port in ports.values() if not port.legs_out)
    for code, port in ports.items():
        origins = [ports[leg["from_port"]] for leg in legs if leg["to_port"] == code]
        assert port.legs_in == len(origins)
        assert port.legs_out == sum(leg["from_port"] == code for leg in legs)
        inflow = sum(
            origin.score / origin.legs_out for origin in origins
        ) + dangling_mass / len(ports)
        assert port.score == pytest.approx(0.15 / len(ports) + 0.85 * inflow, rel=1e-9)


def test_port_ranks_with_cycles_and_dangling_nodes_match_linear_solve(spark):
    codes = "ABCDEFGHIJ"
    routes = "AB AB AC BC CA CD DD CF FG GH HI IJ JF".split()
    ports_df = table(spark, ({"port_code": code} for code in codes), "port_code string")
    legs = ({"from_port": start, "to_port": end} for start, end in routes)
    ranks_df = voyages.port_rank(
        table(spark, legs, "from_port string, to_port string"), ports_df
    )
    adjacency = np.array(
        [[routes.count(start + end) for start in codes] for end in codes]
    )
    np.fill_diagonal(adjacency, 0)
    adjacency[:, ~adjacency.any(axis=0)] = 1
    expected = np.linalg.solve(
        np.eye(10) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(10, 0.015)
    )
    assert values(ranks_df, "score", by="port_code") == pytest.approx(
        expected, abs=1e-11
    )


def test_simplifying_large_tracks_retains_no_extra_pings_at_slice_boundaries(spark):
    lat_exprs = {
        "still": "10D",
        "straight": "step / 1e5",
        "bent": "abs(step - 70000) / 1e5",
    }
    lat_exprs["barely bent"] = "abs(step - 50000) / 3e7"
    steps_df = spark.range(120_000).toDF("step")
    pings_df = steps_df.selectExpr(
        f"posexplode(array({', '.join(lat_exprs.values())})) AS (mmsi, lat)",
        "TIMESTAMP_NTZ '2024-01-14' + step * INTERVAL 10 SECONDS AS observed_at",
        "5D AS lon",
    )
    timeline = Timeline.measure(pings_df)
    assert len(timeline.slice_bits) == len(lat_exprs)
    counts_df = trajectories.simplify_tracks(pings_df, timeline).groupBy("mmsi").count()
    assert values(counts_df, "count", by="mmsi") == [2, 2, 3, 3]


def test_distance_checks_per_ping_stay_nearly_constant_as_track_count_grows(
    monkeypatch,
):
    def measure_checks_per_ping(count: int) -> float:
        rng = np.random.default_rng(count)
        positions = rng.normal(size=(count, 3))
        positions = (
            positions / np.linalg.norm(positions, axis=1, keepdims=True)
        ).tolist()
        splitter = TrackSplitter(max_knots=60)
        order = [*range(count), *rng.integers(count, size=2000)]
        with monkeypatch.context() as patch:
            patch.setattr(math, "dist", dist_spy := Mock(wraps=math.dist))
            strand_ids = [
                splitter.take(time, positions[vessel])
                for time, vessel in enumerate(order)
            ]
        assert strand_ids == [vessel + 1 for vessel in order]
        return dist_spy.call_count / len(order)

    assert measure_checks_per_ping(10_000) < 2 * measure_checks_per_ping(100)
