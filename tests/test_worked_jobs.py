"""Test the built-in jobs on four small archives against hand-calculated expected rows."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from moorline.queries.catalog import all_queries
from tests.awkward import write_archive
from tests.rows import AWAY, HOME, at, north_of, point, report

SUNDAY, MONDAY = at(0).date(), at(24).date()
BAY = {"lat": 33.7, "lon": -118.2}
SEA = {"lat": 0.0, "lon": 0.0}
WEST, EAST, FARTHER = (
    {"lat": 0.001, "lon": lon} for lon in (179.999, -179.999, -179.995)
)

# Duplicates, conflicts, invalid codes and missing values, mostly inside the default harbour.
FEED_REPORTS = [
    report(at(), BAY, status=5),
    report(at(), status=5, geometry=point(BAY["lat"], BAY["lon"], ">")),
    report(at(seconds=1), BAY, sog=0.5),
    report(at(seconds=1), BAY, sog=None),
    report(at(seconds=4), BAY, sog=5.01),
    report(at(), BAY, mmsi=2, status=5),
    report(at(), mmsi=2, status=5, heading=511, file_date=MONDAY),
    report(
        at(seconds=10), BAY, mmsi=2, sog=5.0, status=16, heading=360, transceiver="a"
    ),
    report(at(), BAY, mmsi=None, vessel_name="", imo=" ", call_sign="\t"),
    *(
        report(None, mmsi=100 + code, sog=50.25, vessel_type=code or None)
        for code in range(9)
    ),
    report(None, mmsi=200, sog=50.0, vessel_type=0),
]

# Vessel 1 waits, calls at HOME, then calls at AWAY over midnight.
# Vessel 2, a tanker, stops briefly and later passes through.
HARBOUR_REPORTS = [
    *(report(at(hour), north_of(HOME, 0.08)) for hour in (-48.5, -1)),
    report(at(-2), north_of(HOME, 0.08), vessel_name="A"),
    report(at(0), north_of(HOME, 0.04), sog=8.0, status=0, draft=9.0, vessel_name="a"),
    report(at(0.5), sog=0.3, status=0),
    report(at(1.5), status=5, draft=11.0),
    report(at(2), sog=4.0, status=5, draft=0.0),
    *(report(at(hour), AWAY, vessel_name="A") for hour in (22, 28)),
    *(report(at(hour), mmsi=2, vessel_type=80) for hour in (1, 1, 1.5)),
    report(at(8), mmsi=2, vessel_type=80, sog=9.0),
    *(report(at(hour), SEA, mmsi=9, vessel_type=37) for hour in (-100, 100)),
    report(at(5), AWAY, mmsi=9, vessel_type=37),
    *(report(at(3), location, mmsi=None) for location in (HOME, SEA)),
]

# Vessel 1 changes berth across the antimeridian, vessel 3 is moored beside it,
# and vessel 2 has a position spike.
ANCHORAGE_REPORTS = [
    *(report(at(hour), [WEST, EAST, FARTHER][hour // 5]) for hour in range(14)),
    *(report(at(hour), WEST, mmsi=3) for hour in (3, 6)),
    *(
        report(at(hour), north_of(SEA, lat), mmsi=2, sog=51.0)
        for hour, lat in enumerate((0, 30, 0.1, 0.2))
    ),
]
BERTHS = [
    {"zone_id": zone_id, "zone_kind": "berth", "radius_km": 0.3, **location}
    for zone_id, location in enumerate((WEST, EAST, BAY), 1)
]

# Three overlapping port circles in a row. Vessel 1 is at rest inside the first two;
# vessel 2 is at rest inside the first two, then inside the last two.
OVERLAPPING_PORTS = [
    HOME,
    {**north_of(HOME, 0.05), "port_code": "XTWIN"},
    {**north_of(HOME, 0.12), "port_code": "XLAST"},
]
OVERLAPPING_PORT_REPORTS = [
    *(report(at(-1, seconds), north_of(HOME, -0.2), sog=12.0) for seconds in (-1, 0)),
    *(
        report(
            at(seconds=300 * step),
            north_of(HOME, 0.02),
            vessel_name=["b", "B", None][step % 3],
        )
        for step in range(45)
    ),
    *(
        report(at(hour), north_of(HOME, [0.01, 0.076][hour // 2]), mmsi=2)
        for hour in range(4)
    ),
]

ARCHIVES = {
    "feed": {"ais_reports": FEED_REPORTS},
    "harbour": {"ais_reports": HARBOUR_REPORTS, "ports": [HOME, AWAY]},
    "anchorage": {
        "ais_reports": ANCHORAGE_REPORTS,
        "ports": [HOME],
        "geofences": BERTHS,
    },
    "twins": {"ais_reports": OVERLAPPING_PORT_REPORTS, "ports": OVERLAPPING_PORTS},
}

# Job name -> (archive name, select list with an optional WHERE clause, expected rows).
CASES = {
    "duplicate_versions": ("feed", "distinct_versions, group_count", [(1, 1), (2, 2)]),
    "status_distribution": (
        "feed",
        "status, pings, ships",
        [(None, 4, 1), (5, 3, 2), (16, 1, 1)],
    ),
    "ping_gap_stats": (
        "feed",
        "mmsi, gap_count, median_gap, p95_gap, max_gap",
        [(1, 4, 1, 3, 3), (2, 2, 5, 10, 10)],
    ),
    "state_changes": (
        "feed",
        "mmsi, second(observed_at), state, status",
        [
            (1, 0, "at rest", 5),
            (1, 1, "moving", None),
            (2, 0, "at rest", 5),
            (2, 10, "moving", 16),
        ],
    ),
    "speeding_by_type": (
        "feed",
        "vessel_type, max_sog",
        [(code, 50.3) for code in range(1, 9)],
    ),
    "vessels_that_moved": ("feed", "mmsi, pings, max_sog", [(1, 5, 5.0)]),
    "late_report_profile": (
        "feed",
        "file_date, days_late, report_count, vessel_count, new_keys",
        [(SUNDAY, 0, 7, 2, 5), (MONDAY, 1, 1, 1, 0)],
    ),
    "check_accepted_codes": (
        "feed",
        "column_name, bad_value, report_count",
        [("heading", "360", 1), ("status", "16", 1), ("transceiver", "a", 1)],
    ),
    "check_missing_values": (
        "feed",
        "column_name, null_rows, empty_rows, space_rows "
        "WHERE failed OR empty_rows + space_rows > 0",
        [
            ("mmsi", 1, 0, 0),
            ("base_date_time", 10, 0, 0),
            ("vessel_name", 17, 1, 0),
            ("imo", 17, 0, 1),
        ],
    ),
    "number_visits": (
        "harbour",
        "mmsi, visit_seq, seconds_since_prev, seconds_to_next WHERE hour(observed_at) > 2",
        [(2, 2, None, None), (1, 1, None, 21600), (1, 1, 21600, None)],
    ),
    "visit_gap_sweep": (
        "harbour",
        "port_code, gap_minutes, visit_count, single_ping_visits, call_count, at_rest_hours "
        "WHERE gap_minutes IN (360, IF(port_code = 'XHOME', 720, 180))",
        [
            ("XAWAY", 180, 2, 2, 0, 0),
            ("XAWAY", 360, 1, 0, 1, 6),
            ("XHOME", 360, 3, 1, 1, 2),
            ("XHOME", 720, 2, 0, 2, 8.5),
        ],
    ),
    "port_radius_sweep": (
        "harbour",
        "radius_percent, visit_count, at_rest_hours WHERE port_code = 'XHOME'",
        [(25, 3, 2), (50, 3, 2), (100, 3, 2), (150, 3, 2), (200, 4, 4)],
    ),
    "call_threshold_sweep": (
        "harbour",
        "rest_knots, min_rest_minutes, call_count, vessel_count, at_rest_hours "
        "WHERE rest_knots < 1 AND min_rest_minutes <= 60",
        [
            (0.25, 30, 3, 2, 7),
            (0.25, 60, 1, 1, 6),
            (0.5, 30, 3, 2, 8),
            (0.5, 60, 2, 1, 7.5),
        ],
    ),
    "status_lag": (
        "harbour",
        "port_code, lag_minutes, undeclared_rest_pings, declared_moving_pings",
        [("XHOME", 60, 1, 1), ("XAWAY", None, 2, 0)],
    ),
    "waiting_before_calls": (
        "harbour",
        "port_code, waiting_pings, first_waiting_at, waiting_hours",
        [("XHOME", 2, at(-2), 2), ("XAWAY", 0, None, 0)],
    ),
    "call_draft_changes": (
        "harbour",
        "port_code, draft_change_m, cargo_move",
        [("XHOME", 2, "loaded"), ("XAWAY", None, "unknown")],
    ),
    "visit_outcomes": (
        "harbour",
        "port_code, quarantined, passed_through, short_stops, incomplete_calls, complete_calls",
        [("XHOME", 0, 1, 1, 0, 1), ("XAWAY", 0, 0, 0, 0, 1)],
    ),
    "port_dwell_stats": (
        "harbour",
        "port_code, median_hours, median_approach_minutes, rest_share WHERE vessel_group = 'all'",
        [("XHOME", 2, 30, 0.75), ("XAWAY", 6, 0, 1)],
    ),
    "daily_port_traffic": (
        "harbour",
        "traffic_date, arrivals, departures, vessel_hours, arrivals_7d WHERE port_code = 'XAWAY'",
        [(SUNDAY, 1, 0, 2, 1), (MONDAY, 0, 1, 4, 1)],
    ),
    "port_flow_matrix": (
        "harbour",
        "from_port, to_port, leg_count, median_transit_hours, origin_share",
        [("XHOME", "XAWAY", 1, 20, 1)],
    ),
    "vessel_name_history": (
        "harbour",
        "version, attribute_value, valid_from, valid_to, ping_count",
        [
            (1, "A", at(-2), at(0), 1),
            (2, "a", at(0), at(22), 1),
            (3, "A", at(22), None, 2),
        ],
    ),
    "vessel_silences": (
        "harbour",
        "silent_hours, from_port, to_port, during_outage",
        [
            (46.5, None, None, False),
            (20, "XHOME", "XAWAY", True),
            (6.5, "XHOME", "XHOME", True),
        ],
    ),
    "fleet_gap_stats": (
        "harbour",
        "vessel_group, gap_count, median_gap / 3600, gaps_over_limit",
        [
            ("cargo", 8, 1, 2),
            ("tanker", 2, 3.5, 1),
            ("other", 2, 100, 2),
            ("all", 12, 3.5, 5),
        ],
    ),
    "report_funnel": (
        "harbour",
        "source_rows, landed_rows, valid_rows, clean_pings, in_scope_pings, in_call_pings "
        f"WHERE file_date = DATE '{SUNDAY}'",
        [(12, 11, 10, 9, 8, 5)],
    ),
    "traffic_density_grid": (
        "anchorage",
        "cell_y, cell_x, ping_count, vessel_count, mean_sog WHERE cells_per_degree = 1",
        [(0, 179, 7, 2, 0), (0, -180, 9, 1, 0), (0, 0, 3, 1, None)],
    ),
    "discover_stop_areas": (
        "anchorage",
        "cell_x, area_x, area_cells, ping_count, vessel_count, outside_pings",
        [(46079, -46080, 2, 7, 2, 7), (-46080, -46080, 2, 5, 1, 5)],
    ),
    "vessel_daily_activity": (
        "anchorage",
        "mmsi, spike_count, impossible_jumps, implausible_speeds, "
        "round(sailed_km, 2), is_stationary",
        [(1, 0, 0, 0, 0.67, True), (2, 1, 2, 4, 11.12, False), (3, 0, 0, 0, 0, True)],
    ),
    "berth_stays": (
        "anchorage",
        "mmsi, zone_id, arrived_at, position_count, at_rest_hours",
        [(1, 1, at(0), 5, 4), (1, 2, at(5), 5, 4), (3, 1, at(3), 2, 3)],
    ),
    "berth_utilisation": (
        "anchorage",
        "zone_id, utilisation_date, stay_count, occupied_hours, utilisation",
        [(1, SUNDAY, 2, 6, 0.25), (2, SUNDAY, 1, 4, 4 / 24), (3, SUNDAY, 0, 0, 0)],
    ),
    "overlap_report": (
        "twins",
        "mmsi, least(a_port, b_port), a_pings + b_pings, names_reported",
        [(1, "XHOME", 90, "B / b"), (2, "XHOME", 6, None), (2, "XLAST", 6, None)],
    ),
    "overlap_pings": (
        "twins",
        "row_seq, observed_at, port_code WHERE mmsi = 1 AND row_seq NOT BETWEEN 2 AND 78",
        [(1, at(-1), None), (79, at(seconds=11400), "XTWIN"), (80, at(3.25), "XHOME")],
    ),
    "primary_port_calls": (
        "twins",
        "mmsi, port_code, rest_distance_m, rival_count",
        [(1, "XHOME", 2224, 1), (2, "XHOME", 1112, 1), (2, "XLAST", 4893, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected cases, run concurrently as small jobs leave most cores idle."""
    archive_dirs = {
        name: write_archive(tmp_path_factory.mktemp(name), **tables)
        for name, tables in ARCHIVES.items()
    }
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )

    def run_job(name: str) -> list:
        archive, selection, _ = CASES[name]
        columns, _, condition = selection.partition(" WHERE ")
        result_df = all_queries()[name](spark, archive_dirs[archive]).filter(
            condition or "true"
        )
        return [
            tuple(row[0])
            for row in result_df.selectExpr(f"struct({columns})").collect()
        ]

    pool = ThreadPoolExecutor(max_workers=6)
    job_names = [item.callspec.params["name"] for item in selected_tests]
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(name, results):
    _, _, expected_rows = CASES[name]
    assert Counter(results[name].result()) == Counter(expected_rows)
