"""Test the rules that derive port calls from reports, with hand-computed cases around each threshold."""

from datetime import date, timedelta

import pytest

from moorline import Rules
from moorline.operators import cleaning, profiling, vessels
from moorline.operators.timeline import Timeline
from moorline.plans.model import TrafficModel
from tests.comparison import assert_same_table
from tests.rows import AWAY, HOME, at, north_of, point, ports, report, reports, values


def clean(spark, *rows):
    return cleaning.clean_positions(reports(spark, *rows), Timeline())


def hourly_reports(pattern: str, start: float = 0) -> list[dict]:
    """Build one report per hour: at HOME for each H in `pattern` and 1,000 km away for each A."""
    return [
        report(at(start + n), HOME if char == "H" else AWAY)
        for n, char in enumerate(pattern)
    ]


# Each scenario uses its own MMSI. The data spans hour -24 to hour 48.
SCENARIOS = {
    "widens the data": [report(at(hours), vessel_type=37) for hours in (-24, 48)],
    "calls": [
        report(at(hours), north_of(HOME, degrees), sog=speed)
        for hours, degrees, speed in [
            (7.5, 0.10, 10.0),
            (8, 0.04, 6.0),
            (8.5, 0, 0.2),
            (9.5, 0, 0.5),
            (10, 0, 0.0),
            (12, 0, 0.1),
            (12.5, 0.04, 7.0),
            (13, 0.05, 11.0),
        ]
    ],
    "one bad fix": hourly_reports("HHAHH"),
    "bad first fix": hourly_reports("AHH"),
    "two bad fixes": hourly_reports("HHAAHH"),
    "four jumps": hourly_reports("HAHAH"),
    "five jumps": hourly_reports("HHHAHAHA"),
    "jumps around midnight": hourly_reports("HAHAHAH", start=20),
    "shared for two days": hourly_reports("HHAHAHAHAHAHH", start=17),
    "gap at the limit": [report(at(0)), report(at(6))],
    "gap over the limit": [report(at(0)), report(at(6, seconds=0.000001))],
    "rests an hour": [report(at(0)), report(at(seconds=3600), sog=5.0)],
    "rests nearly an hour": [report(at(0)), report(at(seconds=3599))],
    "no speed": [report(at(hours), sog=None) for hours in (0, 2)],
    "enters at the edge": [report(at(-18)), report(at(-16))],
    "enters after the edge": [report(at(-18, seconds=1)), report(at(-16))],
    "leaves at the edge": [report(at(40)), report(at(42))],
    "mostly cargo": [
        report(at(n), vessel_type=type_code)
        for n, type_code in enumerate([70, 70, 37, None, None, None])
    ],
    **{
        f"type {type_code}": [
            report(at(hours), vessel_type=type_code) for hours in (0, 1)
        ]
        for type_code in (69, 79, 80, 89, 90, None)
    },
}
MMSI_BY_SCENARIO = {name: mmsi for mmsi, name in enumerate(SCENARIOS)}
ALL_REPORTS = [
    {**row, "mmsi": MMSI_BY_SCENARIO[name]}
    for name, rows in SCENARIOS.items()
    for row in rows
]


@pytest.fixture(scope="module")
def told(spark):
    """Return a function that looks up a table column for a scenario's vessel, in time order."""
    model = TrafficModel(
        reports(spark, *ALL_REPORTS), ports(spark), carry=vessels.PROFILE_COLUMNS
    )
    tables = {
        "tracks": model.tracks.orderBy("observed_at").collect(),
        "conflicts": model.conflicts.orderBy("conflict_date").collect(),
        "visits": model.visits.orderBy("entered_at").collect(),
        "calls": model.call_facts.orderBy("entered_at").collect(),
    }
    return lambda scenario, table_name, column: [
        row[column]
        for row in tables[table_name]
        if row.mmsi == MMSI_BY_SCENARIO[scenario]
    ]


def test_boundary_coordinates_are_valid(spark):
    coordinates = [(90, 0), (91, 0), (0, -180), (0, 181)]
    rows = (
        report(at(n), geometry=point(*lat_lon)) for n, lat_lon in enumerate(coordinates)
    )
    assert values(clean(spark, *rows), "lat", "lon") == [(0, -180), (90, 0)]


def test_implausible_speeds_are_flagged_but_kept(spark):
    rows = (report(at(n), sog=speed) for n, speed in enumerate([50.0, 50.1, None]))
    flags = values(clean(spark, *rows), "is_implausible_speed", by="observed_at")
    assert flags == [False, True, None]


def test_deduplication_keeps_report_with_lowest_speed(spark):
    rows = (report(at(), sog=speed) for speed in (None, 3.0, 0.2, float("nan")))
    assert values(clean(spark, *rows), "sog_knots") == [0.2]


def test_deduplication_breaks_ties_on_cleaned_vessel_name(spark):
    rows = (report(at(), vessel_name=name) for name in ("", " B", "A"))
    assert values(clean(spark, *rows), "vessel_name") == ["A"]


@pytest.mark.parametrize("timeline", [Timeline(), Timeline(repeaters=[1])])
def test_every_dropped_duplicate_is_quarantined(spark, timeline):
    rows = (
        [report(at())] * 25_000
        + [report(at(), sog=1.0)] * 2
        + [report(None, mmsi=None)]
    )
    rejected_df = cleaning.rejected_reports(reports(spark, *rows), timeline)
    assert values(
        rejected_df.groupBy("reason", "sog").count(), "reason", "sog", "count"
    ) == [
        ("duplicate", 0.0, 24_999),
        ("duplicate", 1.0, 2),
        ("no_mmsi", 0.0, 1),
    ]


def test_vessel_profile_takes_mode_of_each_attribute_ignoring_duplicates(spark):
    rows = [report(at(0), vessel_name="B", imo="X", length=90.0)] * 5
    rows += [
        report(at(1), vessel_name="A", imo="Y", length=95.0),
        report(at(2), imo="Y"),
    ]
    assert vessels.vessel_profiles(clean(spark, *rows)).collect() == [
        (1, 70, "A", "Y", 95.0, 3)
    ]


def test_raw_feed_profiling_metrics(spark):
    raw_df = reports(
        spark,
        *[report(at(), sog=None, imo="")] * 3,
        report(at(1), sog=98.5, imo=" ", geometry=point(91, 0)),
        report(at(2), geometry=None),
    )
    assert profiling.duplicate_summary(raw_df).first() == (1, 2)
    assert profiling.duplicate_summary(raw_df.distinct()).first() == (0, None)
    assert profiling.speed_profile(raw_df).first() == (3, 1, 98.5)
    assert profiling.missing_text_profile(raw_df).first() == (1, 3)
    assert profiling.invalid_coordinate_count(raw_df).first() == (1,)


def test_port_call_matches_hand_computed_values(told):
    expected = {
        "vessel_group": "cargo",
        "port_name": "Home",
        "entered_at": at(8),
        "first_at_rest_at": at(8.5),
        "last_at_rest_at": at(12),
        "exited_at": at(12.5),
        "time_in_port_hours": 4.5,
        "at_rest_hours": 3.5,
        "approach_minutes": 30.0,
        "is_complete": True,
        "position_count": 6,
    }
    for column, value in expected.items():
        assert told("calls", "calls", column) == [value]


@pytest.mark.parametrize(
    ("story", "name", "column", "expected"),
    [
        (
            "one bad fix",
            "tracks",
            "is_position_spike",
            [False, False, True, False, False],
        ),
        ("bad first fix", "tracks", "is_position_spike", [False] * 3),
        ("two bad fixes", "tracks", "is_position_spike", [False] * 6),
        ("four jumps", "tracks", "is_position_spike", [False, True, True, True, False]),
        ("four jumps", "conflicts", "impossible_jumps", []),
        ("five jumps", "conflicts", "conflict_date", [date(2024, 1, 14)]),
        ("five jumps", "calls", "port_code", []),
        ("jumps around midnight", "conflicts", "impossible_jumps", []),
        ("shared for two days", "conflicts", "impossible_jumps", [5, 5]),
        ("shared for two days", "visits", "has_identity_conflict", [True, True]),
        ("one bad fix", "visits", "position_count", [4]),
        ("gap at the limit", "visits", "at_rest_hours", [6.0]),
        ("gap over the limit", "visits", "at_rest_hours", [0.0, 0.0]),
        ("gap over the limit", "visits", "visit_seq", [1, 2]),
        ("rests an hour", "calls", "at_rest_hours", [1.0]),
        ("rests nearly an hour", "calls", "at_rest_hours", []),
        ("no speed", "visits", "first_at_rest_at", [None]),
        ("enters at the edge", "calls", "is_complete", [False]),
        ("enters after the edge", "calls", "is_complete", [True]),
        ("leaves at the edge", "calls", "is_complete", [False]),
        ("mostly cargo", "calls", "position_count", [6]),
        ("type 69", "tracks", "lat", []),
        ("type 79", "calls", "vessel_group", ["cargo"]),
        ("type 80", "calls", "vessel_group", ["tanker"]),
        ("type 89", "calls", "vessel_group", ["tanker"]),
        ("type 90", "tracks", "lat", []),
        ("type None", "tracks", "lat", []),
    ],
)
def test_thresholds(told, story, name, column, expected):
    assert told(story, name, column) == expected


def test_visits_are_invariant_to_row_order_partitioning_and_exact_duplicates(spark):
    baseline_df = reports(spark, *ALL_REPORTS).coalesce(1)
    perturbed_df = reports(
        spark, *reversed(ALL_REPORTS), *ALL_REPORTS[::3]
    ).repartition(5)
    assert_same_table(
        *(TrafficModel(df, ports(spark)).visits for df in (baseline_df, perturbed_df))
    )


def test_custom_rules_change_detected_calls(spark):
    rules = Rules(min_vessel_type=60, rest_knots=1, min_call_rest=timedelta(minutes=59))
    calls_df = TrafficModel(reports(spark, *ALL_REPORTS), ports(spark), rules).calls
    actual = {
        row.mmsi: (row.vessel_group, row.at_rest_hours) for row in calls_df.collect()
    }
    assert actual[MMSI_BY_SCENARIO["calls"]] == ("cargo", 4.0)
    assert actual[MMSI_BY_SCENARIO["rests nearly an hour"]] == ("cargo", 1.0)
    assert actual[MMSI_BY_SCENARIO["type 69"]] == (None, 1.0)


@pytest.mark.parametrize(
    "nonsense",
    [{"min_vessel_type": 90}, {"visit_gap": timedelta(0)}, {"max_days_late": -1}],
)
def test_invalid_rules_raise_value_error(nonsense):
    with pytest.raises(ValueError):
        Rules(**nonsense)
