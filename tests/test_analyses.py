"""Edge-case tests for the ping and port call analyses, with hand-computed expected results."""

import pytest

from moorline import schemas
from moorline.operators import (
    identities,
    outages,
    port_traffic,
    trajectories,
    visits,
    voyages,
)
from moorline.operators.timeline import Timeline
from tests.rows import MIDNIGHT, at, table, values

PINGS_SCHEMA = (
    "mmsi long, observed_at timestamp_ntz, lat double, lon double, sog_knots double, "
    "port_code string"
)


def pings(spark, *rows: tuple, fields: tuple[str, ...] = ("lat", "lon")):
    """Build at-rest pings from tuples of MMSI, hour and the values of ``fields``."""
    records = (
        {
            "mmsi": mmsi,
            "observed_at": at(hour),
            "sog_knots": 0.0,
            **dict(zip(fields, extras)),
        }
        for mmsi, hour, *extras in rows
    )
    return table(spark, records, PINGS_SCHEMA)


def calls(spark, *rows: tuple):
    """Build one vessel's port calls from (call ID, port, entry hour, exit hour) tuples."""
    records = (
        dict(
            port_call_id=call_id,
            mmsi=1,
            port_code=port,
            entered_at=at(start),
            exited_at=at(end),
        )
        for call_id, port, start, end in rows
    )
    return table(spark, records, schemas.PORT_CALLS)


def test_outage_does_not_split_visit_or_count_as_rest(spark):
    rows = [(1, hour, "DOWN") for hour in (0, 1, 10, 11)] + [(2, 5, "UP"), (2, 8, "UP")]
    pings_df = pings(spark, *rows, fields=("port_code",))
    spells_df = outages.port_spells(pings_df)
    assert outages.detect_feed_outages(spells_df).collect() == [
        ("DOWN", at(1), at(10), 9.0, 1)
    ]

    bounds = visits.data_bounds(pings(spark, (9, -50), (9, 50)))
    visits_df = outages.build_outage_aware_visits(
        pings_df, outages.build_outage_context(spells_df), bounds, Timeline()
    )
    assert values(
        visits_df, "mmsi", "at_rest_hours", "outage_hours", "is_complete"
    ) == [
        (1, 2.0, 9.0, True),
        (2, 3.0, 0.0, True),
    ]


def test_reporting_gap_at_all_ports_is_not_an_outage(spark):
    rows = [(1, hour, port) for hour in (0, 10) for port in "AB"]
    spells_df = outages.port_spells(pings(spark, *rows, fields=("port_code",)))
    assert outages.detect_feed_outages(spells_df).isEmpty()


def test_simultaneous_exit_and_entry_do_not_increase_peak_occupancy(spark):
    calls_df = calls(
        spark, ("a", "P", 0.5, 1.5), ("b", "P", 1.5, 3), ("c", "P", 2.25, 2.75)
    )
    assert sorted(port_traffic.hourly_port_occupancy(calls_df).collect()) == [
        ("P", at(0), 1, 1, 0.5),
        ("P", at(1), 2, 1, 1.0),
        ("P", at(2), 2, 2, 1.5),
    ]


def test_next_call_starts_strictly_after_previous_exit(spark):
    calls_df = calls(
        spark, ("a", "P", 0, 4), ("b", "Q", 4, 5), ("c", "S", 9, 11), ("d", "R", 9, 10)
    )
    legs_df = voyages.link_calls(calls_df)
    assert values(legs_df, "from_call_id", "to_call_id") == [("a", "d"), ("b", "d")]


def test_earliest_arrival_need_not_use_fewest_legs(spark):
    trips = [("A", "B", 0, 2), ("B", "C", 2, 4), ("A", "C", 5, 9), ("C", "D", 3, 5)]
    legs_df = table(
        spark,
        (
            {
                "from_port": origin,
                "to_port": dest,
                "departed_at": at(start),
                "arrived_at": at(end),
            }
            for origin, dest, start, end in trips
        ),
        "from_port string, to_port string, departed_at timestamp_ntz, arrived_at timestamp_ntz",
    )
    reachable_df = voyages.earliest_port_reach(legs_df).filter("origin_port = 'A'")
    assert sorted(reachable_df.collect()) == [
        ("A", "B", at(2), 1),
        ("A", "C", at(4), 1),
    ]


def test_resampling_interpolates_across_date_line_but_not_long_gaps(spark):
    track_df = pings(
        spark, (1, 0, 0, 179.9), (1, 2, 0.4, -179.7), (1, 8.25, 0.4, -179.7)
    )
    resampled_df = trajectories.resample_tracks(track_df, Timeline())
    assert values(resampled_df, "is_interpolated", by="tick_at") == [
        False,
        True,
        True,
        True,
        False,
    ]
    lons_after_crossing = values(resampled_df.filter("lat > 0.15"), "lon", by="tick_at")
    assert lons_after_crossing == pytest.approx([-179.9, -179.8, -179.7])


def test_simplification_preserves_stop_on_straight_track(spark):
    lons = [179.8, 179.9, -180, -179.9, -179.9, -179.9, -179.8, -179.7]
    track_df = pings(
        spark, *((1, hour, 0, lon) for hour, lon in enumerate(lons)), (2, 0, 5, 5)
    )
    simplified_df = trajectories.simplify_tracks(track_df, Timeline())
    expected = [(1, at(0)), (1, at(3)), (1, at(5)), (1, at(7)), (2, at(0))]
    assert values(simplified_df, "mmsi", "observed_at") == expected


def test_assigns_ping_to_nearest_reachable_strand_breaking_ties_by_lowest_id(spark):
    hours_and_latitudes = [(0, 1), (0.1, -1), (5, 0), (5.01, -0.2), (5.02, 20)]
    track_df = pings(spark, *((1, hour, lat, 0) for hour, lat in hours_and_latitudes))
    conflict_rows = [{"mmsi": 1, "conflict_date": MIDNIGHT.date()}]
    conflicts_df = table(spark, conflict_rows, "mmsi long, conflict_date date")
    result_df = identities.split_shared_identities(track_df, conflicts_df, Timeline())
    assert values(result_df, "strand", by="observed_at") == [1, 2, 1, 2, 3]


def test_distant_regions_are_grouped_separately_with_shared_strand_numbering(
    spark, monkeypatch
):
    original_map_groups = identities.map_groups_in_order
    group_counts = []

    def record_group_counts(df, keys, *args):
        group_counts.append(df.groupBy(*keys).count())
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(identities, "map_groups_in_order", record_group_counts)
    hours_and_longitudes = [
        (0, 170),
        (0.1, 0),
        (0.2, 160),
        (0.3, 90),
        (1, 0.1),
        (23.9, -167),
    ]
    track_df = pings(spark, *((1, hour, 0, lon) for hour, lon in hours_and_longitudes))
    conflict_rows = [{"mmsi": 1, "conflict_date": MIDNIGHT.date()}]
    conflicts_df = table(spark, conflict_rows, "mmsi long, conflict_date date")
    result_df = identities.split_shared_identities(track_df, conflicts_df, Timeline())
    assert values(result_df, "strand", by="observed_at") == [1, 2, 3, 4, 2, 1]
    assert sorted(row["count"] for row in group_counts[-1].collect()) == [1, 2, 3]
