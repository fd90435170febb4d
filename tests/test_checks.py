"""Data quality checks pass on valid tables, and each detects the violation it targets."""

import pytest
from pyspark.sql.functions import expr

from moorline.operators import quality
from moorline.operators.outages import hourly_port_activity, pivot_ports
from moorline.plans.checks import (
    ALL_CHECKS,
    DataQualityError,
    publish_checked,
    run_checks,
)
from moorline.plans.warehouse import build_tables
from moorline.queries import visits
from moorline.sources.tables import TableStore
from tests.awkward import write_archive
from tests.rows import (
    AWAY,
    HOME,
    MIDNIGHT,
    at,
    north_of,
    ports,
    report,
    reports,
    table,
    values,
)

VISITS_SCHEMA = (
    "visit_id string, mmsi long, port_code string, entered_at timestamp_ntz, "
    "exited_at timestamp_ntz, position_count long, at_rest_hours double, "
    "has_identity_conflict boolean"
)


def visit(visit_id: str, start_hour: float, end_hour: float, **fields) -> dict:
    times = {"entered_at": at(start_hour), "exited_at": at(end_hour)}
    return {
        "visit_id": visit_id,
        "mmsi": 1,
        "has_identity_conflict": False,
        **times,
        **fields,
    }


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture(scope="module")
def sound(spark, tmp_path_factory):
    reports_df = reports(spark, report(at(0)), report(at(2)))
    store = TableStore(spark, str(tmp_path_factory.mktemp("sound")))
    return {"ports": ports(spark), **build_tables(reports_df, ports(spark), store)}


def test_valid_tables_pass_all_checks(sound, store):
    outcome = run_checks(sound, store)
    assert outcome.passed
    assert (
        values(store.read("check_results"), "violations", "passed") == [(0, True)] * 20
    )


def test_every_check_fails_on_invalid_tables(spark, sound, store):
    def add_invalid_rows(table_name: str, *overrides: dict[str, str]):
        df = sound[table_name]
        for override in overrides:
            column_exprs = {column: expr(value) for column, value in override.items()}
            df = df.unionByName(sound[table_name].withColumns(column_exprs))
        return df

    def nulls(*columns: str) -> dict[str, str]:
        return dict.fromkeys(columns, "NULL")

    unknown_port = {"port_code": "'XXXXX'"}
    exit_before_entry = {"exited_at": "entered_at - INTERVAL 1 HOUR"}
    tables = {
        "ports": ports(spark, HOME, {**north_of(HOME, 0.08), "port_code": "XNEAR"}),
        "clean_positions": add_invalid_rows(
            "clean_positions", nulls("mmsi", "observed_at", "lat", "lon")
        ),
        "vessel_profiles": add_invalid_rows(
            "vessel_profiles", nulls("mmsi"), nulls("imo")
        ),
        "port_positions": add_invalid_rows(
            "port_positions", nulls("port_code"), unknown_port
        ),
        "port_visits": add_invalid_rows(
            "port_visits", exit_before_entry, {"visit_id": "'twin'"}
        ),
        "port_call_facts": add_invalid_rows(
            "port_call_facts",
            nulls("port_call_id", "port_code", "vessel_group", "is_complete"),
            {**unknown_port, **exit_before_entry, "vessel_group": "'tug'"},
        ),
    }
    outcome = run_checks(tables, store)
    assert not outcome.passed
    assert values(outcome.results, "passed") == [False] * len(ALL_CHECKS)
    assert outcome.results.filter("violations IS NULL").isEmpty()
    violations_df = outcome.violations.filter("check_name = 'accepted_values'")
    assert values(violations_df, "row") == ['{"vessel_group":"tug","row_count":1}']


def test_missing_table_fails_only_its_own_checks(sound, store):
    tables = {name: df for name, df in sound.items() if name != "vessel_profiles"}
    failed_df = run_checks(tables, store).results.filter("NOT passed")
    assert (
        values(failed_df, "table_name", "violations") == [("vessel_profiles", None)] * 2
    )


def test_publishing_invalid_table_raises(sound, store):
    duplicated_df = sound["vessel_profiles"].union(sound["vessel_profiles"])
    with pytest.raises(DataQualityError, match=r"unique\(mmsi\)"):
        publish_checked(store, "vessel_profiles", duplicated_df)


def test_rest_time_may_exceed_visit_duration_by_up_to_36_seconds(spark):
    rows = (
        visit(str(secs), 0, 1, at_rest_hours=secs / 3600)
        for secs in (3636, 3636.000001)
    )
    violations_df = quality.check_visit_times(table(spark, rows, VISITS_SCHEMA))
    assert values(violations_df, "visit_id") == ["3636.000001"]


def test_overlap_check_flags_only_strict_overlaps_without_identity_conflicts(spark):
    rows = [
        visit("long", 0, 100),
        visit("touching", 100, 101),
        visit("one ping at the entry", 0, 0),
        visit("one ping inside", 70, 70),
        visit("same entry", 0, 30),
        visit("conflicted", 50, 60, has_identity_conflict=True),
        visit("another vessel", 50, 60, mmsi=2),
    ]
    overlaps_df = quality.check_no_overlapping_visits(table(spark, rows, VISITS_SCHEMA))
    assert sorted(overlaps_df.collect()) == [
        ("long", "one ping inside", 1),
        ("long", "same entry", 1),
    ]


def test_ports_that_nearly_touch_are_disjoint(spark):
    neighbour = {**north_of(HOME, 0.09), "port_code": "XNEAR"}
    assert quality.check_ports_disjoint(ports(spark, HOME, neighbour)).isEmpty()


def test_pivoted_activity_includes_ports_without_pings(sound):
    activity_df = hourly_port_activity(
        sound["port_positions"], sound["ports"], MIDNIGHT.date()
    )
    wide_df = pivot_ports(activity_df)
    assert wide_df.columns == ["hour_utc", "XAWAY", "XHOME"]
    assert wide_df.collect() == [(0, 0, 1), (2, 0, 1)]


def test_daily_activity_filters_spikes_across_days_and_includes_all_ports(
    spark, store, tmp_path
):
    """The ping at hour 0 is a spike that is only detectable using the ping two days earlier."""
    antipode = {"lat": -47.5, "lon": 58.0}
    rows = [report(at(-48), antipode), report(at(0)), report(at(1), antipode)]
    rows += [report(at(hour), mmsi=2) for hour in range(23, 2, -1)]
    archive_dir = write_archive(tmp_path, ais_reports=rows, ports=[HOME, AWAY])
    for day, hours in ((at(0).date(), range(3, 24)), (at(24).date(), [])):
        visits.hourly_port_activity(spark, archive_dir, store.root, day)
        wide_df = store.read("hourly_port_activity_wide")
        assert wide_df.columns == ["hour_utc", "XAWAY", "XHOME"]
        assert wide_df.collect() == [(hour, 0, 1) for hour in hours]
