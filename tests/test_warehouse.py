"""Test that warehouse tables survive failures and that analyses read only those tables."""

import re
import shutil
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from moorline import Rules
from moorline.plans.checks import DataQualityError, publish_checked
from moorline.plans.model import TrafficModel
from moorline.plans.port_changes import change_ports
from moorline.plans.warehouse import DERIVED_TABLES, Warehouse
from moorline.queries import places, profiling, quality, tracks, traffic, visits
from moorline.queries.warehouse import describe_warehouse
from moorline.sources.archive import PartialFeedError
from moorline.sources.feed import DailyFeed
from moorline.sources.ports import read_ports, write_ports
from tests.comparison import assert_same_table
from tests.rows import AWAY, HOME, at, north_of, ports, report, reports, values

OVERLAPPING_PORT = {**north_of(HOME, 0.05), "port_code": "XTWIN"}
REPORTS = [
    *(
        report(at(hour), north_of(HOME, 0.02), vessel_name="One")
        for hour in (22, 23, 25)
    ),
    report(at(40), sog=9.0),
    *(report(at(hour), mmsi=2) for hour in (0, 2)),
    *(report(at(hour), AWAY, mmsi=2) for hour in (-24, -22)),
]
SPIKE_COLUMNS = [
    "mmsi",
    "observed_at",
    "knots_from_prev",
    "knots_to_next",
    "is_position_spike",
]


def corrupt_files(paths) -> None:
    for path in paths:
        path.write_bytes(b"made-up damage that would fail any read")


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory) -> tuple[Warehouse, DailyFeed]:
    base_dir = tmp_path_factory.mktemp("built")
    feed, days = DailyFeed.unpack(reports(spark, *REPORTS), f"{base_dir}/feed")
    write_ports(ports(spark, HOME, OVERLAPPING_PORT), f"{base_dir}/ports.csv")
    warehouse = Warehouse(spark, f"{base_dir}/warehouse")
    warehouse.load_ports(f"{base_dir}/ports.csv")
    warehouse.land(feed, days[0], days[-1])
    warehouse.build()
    return warehouse, feed


@pytest.fixture
def warehouse(spark, original, tmp_path) -> Warehouse:
    """Return a per-test copy of the warehouse that is safe to modify or corrupt."""
    return Warehouse(
        spark, str(shutil.copytree(original[0].root, tmp_path / "warehouse"))
    )


def test_analyses_do_not_read_landed_reports(spark, warehouse):
    root = warehouse.root
    corrupt_files(Path(root).glob("landed_reports/*/*.parquet"))
    assert values(quality.overlap_report(spark, root), "names_reported") == ["One"]
    dwell_df = traffic.port_dwell_stats(spark, root).filter("vessel_group = 'all'")
    assert values(dwell_df, "port_code", "mean_hours") == [("XHOME", 3), ("XTWIN", 3)]
    causes_df = quality.diagnose_visit_overlaps(spark, root, port="XTWIN")
    assert values(causes_df, "shared_pings", "jump_pings", "cause") == [
        (3, 0, "overlapping_circles")
    ]
    assert sorted(tracks.vessel_logbook(spark, root, day=at(24).date()).collect()) == [
        (1, at(22), at(25), "at rest", "XHOME", 3, 2),
        (1, at(25), at(40), "unseen", None, 15, 1),
    ]

    column_stats = {row[:2]: row for row in describe_warehouse(spark, root).collect()}
    tables = warehouse.tables()
    assert column_stats.keys() == {
        (t, col) for t in DERIVED_TABLES for col in tables[t].columns
    }
    speed, name = (
        column_stats["clean_positions", col] for col in ("sog_knots", "vessel_name")
    )
    assert (speed.data_type, speed.unit, *speed[5:]) == ("double", "knots", 6, 0, 0, 9)
    assert (name.data_type, name.unit, *name[5:]) == ("string", None, 6, 3, None, None)


def test_day_and_vessel_filters_are_pushed_down(spark, warehouse, capsys):
    corrupt_files(Path(warehouse.root).glob("port_positions/*2024-01-15/*.parquet"))
    activity_df = visits.hourly_port_activity(spark, warehouse.root, day=at(0).date())
    assert values(
        activity_df.filter("port_code = 'XTWIN'"), "pings", by="hour_utc"
    ) == [0, 0, 1, 1]
    visits.number_visits(spark, warehouse.root, mmsi=2).explain("formatted")
    assert re.search(r"PushedFilters: .*EqualTo\(mmsi,2\)", capsys.readouterr().out)


def test_different_rules_bypass_stored_tables(spark, warehouse):
    assert visits.rest_episodes(
        spark, warehouse.root, rules=Rules(min_vessel_type=80)
    ).isEmpty()


@pytest.mark.parametrize(
    "job", [places.vessel_encounters, profiling.profile_raw_feed, traffic.voyage_legs]
)
def test_jobs_requiring_full_feed_reject_warehouse_input(spark, warehouse, job):
    with pytest.raises(PartialFeedError):
        job(spark, warehouse.root)


def test_failed_or_invalid_write_preserves_existing_table(warehouse):
    store = warehouse.store
    profiles_df = store.read("vessel_profiles")
    original_rows = sorted(profiles_df.collect())
    with pytest.raises((Py4JJavaError, PySparkException)):
        store.write(
            "vessel_profiles", profiles_df.filter("assert_true(mmsi = 1) IS NULL")
        )
    with pytest.raises(DataQualityError):
        publish_checked(store, "vessel_profiles", profiles_df.union(profiles_df))
    assert sorted(store.read("vessel_profiles").collect()) == original_rows
    assert store.write("vessel_profiles", profiles_df.limit(0)).isEmpty()


def test_unreadable_tables_fail_only_their_own_checks(warehouse):
    corrupt_files(Path(warehouse.root).glob("vessel_profiles/*/*.parquet"))
    corrupt_files(Path(warehouse.root).glob("port_positions/*2024-01-15/*.parquet"))
    results_df = warehouse.check().results
    assert results_df.count() == 20
    unreadable_tables = values(
        results_df.filter("violations IS NULL AND NOT passed"), "table_name"
    )
    assert unreadable_tables == ["port_positions"] * 2 + ["vessel_profiles"] * 2
    assert values(results_df.filter("violations > 0"), "check_name") == [
        "disjoint",
        "no_overlap",
    ]


def test_rebuild_shuffles_full_ping_rows_once(warehouse, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        execution = writer._df._jdf.queryExecution()
        plans.append(
            warehouse.spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    warehouse.build()
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    assert sum("call_sign" in columns for columns in shuffle_inputs) == 1


def test_new_port_is_backfilled_after_interrupted_run(
    spark, warehouse, original, tmp_path, monkeypatch
):
    (_, feed), new_ports_path = original, str(tmp_path / "longer.csv")
    write_ports(ports(spark, HOME, OVERLAPPING_PORT, AWAY), new_ports_path)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Warehouse, "build")
        change_ports(warehouse, feed, new_ports_path)
    assert sorted(change_ports(warehouse, feed, new_ports_path).collect()) == [
        ("XAWAY", True, 0, 2, 0, 1, 1, 0, 0),
        ("XHOME", False, 6, 6, 2, 2, 0, 1, 0),
        ("XTWIN", False, 6, 6, 1, 1, 0, 0, 0),
    ]
    rerun_df = change_ports(warehouse, feed, new_ports_path)
    assert min(rerun_df.collect()) == ("XAWAY", False, 2, 2, 1, 1, 0, 0, 0)


def test_null_like_port_names_are_preserved(spark, tmp_path):
    names = ["", "NULL", r"\N"]
    write_ports(
        ports(spark, *({**HOME, "port_name": name} for name in names)),
        f"{tmp_path}/csv",
    )
    assert values(read_ports(spark, f"{tmp_path}/csv"), "port_name") == names


def test_example_port_list_loads(spark):
    assert (
        len(
            read_ports(
                spark, f"{Path(__file__).parents[1]}/examples/ports.csv"
            ).collect()
        )
        == 5
    )


def test_long_history_writes_few_files_per_day_and_matches_model(spark, tmp_path):
    session, num_days = spark.newSession(), 40
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        report(at(hour), AWAY if (hour + mmsi) % 50 == 0 else HOME, mmsi=mmsi)
        for mmsi in range(24)
        for hour in range(0, 24 * num_days, 2)
        if (hour + mmsi) % 200 > 10
    ]
    feed_df = reports(session, *rows, *rows[::9])
    warehouse = Warehouse(session, str(tmp_path))
    warehouse.store.write("ports", ports(session))
    warehouse.landed.replace_all(feed_df.coalesce(1))
    tables = warehouse.build()
    model = TrafficModel(feed_df, ports(session))

    assert len(tables["clean_positions"].inputFiles()) < 3 * num_days
    assert_same_table(
        tables["flag_position_spikes"].select(SPIKE_COLUMNS),
        model.tracks.select(SPIKE_COLUMNS),
    )
    assert_same_table(tables["port_visits"], model.visits)
