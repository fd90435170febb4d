"""Landing overwrites entire daily partitions atomically."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from moorline import schemas
from moorline.operators.boxes import PortAreas, filter_near_ports, with_bounding_boxes
from moorline.plans import landing
from moorline.plans.warehouse import Warehouse
from moorline.sources.feed import DailyFeed, date_range
from tests.rows import (
    HOME,
    arrow_table,
    at,
    north_of,
    point,
    ports,
    report,
    reports,
    table,
    values,
)

MONDAY, TUESDAY, WEDNESDAY = date_range(date(2024, 12, 30), date(2025, 1, 1))
JOB_FAILURE = (Py4JJavaError, PySparkException)


@pytest.fixture(scope="module")
def areas(spark):
    return PortAreas.around(ports(spark))


@pytest.fixture
def landed(spark, tmp_path):
    return landing.landed_table(spark, str(tmp_path / "landed"))


@pytest.fixture
def feed(spark, tmp_path):
    return DailyFeed(
        spark, f"{tmp_path}/copy of 2020-02-02/{{year}}/ais-{{date}}.parquet"
    )


def publish(feed: DailyFeed, day: date, *mmsis: int, place: dict = HOME) -> Path:
    path = Path(feed.path(day))
    path.parent.mkdir(parents=True, exist_ok=True)
    rows = (report(at(), place, mmsi=mmsi) for mmsi in mmsis)
    pq.write_table(arrow_table(rows, schemas.DAILY_FILE), path)
    return path


def content(landed) -> list[tuple]:
    return values(landed.read(), "file_date", "mmsi")


def test_bounding_box_covers_port_radius_plus_margin(spark):
    boxes_df = with_bounding_boxes(
        ports(spark, {**HOME, "lat": 60.0, "lon": 179.9, "radius_km": 1.1})
    )
    assert values(boxes_df, "min_lat", "max_lat", "min_lon", "max_lon") == [
        (59.9, 60.1, 179.7, 180.1)
    ]


def test_bounds_are_inclusive_and_overlapping_boxes_do_not_duplicate_rows(spark):
    colocated_ports = [
        {**HOME, "port_code": code, "lat": 60.0, "radius_km": 1.1} for code in "AB"
    ]
    latitudes = [60.1, 60.100001]
    rows = (
        report(at(), mmsi=n, geometry=point(lat, -122))
        for n, lat in enumerate(latitudes)
    )
    nearby_df = filter_near_ports(
        reports(spark, *rows), PortAreas.around(ports(spark, *colocated_ports))
    )
    assert values(nearby_df, "mmsi") == [0]


def test_rerun_overwrites_only_its_own_partition(landed, feed, areas):
    publish(feed, MONDAY, 1, 1)
    publish(feed, TUESDAY, 2)
    counts = [
        landing.land_day(landed, feed, day, areas) for day in (MONDAY, TUESDAY, MONDAY)
    ]
    assert counts == [2, 1, 2]

    landing.land_day(landed, str(publish(feed, WEDNESDAY, 3)), MONDAY, areas)
    assert content(landed) == [(MONDAY, 3), (TUESDAY, 2)]
    parquet_path = next(Path(landed.path).glob(f"file_date={MONDAY}/*.parquet"))
    assert pq.read_metadata(parquet_path).row_group(0).column(0).compression == "ZSTD"


def test_narrower_source_types_and_extra_columns_are_accepted(landed, areas, tmp_path):
    columns = {
        "mmsi": pa.array([7], pa.int32()),
        "geometry": [point(HOME["lat"], HOME["lon"])],
        "sog": pa.array([1.5], pa.float32()),
        "length": pa.array([200], pa.int16()),
        "cargo": [71],
    }
    pq.write_table(pa.table(columns), tmp_path / "narrow.parquet")
    landing.land_day(landed, str(tmp_path / "narrow.parquet"), MONDAY, areas)
    assert values(landed.read(), "mmsi", "sog", "length", "imo") == [
        (7, 1.5, 200.0, None)
    ]


def test_rerun_with_no_matching_rows_clears_partition(landed, feed, areas):
    publish(feed, MONDAY, 1)
    landing.land_day(landed, feed, MONDAY, areas)
    publish(feed, MONDAY, 1, place=north_of(HOME, 3))
    assert landing.land_day(landed, feed, MONDAY, areas) == 0
    assert content(landed) == []


def test_failed_write_preserves_existing_partition(spark, landed, areas):
    reports_df = reports(
        spark, *(report(at(), mmsi=n, file_date=MONDAY) for n in range(8))
    )
    landing.land_reports(landed, reports_df.filter("mmsi = 0"), [MONDAY], areas)
    failing_df = reports_df.repartition(8).selectExpr(
        "* EXCEPT (sog)", "IF(mmsi = 7, raise_error('disk full'), sog) AS sog"
    )
    with pytest.raises(JOB_FAILURE):
        landing.land_reports(landed, failing_df, [MONDAY], areas)
    assert content(landed) == [(MONDAY, 0)]


def test_missing_source_file_preserves_existing_partition(landed, feed, areas):
    landing.land_day(landed, str(publish(feed, MONDAY, 1)), TUESDAY, areas)
    with pytest.raises(AnalysisException):
        landing.land_day(landed, feed, TUESDAY, areas)
    assert landing.land_date_range(landed, feed, areas, MONDAY, TUESDAY) == [MONDAY]
    assert content(landed) == [(MONDAY, 1), (TUESDAY, 1)]


def test_date_range_defaults_to_one_day_and_may_be_empty(landed, feed, areas):
    publish(feed, MONDAY, 1)
    publish(feed, TUESDAY, 2)
    assert landing.land_date_range(landed, feed, areas, TUESDAY, MONDAY) == []
    assert content(landed) == []
    landing.land_date_range(landed, feed, areas, MONDAY)
    assert content(landed) == [(MONDAY, 1)]


def test_failed_backfill_keeps_committed_days_and_can_be_retried(landed, feed, areas):
    publish(feed, MONDAY, 1, 1)
    publish(feed, WEDNESDAY).write_bytes(b"a made-up broken upload")
    with pytest.raises(JOB_FAILURE):
        landing.land_date_range(
            landed, feed, areas, MONDAY, WEDNESDAY, days_per_commit=1
        )
    assert content(landed) == [(MONDAY, 1)] * 2

    publish(feed, WEDNESDAY, 3)
    landing.land_date_range(landed, feed, areas, MONDAY, WEDNESDAY)
    summary_df = landing.landing_summary(landed, feed, [MONDAY, TUESDAY, WEDNESDAY])
    assert sorted(summary_df.collect()) == [
        (MONDAY, 2, 2, 1, at(), at()),
        (TUESDAY, 0, 0, 0, None, None),
        (WEDNESDAY, 1, 1, 1, at(), at()),
    ]


def test_reissues_overwrite_partitions_idempotently(spark, landed, areas):
    initial = [(MONDAY, 1), (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)]
    reports_df = reports(
        spark, *(report(at(), mmsi=mmsi, file_date=day) for day, mmsi in initial)
    )
    landing.land_reports(landed, reports_df, [MONDAY, TUESDAY, WEDNESDAY], areas)
    reissued = [(MONDAY, 1, 9), (MONDAY, 2, 1), (MONDAY, 2, 4), (WEDNESDAY, 1, 9)]
    reissues_df = table(
        spark,
        (
            report(at(), mmsi=mmsi, file_date=day, revision=rev)
            for day, rev, mmsi in reissued
        ),
        schemas.REISSUES,
    )
    completed_revisions = [(MONDAY, 1), (MONDAY, 2), (TUESDAY, 1)]
    manifest_rows = (
        {"file_date": day, "revision": rev} for day, rev in completed_revisions
    )
    manifest_df = table(spark, manifest_rows, schemas.FEED_FILES)

    def apply_reissues() -> list:
        return sorted(
            landing.reland_reissued_days(
                landed, reissues_df, manifest_df, areas
            ).collect()
        )

    unchanged_row = (WEDNESDAY, 0, 1, 1, 0, 0)
    assert apply_reissues() == [
        (MONDAY, 2, 2, 2, 1, 1),
        (TUESDAY, 1, 1, 0, 0, 1),
        unchanged_row,
    ]
    assert apply_reissues() == [
        (MONDAY, 2, 2, 2, 0, 0),
        (TUESDAY, 1, 0, 0, 0, 0),
        unchanged_row,
    ]
    assert content(landed) == [(MONDAY, 1), (MONDAY, 4), (WEDNESDAY, 3)]


def test_malformed_ports_csv_preserves_existing_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    csv_path = tmp_path / "ports.csv"
    header = "port_code,port_name,lat,lon,radius_km\n"
    csv_path.write_text(
        header + 'XHOME," Baía ""Old"", East",47.5,-122,5\n', encoding="utf-8"
    )
    warehouse.load_ports(str(csv_path))

    for malformed in (
        header + "XHOME,Home,north,-122,5\n",
        header.replace("lat,lon", "lon,lat"),
    ):
        csv_path.write_text(malformed)
        with pytest.raises(JOB_FAILURE):
            warehouse.load_ports(str(csv_path))
    ports_df = warehouse.store.read("ports")
    assert ports_df.collect() == [("XHOME", ' Baía "Old", East', 47.5, -122, 5)]
