"""Synthetic edge-case archive. All data, including the corrupt text, is made up for the tests.

Timestamps mostly fall on the half hour, so gap and stop durations often equal a threshold exactly.
"""

import math
import random
from collections.abc import Iterator, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from moorline import schemas
from tests.rows import arrow_table, point, report

_FIRST_DAY = date(2024, 1, 11)
_DAYS = 8

_PORTS = [
    ("XHARB", 'The "Old" Harbour, East', 33.74, -118.25, 6.0),
    ("XTWIN", " Båthavn\\Twin ", 33.78, -118.25, 5.0),
    ("XNEXT", "Two\nlines", 33.4, -118.6, 4.0),
    ("XFARR", "", 32.9, -118.3, 4.5),
    ("XEAST", "Date line", 57.0, 179.99, 5.0),
    ("XWEST", "Beyond it", 57.3, -179.5, 5.0),
    ("XPOLE", "Pole", 89.99, 10.0, 5.0),
    ("XIDLE", "No traffic", -10.0, 5.0, 3.0),
]
_WAYPOINTS_BY_REGION = [
    [port[2:4] for port in _PORTS[:4]] + [(33.1, -119.2), (33.46, -118.6)],
    [port[2:4] for port in _PORTS[4:6]] + [(56.5, 180.0), (57.0, -180.0)],
    [(89.99, 10.0), (90.0, 0.0), (89.6, -170.0)],
]

_CORRUPT_VALUES = {
    "mmsi": [None, 0, -5],
    "base_date_time": [None],
    "geometry": [
        None,
        b"",
        point(1, 2)[:13],
        point(1, 2) + b"\0",
        b"\x01\x02" + point(1, 2)[2:],
        b"\x02" + point(1, 2)[1:],
        point(math.nan, 5),
        point(math.inf, 5),
        point(91, 181, ">"),
        point(57.0, 180.1),
        point(-90, -180),
        point(0, 0),
        point(33.4, -118.6),
    ],
    "sog": [None, 0.5, 0.25, 2.0, 50.0, 50.05, 102.3, -1.0, math.nan, math.inf],
    "cog": [None, 360.0, math.nan, -math.inf],
    "heading": [None, 511, 360, -1],
    "vessel_name": [
        None,
        "",
        "  ",
        "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}",
        "\tTAB",
        " ship ",
        "ÅLESUND",
        "\N{SHIP}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    ],
    "imo": [None, "", " ", "IMO0000000", " IMO9000003\N{EM SPACE}"],
    "call_sign": [None, "", "\N{THIN SPACE}", "IMO9000003"],
    "vessel_type": [None, 37, 80, 100, -3],
    "status": [None, 1, 15, 16, -1],
    "length": [None, 0.0, 9999.0, -1.0, math.nan],
    "width": [None, 0.0, math.inf],
    "draft": [None, math.nan],
    "transceiver": [None, "", "a", "B ", "\N{NO-BREAK SPACE}"],
}


def write_archive(archive_dir: Path, **tables: list[Mapping]) -> str:
    """Write the archive tables as Parquet files. Omitted tables are written empty."""
    table_schemas = {
        "ais_reports": schemas.REPORTS,
        "ais_reissues": schemas.REISSUES,
        "feed_files": schemas.FEED_FILES,
        "ports": schemas.PORTS,
        "geofences": schemas.GEOFENCES,
    }
    for name, schema in table_schemas.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), archive_dir / f"{name}.parquet"
        )
    return str(archive_dir)


def write_edge_case_archive(archive_dir: Path, seed: int = 1) -> str:
    """Write a few thousand reports for about thirty vessels, plus the supporting tables."""
    rng = random.Random(seed)
    reports = list(_simulate_delivery(rng, _generate_fleet_reports(rng)))
    rng.shuffle(reports)
    reissue_rates = {
        (2, 1): 0.9,
        (4, 1): 0.3,
        (4, 2): 0.8,
        (5, 1): 0.5,
        (0, 1): 0.0,
        (9, 3): 0.0,
    }
    reissues = [
        {**_corrupt_report(rng, row), "revision": revision}
        for (offset, revision), rate in reissue_rates.items()
        for row in reports
        if row["file_date"] == _day(offset) and rng.random() < rate
    ]
    published = [
        *((offset, 0) for offset in range(1, _DAYS)),
        *reissue_rates.keys() - {(5, 1)},
    ]
    feed_files = [
        {
            "file_name": f"{offset}-{revision}",
            "file_date": _day(offset),
            "revision": revision,
            "published_at": datetime(2024, 2, 1),
        }
        for offset, revision in published
    ]
    return write_archive(
        archive_dir,
        ais_reports=reports,
        ais_reissues=reissues,
        feed_files=feed_files,
        ports=[dict(zip(schemas.PORTS.names, port)) for port in _PORTS],
        geofences=list(_generate_zones(rng)),
    )


def _day(offset: int) -> date:
    return _FIRST_DAY + timedelta(days=offset)


def _wrap_longitude(lon: float) -> float:
    return lon if abs(lon) <= 180 else lon - math.copysign(360, lon)


def _generate_fleet_reports(rng: random.Random) -> Iterator[dict]:
    for i in range(1, 31):
        yield from _generate_voyage_reports(
            rng, 200 + i, _WAYPOINTS_BY_REGION[(i % 4 == 0) + (i % 12 == 0)]
        )
    for region in (0, 0, 1):
        yield from _generate_voyage_reports(rng, 111, _WAYPOINTS_BY_REGION[region])
    yield report(datetime(2024, 1, 12, 3), mmsi=900)
    yield from [
        report(datetime(2024, 1, 13, 9), {"lat": 33.74, "lon": -118.25}, mmsi=901)
    ] * 300
    for seconds in (0, 1799.5, 1800, 5400):
        near_epoch = datetime(1969, 12, 31, 23) + timedelta(seconds=seconds)
        yield report(near_epoch, mmsi=902, file_date=_FIRST_DAY)


def _generate_voyage_reports(
    rng: random.Random, mmsi: int, waypoints: list[tuple[float, float]]
) -> Iterator[dict]:
    vessel_fields = {
        "mmsi": mmsi,
        "vessel_name": f"SHIP {rng.randrange(100)}",
        "imo": rng.choice(["", f"IMO90000{rng.randrange(40):02d}"]),
        "call_sign": f"CS{rng.randrange(60)}",
        "vessel_type": (
            70 if mmsi == 111 else rng.choice([70, 70, 75, 79, 80, 89, 69, 90, None])
        ),
        "length": float(rng.randrange(20, 300)),
        "width": 30.0,
        "draft": 9.0,
        "transceiver": "A",
    }
    time = datetime.fromordinal(_day(rng.randrange(4)).toordinal())
    lat, lon = rng.choice(waypoints)
    for _ in range(rng.randrange(2, 12)):
        destination = rng.choice(waypoints)
        vessel_fields["draft"] = 8 + time.hour / 10
        moving_steps = rng.randrange(3, 7)
        stopped_steps = rng.choice([0, 1, 2, 3, 8, 25])
        for steps_left in range(moving_steps, -stopped_steps, -1):
            if steps_left > 0:
                lat += (destination[0] - lat) / steps_left
                lon = _wrap_longitude(
                    lon + _wrap_longitude(destination[1] - lon) / steps_left
                )
            time += timedelta(
                minutes=rng.choice([30] * 24 + [60, 60, 180, 210, 360, 390])
            )
            if time.date() >= _day(_DAYS):
                return
            position = {"lat": lat - rng.choice([0, 0, 0, 0.001, 0.004]), "lon": lon}
            jitter = timedelta(seconds=rng.choice([0] * 12 + [0.000001, 0.25, 18, 600]))
            speed, status = (
                (11.0, 0) if steps_left > 0 else (rng.choice([0.0, 0.1, 0.4]), 5)
            )
            yield report(
                time + jitter,
                position,
                sog=speed,
                status=status,
                cog=90.0,
                **vessel_fields,
            )


def _corrupt_report(
    rng: random.Random, row: Mapping, corruption_rate: float = 0.015
) -> dict:
    overrides = {
        name: rng.choice(values)
        for name, values in _CORRUPT_VALUES.items()
        if rng.random() < corruption_rate
    }
    return {**row, **overrides}


def _simulate_delivery(rng: random.Random, rows: Iterator[dict]) -> Iterator[dict]:
    """Randomly corrupt reports, emit exact or modified duplicates, and shift file dates."""
    for row in rows:
        for corruption_rate in rng.choice(
            [[0.015]] * 8 + [[0, 0], [0, 0.15], [0.15, 0.15, 0.15]]
        ):
            delay = timedelta(days=rng.choice([0] * 25 + [-1, 1, 2, 3]))
            file_date = min(max(row["file_date"] + delay, _FIRST_DAY), _day(_DAYS - 1))
            yield {**_corrupt_report(rng, row, corruption_rate), "file_date": file_date}


def _generate_zones(rng: random.Random) -> Iterator[dict]:
    zones = [
        (lat - lat_offset, lon, radius, kind)
        for waypoints in _WAYPOINTS_BY_REGION
        for lat, lon in waypoints[:-1]
        for lat_offset, radius, kind in [(0, 0.3, "berth")] * 2
        + [(0.003, 0.4, "berth"), (0, 2, None)]
    ]
    zones += [
        (
            rng.uniform(-90, 90),
            rng.uniform(-180, 180),
            rng.choice([0.1, 5, 150]),
            "offshore",
        )
        for _ in range(60)
    ]
    zones += [
        (-89.5, 40, 150, "offshore"),
        (-89.0, -140, 30, "Berth"),
        (-40, 60, 5000, "ocean"),
    ]
    zones += [
        (33.74, -118.25, radius, "berth")
        for radius in (0, -1, None, math.nan, math.inf)
    ]
    zones += [(91, 0, 500, "berth"), (None, 0, 5, "berth"), (57, 180.01, 9, "berth")]
    for i, (lat, lon, radius, kind) in enumerate(zones):
        yield {
            "zone_id": 50 - i,
            "zone_name": rng.choice(["Quay", None]),
            "zone_kind": kind,
            "port_code": rng.choice([None, None, "XHARB", "xharb", "XHARB ", ""]),
            "lat": lat,
            "lon": lon,
            "radius_km": radius,
        }
