"""Tests for the scalar SQL expressions."""

import math
import random
import struct
from datetime import datetime

import pytest

from moorline.functions import geo, times
from moorline.functions.ais import vessel_group, visit_id
from moorline.functions.scalars import trim_to_null, round_scaled
from moorline.operators.cleaning import extract_coordinates
from tests.rows import at, km, point, table, values


def evaluate(spark, expression: str, data_type: str, inputs: list) -> list:
    """Evaluate a SQL expression for each input value, supplied as column ``x``."""
    df = table(
        spark, ({"n": n, "x": x} for n, x in enumerate(inputs)), f"n int, x {data_type}"
    )
    return values(df, expression, by="n")


def decode(spark, geometries: list[bytes | None]) -> list[tuple]:
    rows = ({"n": n, "geometry": geometry} for n, geometry in enumerate(geometries))
    coordinates_df = extract_coordinates(table(spark, rows, "n int, geometry binary"))
    return values(coordinates_df, "lat", "lon", by="n")


@pytest.mark.parametrize("byte_order", "<>")
def test_any_double_is_decoded_bit_for_bit(spark, byte_order):
    rng = random.Random(0)
    numbers = [
        0.0,
        -0.0,
        5e-324,
        2.2250738585072014e-308,
        1.7976931348623157e308,
        -math.inf,
    ]
    numbers += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    numbers = [number for number in numbers if not math.isnan(number)]
    pairs = list(zip(numbers, reversed(numbers)))
    decoded = decode(spark, [point(*pair, byte_order) for pair in pairs])
    assert [point(*pair) for pair in decoded] == [point(*pair) for pair in pairs]


def test_invalid_wkb_points_decode_to_null_coordinates(spark):
    wkb = point(1, 2)
    line = b"\x01\x02" + wkb[2:]
    wrong_flag = b"\x02" + wkb[1:]
    mixed_order = b"\x00" + wkb[1:]
    invalid_wkbs = [None, b"", wkb[:20], wkb + b"\0", line, wrong_flag, mixed_order]
    invalid_wkbs += [point(math.nan, 2), point(1, math.nan)]
    assert decode(spark, invalid_wkbs) == [(None, None)] * len(invalid_wkbs)


def test_haversine_handles_date_line_and_antipodes(spark):
    rng = random.Random(0)
    pairs = [
        [57, 179.9, 57, -179.9],
        [89.9, 0, 89.9, 180],
        [0.08, 0, -0.08, 180],
        [5, 5, 5, 5],
    ]
    pairs += [
        [rng.uniform(-limit, limit) for limit in (90, 180) * 2] for _ in range(200)
    ]
    distance = geo.haversine_km("x[0]", "x[1]", "x[2]", "x[3]")
    actual = evaluate(spark, distance, "array<double>", [*pairs, [None, 1, 2, 3]])
    assert actual[:-1] == pytest.approx([km(*pair) for pair in pairs])
    assert actual[-1] is None


def test_bearings_match_cardinal_directions(spark):
    bearing = geo.bearing_deg("0", "179.5", "x[0]", "x[1]")
    actual = evaluate(
        spark, bearing, "array<double>", [[1, 179.5], [0, -179.5], [0, 179]]
    )
    assert actual == pytest.approx([0, 90, -90])


def test_speed_is_null_for_zero_duration(spark):
    actual = evaluate(spark, geo.knots("18.52D", "x"), "long", [0, 2 * times.HOUR])
    assert actual == [None, pytest.approx(5)]


def test_rounding_uses_binary_floating_point_value(spark):
    actual = evaluate(
        spark, round_scaled("x", 2), "double", [3618 / 3600, 0.125, -0.125, None]
    )
    assert actual == [1.0, 0.13, -0.13, None]


def test_only_space_separators_are_stripped(spark):
    texts = [
        "",
        "  ",
        " A B ",
        "\N{NO-BREAK SPACE}A\N{IDEOGRAPHIC SPACE}",
        "\tA\n",
        None,
    ]
    stripped = evaluate(spark, trim_to_null("x"), "string", texts)
    assert stripped == [None, None, "A B", "A", "\tA\n", None]


def test_periods_round_down_before_and_after_epoch(spark):
    hour_start = times.period_start(times.period_number("x", times.HOUR), times.HOUR)
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1970, 1, 1),
        at(5, seconds=-0.000001),
    ]
    expected = [datetime(1969, 12, 31, 23), datetime(1970, 1, 1), at(4)]
    assert evaluate(spark, hour_start, "timestamp_ntz", timestamps) == expected


def test_durations_ignore_session_time_zone_dst(spark):
    hours = times.hours_between("TIMESTAMP_NTZ '2024-09-29 02:00:00'", "x")
    dst_gap_time = datetime(2024, 9, 29, 3)
    assert evaluate(spark, hours, "timestamp_ntz", [dst_gap_time]) == [1.0]


def test_vessel_group_ranges_are_inclusive(spark):
    actual = evaluate(spark, vessel_group("x"), "int", [69, 70, 79, 80, 89, 90, None])
    assert actual == [None, "cargo", "cargo", "tanker", "tanker", None, None]


def test_visit_id_formats_fractional_seconds_without_trailing_zeros(spark):
    actual = evaluate(
        spark, visit_id("7", "'XHOME'", "x"), "timestamp_ntz", [at(8), at(8, 0.25)]
    )
    hash_inputs = ["7|XHOME|2024-01-14 08:00:00", "7|XHOME|2024-01-14 08:00:00.25"]
    assert actual == evaluate(spark, "md5(x)", "string", hash_inputs)
