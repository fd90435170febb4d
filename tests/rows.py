"""Helpers for building small input tables. All vessels and ports in the tests are fictional."""

import struct
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moorline import schemas

MIDNIGHT = datetime(2024, 1, 14)
HOME = {
    "port_code": "XHOME",
    "port_name": "Home",
    "lat": 47.5,
    "lon": -122.0,
    "radius_km": 5.0,
}
AWAY = {
    "port_code": "XAWAY",
    "port_name": "Away",
    "lat": 38.5,
    "lon": -122.0,
    "radius_km": 5.0,
}


def at(hours: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``MIDNIGHT``, the tests' base time."""
    return MIDNIGHT + timedelta(hours=hours, seconds=seconds)


def point(lat: float, lon: float, byte_order: str = "<") -> bytes:
    """Encode a point as well-known binary (WKB)."""
    return struct.pack(f"{byte_order}BIdd", byte_order == "<", 1, lon, lat)


def report(timestamp: datetime | None, place: Mapping = HOME, **fields: object) -> dict:
    """Build a raw report of a stationary cargo ship, delivered same-day; ``fields`` override it."""
    return {
        "mmsi": 1,
        "base_date_time": timestamp,
        "geometry": point(place["lat"], place["lon"]),
        "sog": 0.0,
        "vessel_type": 70,
        "file_date": (timestamp or MIDNIGHT).date(),
        **fields,
    }


def north_of(place: Mapping, degrees: float) -> dict:
    """Return a copy of ``place`` shifted north by the given degrees of latitude."""
    return {**place, "lat": place["lat"] + degrees}


def arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from rows, filling missing fields with null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, struct_type), struct_type)


def reports(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a DataFrame of raw reports."""
    return table(spark, rows, schemas.REPORTS)


def ports(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a DataFrame of ports, defaulting to two ports 1,000 km apart."""
    return table(spark, rows or (HOME, AWAY), schemas.PORTS)


def values(df: DataFrame, *columns: str, by: str | list[str] | None = None) -> list:
    """Collect columns into a sorted list: scalars for one column, tuples for several."""
    rows = df.orderBy(by or list(columns)).selectExpr(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def km(lat1, lon1, lat2, lon2):
    """Compute great-circle distance from unit vectors, independently of the library's formula."""

    def to_unit_vector(lat, lon):
        lat, lon = np.radians(lat), np.radians(lon)
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], -1
        )

    u = to_unit_vector(lat1, lon1)
    v = to_unit_vector(lat2, lon2)
    return 6371 * np.arctan2(np.linalg.norm(np.cross(u, v), axis=-1), (u * v).sum(-1))
