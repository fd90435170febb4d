"""Schemas for the input tables and the persisted tables that are read back between runs."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(*bases: StructType, **columns: type[DataType]) -> StructType:
    """Build a schema from the fields of ``bases``, followed by nullable ``columns``."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype()) for name, dtype in columns.items()]
    )


DAILY_FILE = build_schema(
    mmsi=LongType,
    base_date_time=TimestampNTZType,
    geometry=BinaryType,
    sog=DoubleType,
    cog=DoubleType,
    heading=IntegerType,
    vessel_name=StringType,
    imo=StringType,
    call_sign=StringType,
    vessel_type=IntegerType,
    status=IntegerType,
    length=DoubleType,
    width=DoubleType,
    draft=DoubleType,
    transceiver=StringType,
)

REPORTS = build_schema(DAILY_FILE, file_date=DateType)

REISSUES = build_schema(REPORTS, revision=IntegerType)

FEED_FILES = build_schema(
    file_name=StringType,
    file_date=DateType,
    revision=IntegerType,
    published_at=TimestampNTZType,
)

PORTS = build_schema(
    port_code=StringType,
    port_name=StringType,
    lat=DoubleType,
    lon=DoubleType,
    radius_km=DoubleType,
)

GEOFENCES = build_schema(
    zone_id=LongType,
    zone_name=StringType,
    zone_kind=StringType,
    port_code=StringType,
    lat=DoubleType,
    lon=DoubleType,
    radius_km=DoubleType,
)

POSITIONS = build_schema(
    mmsi=LongType,
    observed_at=TimestampNTZType,
    lat=DoubleType,
    lon=DoubleType,
    sog_knots=DoubleType,
    cog_deg=DoubleType,
    heading_deg=IntegerType,
    vessel_name=StringType,
    imo=StringType,
    call_sign=StringType,
    vessel_type_code=IntegerType,
    nav_status_code=IntegerType,
    length_m=DoubleType,
    width_m=DoubleType,
    draft_m=DoubleType,
    transceiver_class=StringType,
    is_implausible_speed=BooleanType,
    source_date=DateType,
)

# A sequence of one vessel's pings at a port, which may cover only part of a visit.
STAY = build_schema(
    port_code=StringType,
    entered_at=TimestampNTZType,
    exited_at=TimestampNTZType,
    position_count=LongType,
    rest_micros=LongType,
    first_at_rest_at=TimestampNTZType,
    last_at_rest_at=TimestampNTZType,
    ends_at_rest=BooleanType,
)

PORT_CALLS = build_schema(
    port_call_id=StringType,
    mmsi=LongType,
    imo=StringType,
    vessel_name=StringType,
    vessel_group=StringType,
    length_m=DoubleType,
    port_code=StringType,
    port_name=StringType,
    entered_at=TimestampNTZType,
    first_at_rest_at=TimestampNTZType,
    last_at_rest_at=TimestampNTZType,
    exited_at=TimestampNTZType,
    time_in_port_hours=DoubleType,
    at_rest_hours=DoubleType,
    approach_minutes=DoubleType,
    is_complete=BooleanType,
    position_count=LongType,
)
