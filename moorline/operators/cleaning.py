"""Clean raw reports into pings: one valid, typed row per vessel and timestamp."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moorline import schemas
from moorline.functions import wkb
from moorline.functions.geo import is_valid_coordinate
from moorline.functions.scalars import trim_to_null
from moorline.operators.timeline import Timeline
from moorline.rules import DEFAULT_RULES, Rules

# Maps source column names to ping column names, where they differ.
PING_COLUMN_MAPPING = {
    "base_date_time": "observed_at",
    "sog": "sog_knots",
    "cog": "cog_deg",
    "heading": "heading_deg",
    "vessel_type": "vessel_type_code",
    "status": "nav_status_code",
    "length": "length_m",
    "width": "width_m",
    "draft": "draft_m",
    "transceiver": "transceiver_class",
    "file_date": "source_date",
}

TEXT_COLUMNS = ("vessel_name", "imo", "call_sign")

# Deduplication keeps the first report per vessel and time in this order: ascending, nulls last.
DEDUP_ORDER_COLUMNS = (
    "sog_knots",
    "nav_status_code",
    "lat",
    "lon",
    "source_date",
    "cog_deg",
    "heading_deg",
    "vessel_name",
    "imo",
    "call_sign",
    "vessel_type_code",
    "length_m",
    "width_m",
    "draft_m",
    "transceiver_class",
)


def extract_coordinates(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Add ``lat`` and ``lon`` from a WKB column. Both are null unless it is a point without NaN.

    The coordinates are emitted by a single-row generator to block predicate pushdown. Otherwise
    Catalyst would repeat the decoding for every comparison on a coordinate.
    """
    offsets = {"lat": wkb.LAT_OFFSET, "lon": wkb.LON_OFFSET}
    raw_bits = [
        f"IF(_little IS NULL, NULL, {wkb.big_endian_long(geometry, offset)}) AS _{name}_stored"
        for name, offset in offsets.items()
    ]
    bits = [
        f"IF(_little, {wkb.reverse_bytes(f'_{name}_stored')}, _{name}_stored) AS _{name}"
        for name in offsets
    ]
    has_nan = " OR ".join(wkb.is_nan_bits(f"_{name}") for name in offsets)
    point_fields = ", ".join(
        f"IF({has_nan}, NULL, {wkb.double_from_bits(f'_{name}')}) AS {name}"
        for name in offsets
    )
    return (
        df.selectExpr("*", f"{wkb.is_little_endian_point(geometry)} AS _little")
        .selectExpr("*", *raw_bits)
        .selectExpr("* EXCEPT (_little, _lat_stored, _lon_stored)", *bits)
        .selectExpr("* EXCEPT (_lat, _lon)", f"inline(array(struct({point_fields})))")
    )


def standardize_columns(reports: DataFrame) -> DataFrame:
    """Rename source columns to match the ping schema."""
    return reports.withColumnsRenamed(PING_COLUMN_MAPPING)


def blank_to_null(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Trim spaces from text columns and replace empty strings with null."""
    return df.withColumns({name: expr(trim_to_null(name)) for name in columns})


def drop_invalid_positions(df: DataFrame) -> DataFrame:
    """Keep the rows that have an MMSI, a timestamp and valid coordinates."""
    return df.filter(
        f"mmsi IS NOT NULL AND observed_at IS NOT NULL AND {is_valid_coordinate()}"
    )


def flag_implausible_speed(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_implausible_speed``. Flagged rows are kept because their position is still valid."""
    return df.selectExpr(
        "*", f"sog_knots > {rules.max_reported_knots} AS is_implausible_speed"
    )


def valid_reports(reports: DataFrame) -> DataFrame:
    """Return the valid reports with ping column names, without deduplicating them."""
    return blank_to_null(
        drop_invalid_positions(standardize_columns(extract_coordinates(reports)))
    )


def deduplicate_pings(
    df: DataFrame,
    timeline: Timeline,
    required_columns: Collection[str] = DEDUP_ORDER_COLUMNS,
) -> DataFrame:
    """Keep the preferred report for each vessel and timestamp.

    Tie-breaking stops at the last sort column in ``required_columns``. Later sort columns can't
    affect the required values, so they are pruned and never read or shuffled.
    """
    depth = max(
        (
            DEDUP_ORDER_COLUMNS.index(name) + 1
            for name in required_columns
            if name in DEDUP_ORDER_COLUMNS
        ),
        default=1,
    )
    return timeline.first_per_instant(
        df.drop(*DEDUP_ORDER_COLUMNS[depth:]), DEDUP_ORDER_COLUMNS[:depth]
    )


def clean_positions(
    reports: DataFrame,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
    columns: Sequence[str] = tuple(schemas.POSITIONS.names),
) -> DataFrame:
    """Clean raw reports into pings, clustered by vessel and time, and select ``columns``."""
    pings = deduplicate_pings(valid_reports(reports), timeline, columns)
    return flag_implausible_speed(pings, rules).selectExpr(*columns)


def rejected_reports(reports: DataFrame, timeline: Timeline) -> DataFrame:
    """Return every raw row that cleaning drops, with ``lat``, ``lon`` and the ``reason``."""
    with_reason = standardize_columns(extract_coordinates(reports)).selectExpr(
        "*",
        f"""CASE WHEN mmsi IS NULL THEN 'no_mmsi'
                 WHEN observed_at IS NULL THEN 'no_time'
                 WHEN geometry IS NULL THEN 'no_geometry'
                 WHEN lat IS NULL THEN 'unreadable_geometry'
                 WHEN NOT {is_valid_coordinate()} THEN 'out_of_range'
                 ELSE 'duplicate' END AS reason""",
    )
    order_by = [
        trim_to_null(name) if name in TEXT_COLUMNS else name
        for name in DEDUP_ORDER_COLUMNS
    ]
    duplicates = timeline.all_but_first_per_instant(
        with_reason.filter("reason = 'duplicate'"), order_by
    )
    rejected = with_reason.filter("reason != 'duplicate'").unionByName(duplicates)
    return rejected.withColumnsRenamed(
        {target: source for source, target in PING_COLUMN_MAPPING.items()}
    )
