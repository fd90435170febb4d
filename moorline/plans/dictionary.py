"""Build the data dictionary: column descriptions and statistics for the stored tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

# Default column descriptions, shared across tables.
COLUMN_DESCRIPTIONS = {
    "mmsi": "Radio id of the vessel; a few are shared by several ships",
    "observed_at": "Time of the ping",
    "lat": "Latitude of the ping, north positive",
    "lon": "Longitude of the ping, east positive",
    "sog_knots": "Reported speed over ground",
    "cog_deg": "Reported course over ground; 360 means unknown",
    "heading_deg": "Reported direction of the bow; 511 means unknown",
    "vessel_name": "Name sent with the ping, without outer spaces; null if blank",
    "imo": "Hull number sent with the ping; IMO0000000 is a placeholder",
    "call_sign": "Radio call sign sent with the ping; null if blank",
    "vessel_type_code": "Ship type sent with the ping: 70-79 cargo, 80-89 tanker",
    "nav_status_code": "Status as set by the crew: 0 under way, 1 at anchor, 5 moored",
    "length_m": "Length sent with the ping; 0 means unknown",
    "width_m": "Width sent with the ping; 0 means unknown",
    "draft_m": "Draft as entered by the crew; 0 means unknown",
    "transceiver_class": "Class of the transponder, A or B",
    "is_implausible_speed": "Whether the reported speed is too high to believe; null without one",
    "source_date": "Day of the file that the report came in",
    "ping_count": "Number of the vessel's clean pings",
    "knots_from_prev": "Speed needed to get here from the previous ping; null for the first",
    "knots_to_next": "Speed needed to reach the next ping; null for the last",
    "is_position_spike": "Whether the ping is out of reach of both its neighbours",
    "conflict_date": "Day on which several transmitters shared the radio id",
    "impossible_jumps": "Pings of that day that are out of reach of the previous one",
    "vessel_type": "Ship type that the vessel sends most often",
    "port_code": "Code of the port, as in the port list",
    "distance_to_port_km": "Great-circle distance from the ping to the centre of the port",
    "visit_id": "Key of the visit: the MD5 of vessel, port and time of entry",
    "visit_seq": "Number of the visit among those of this vessel to this port, from 1",
    "entered_at": "Time of the first ping inside the port",
    "exited_at": "Time of the last ping inside the port",
    "position_count": "Number of pings inside the port",
    "at_rest_hours": "Time from each ping at rest to the next ping, added up",
    "first_at_rest_at": "Time of the first ping at rest; null if there is none",
    "last_at_rest_at": "Time of the last ping at rest; null if there is none",
    "starts_at_window_edge": "Whether the visit may have begun before the data does",
    "ends_at_window_edge": "Whether the visit may go on after the data ends",
    "has_identity_conflict": "Whether the visit touches a day on which its radio id was shared",
    "port_call_id": "Key of the call, equal to the id of its visit",
    "vessel_group": "Kind of vessel, cargo or tanker, by the type it sends most often",
    "port_name": "Name of the port, as in the port list",
    "time_in_port_hours": "Time from entry to exit, to two decimals",
    "approach_minutes": "Time from entry to the first ping at rest, to one decimal",
    "is_complete": "Whether the call is clear of both ends of the data",
}

# Description overrides for tables that aren't at ping grain.
PROFILE_COLUMN_DESCRIPTIONS = {
    "vessel_name": "Name that the vessel sends most often",
    "imo": "Hull number that the vessel sends most often",
    "vessel_type_code": COLUMN_DESCRIPTIONS["vessel_type"],
    "length_m": "Greatest length that the vessel has sent",
}

DICTIONARY_TABLE = "data_dictionary"

_UNITS = {
    "lat": "degrees",
    "lon": "degrees",
    "deg": "degrees",
    "m": "metres",
    "km": "kilometres",
    "hours": "hours",
    "minutes": "minutes",
}


def infer_unit(column: str, data_type: str) -> str | None:
    """Return the unit implied by a column's name or type, if any."""
    if data_type in ("timestamp_ntz", "date"):
        return "UTC"
    return "knots" if "knots" in column else _UNITS.get(column.rpartition("_")[2])


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type, unit, description, null count and range, in one scan per table."""
    return reduce(DataFrame.union, (_describe(name, df) for name, df in tables.items()))


def _describe(table: str, df: DataFrame) -> DataFrame:
    descriptions = (
        COLUMN_DESCRIPTIONS
        if "observed_at" in df.columns
        else COLUMN_DESCRIPTIONS | PROFILE_COLUMN_DESCRIPTIONS
    )

    def build_entry_expr(column: str, data_type: str) -> str:
        numeric_expr = column if data_type in ("int", "bigint", "double") else "NULL"
        return (
            f"struct('{table}' AS table_name, '{column}' AS column_name, "
            f"'{data_type}' AS data_type, {_sql_string_literal(infer_unit(column, data_type))} AS unit, "
            f"{_sql_string_literal(descriptions[column])} AS description, count(*) AS row_count, "
            f"count_if({column} IS NULL) AS null_rows, "
            f"min(double({numeric_expr})) AS min_value, max(double({numeric_expr})) AS max_value)"
        )

    entries = ", ".join(build_entry_expr(*field) for field in df.dtypes)
    return df.selectExpr(f"array({entries}) AS entries").selectExpr("inline(entries)")


def _sql_string_literal(value: str | None) -> str:
    return "string(NULL)" if value is None else "'{}'".format(value.replace("'", r"\'"))
