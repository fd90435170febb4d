"""Data quality checks. Each returns its violations, so an empty result means it passed."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from moorline.functions.scalars import exprs, strip_spaces
from moorline.functions.times import hours_to_micros, to_micros, micros_between
from moorline.operators.calls import MILESTONES, filter_qualifying_visits
from moorline.operators.cleaning import valid_reports
from moorline.operators.overlaps import find_overlapping_visits
from moorline.operators.spatial import overlapping_circles
from moorline.rules import DEFAULT_RULES, Rules

REQUIRED_FIELDS = ("mmsi", "base_date_time", "geometry")

MILESTONES_OUT_OF_ORDER = " OR ".join(map(" > ".join, pairwise(MILESTONES)))

_REST_TOLERANCE = timedelta(hours=0.01)

# The values that the AIS standard allows in each coded field. Heading 511 means "unknown".
ACCEPTED_CODES = {
    "status": "status BETWEEN 0 AND 15",
    "vessel_type": "vessel_type BETWEEN 0 AND 99",
    "heading": "heading BETWEEN 0 AND 359 OR heading = 511",
    "transceiver": "transceiver IN ('A', 'B')",
}


def check_not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return rows.filter(f"{column} IS NULL")


def check_unique(rows: DataFrame, column: str, *details: str) -> DataFrame:
    """Return duplicate non-null values with their ``row_count`` and any ``details`` aggregates."""
    return (
        rows.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(*exprs("count(*) AS row_count", *details))
        .filter("row_count > 1")
    )


def check_relationship(
    rows: DataFrame, column: str, parents: DataFrame, parent_key: str | None = None
) -> DataFrame:
    """Return rows whose non-null foreign key ``column`` has no match in ``parents``."""
    parent_keys = parents.selectExpr(f"{parent_key or column} AS _parent")
    non_null_rows = rows.filter(f"{column} IS NOT NULL")
    return non_null_rows.join(parent_keys, expr(f"{column} = _parent"), "left_anti")


def check_accepted_values(
    rows: DataFrame, column: str, accepted: Sequence[object]
) -> DataFrame:
    """Return distinct non-null values not in ``accepted``, with their ``row_count``."""
    invalid_rows = rows.filter(~col(column).isin(*accepted))
    return invalid_rows.groupBy(column).agg(expr("count(*) AS row_count"))


def check_one_ping_per_timestamp(positions: DataFrame, *details: str) -> DataFrame:
    """Return duplicate (MMSI, timestamp) keys with their ``report_count`` and any ``details``."""
    grouped = positions.groupBy("mmsi", "observed_at")
    return grouped.agg(*exprs("count(*) AS report_count", *details)).filter(
        "report_count > 1"
    )


def inconsistent_times_condition(tolerance: timedelta = _REST_TOLERANCE) -> str:
    """Build a predicate: duration is negative, or rest time exceeds it by over ``tolerance``."""
    duration = micros_between("entered_at", "exited_at")
    excess_rest = f"{hours_to_micros('at_rest_hours')} - {duration}"
    return f"{duration} < 0 OR {excess_rest} > {to_micros(tolerance)}"


def check_visit_times(
    visits: DataFrame, tolerance: timedelta = _REST_TOLERANCE
) -> DataFrame:
    """Return visits that match :func:`inconsistent_times_condition`."""
    return visits.filter(inconsistent_times_condition(tolerance))


def check_milestones_ordered(calls: DataFrame) -> DataFrame:
    """Return calls with consecutive milestones out of order. Null milestones pass."""
    return calls.filter(MILESTONES_OUT_OF_ORDER)


def check_no_overlapping_visits(visits: DataFrame) -> DataFrame:
    """Return pairs of overlapping visits where neither has an identity conflict (shared MMSI)."""
    return find_overlapping_visits(
        visits.filter("NOT has_identity_conflict")
    ).selectExpr("a_visit_id AS visit_id", "b_visit_id AS overlapping_visit_id", "mmsi")


def check_ports_disjoint(ports: DataFrame) -> DataFrame:
    """Return pairs of overlapping port circles, which would double-count pings."""
    return overlapping_circles(ports, "port_code")


def find_inconsistent_visits(
    visits: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per visit and failed time check. Milestones are checked only for calls."""
    failures = {
        "times_ordered": check_visit_times(visits),
        "milestones_ordered": check_milestones_ordered(
            filter_qualifying_visits(visits, rules)
        ),
    }
    time_failures, milestone_failures = (
        rows.selectExpr("visit_id", f"'{name}' AS check_name", "mmsi", *MILESTONES)
        for name, rows in failures.items()
    )
    return time_failures.unionByName(milestone_failures)


def find_duplicate_reports(reports: DataFrame) -> DataFrame:
    """Find duplicate (MMSI, timestamp) keys in valid raw reports, with source file statistics.

    ``collect_set`` holds at most one entry per day and avoids a distinct count's extra shuffle.
    """
    return check_one_ping_per_timestamp(
        valid_reports(reports),
        "bigint(size(collect_set(source_date))) AS file_count",
        "min(source_date) AS first_file_date",
        "max(source_date) AS last_file_date",
    )


def find_shared_imo_numbers(vessels: DataFrame) -> DataFrame:
    """Find IMO numbers shared by multiple MMSIs, a sign of reflagging or corrupted ids."""
    details = (
        "min(mmsi) AS min_mmsi",
        "max(mmsi) AS max_mmsi",
        "sum(ping_count) AS ping_count",
    )
    return check_unique(vessels, "imo", *details).withColumnRenamed(
        "row_count", "vessel_count"
    )


def find_invalid_codes(
    reports: DataFrame, accepted: Mapping[str, str] = ACCEPTED_CODES
) -> DataFrame:
    """Find coded field values that fail their ``accepted`` condition, in a single scan."""
    invalid_conditions = {
        name: f"NOT ({condition})" for name, condition in accepted.items()
    }
    stack_args = ", ".join(
        f"'{name}', IF({condition}, CAST({name} AS STRING), NULL)"
        for name, condition in invalid_conditions.items()
    )
    return (
        reports.filter(" OR ".join(invalid_conditions.values()))
        .selectExpr(
            "mmsi",
            f"stack({len(invalid_conditions)}, {stack_args}) AS (column_name, bad_value)",
        )
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(*exprs("count(*) AS report_count", "count(DISTINCT mmsi) AS vessel_count"))
    )


def profile_missing_values(
    reports: DataFrame, required_cols: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Count nulls and blanks per daily file and column; a required column fails on any null.

    All counts are aggregated in a single scan and then unpivoted into rows.
    """

    def column_stats_expr(name: str, dtype: str) -> str:
        empty_count, space_count = "0L", "0L"
        if dtype == "string":
            empty_count = f"count_if({name} = '')"
            space_count = f"count_if({name} != '' AND {strip_spaces(name)} = '')"
        null_count = f"count_if({name} IS NULL)"
        return (
            f"struct('{name}' AS column_name, count(*) AS row_count, {null_count} AS null_rows, "
            f"{empty_count} AS empty_rows, {space_count} AS space_rows, "
            f"{name in required_cols} AND {null_count} > 0 AS failed)"
        )

    column_stats = ", ".join(
        column_stats_expr(name, dtype)
        for name, dtype in reports.dtypes
        if name != "file_date"
    )
    file_stats = reports.groupBy("file_date").agg(
        expr(f"array({column_stats}) AS census")
    )
    return file_stats.selectExpr("file_date", "inline(census)")
