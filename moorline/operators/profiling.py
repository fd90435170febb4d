"""Data profiling for the raw feed. These operators do not clean their input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from moorline.functions.ais import is_at_rest
from moorline.functions.geo import is_valid_coordinate
from moorline.functions.scalars import exprs, trim_to_null, round_scaled
from moorline.functions.times import day_of
from moorline.operators.cleaning import extract_coordinates
from moorline.operators.timeline import Timeline
from moorline.rules import DEFAULT_RULES, Rules

_MAX_SOG = f"{round_scaled('max(sog)', 1)} AS max_sog"
_INVALID_COORDINATES = f"count_if(NOT {is_valid_coordinate()}) AS invalid_coordinates"


@dataclass(frozen=True)
class Area:
    """A bounding box and a range of reported vessel types. All bounds are inclusive.

    The default is the cargo traffic of San Pedro Bay, the harbour of Los Angeles and Long Beach.
    """

    lat: tuple[float, float] = (33.67, 33.82)
    lon: tuple[float, float] = (-118.33, -118.15)
    vessel_type: tuple[int, int] = (70, 79)


def filter_identified_reports(reports: DataFrame) -> DataFrame:
    """Keep reports with a non-null MMSI and timestamp, renaming the latter to ``observed_at``."""
    identified = reports.filter("mmsi IS NOT NULL AND base_date_time IS NOT NULL")
    return identified.withColumnRenamed("base_date_time", "observed_at")


def duplicate_summary(reports: DataFrame, *group_cols: str) -> DataFrame:
    """Count duplicate (MMSI, timestamp) keys and their extra rows (null if there are none)."""
    duplicate_keys = (
        reports.groupBy(*group_cols, "mmsi", "base_date_time")
        .count()
        .filter("count > 1")
    )
    return duplicate_keys.groupBy(*group_cols).agg(
        *exprs("count(*) AS duplicated_groups", "sum(count - 1) AS extra_rows")
    )


def speed_profile(
    reports: DataFrame, *group_cols: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count null and implausible speeds and report the maximum speed."""
    return reports.groupBy(*group_cols).agg(*exprs(*_speed_aggregates(rules)))


def missing_text_profile(
    reports: DataFrame, *group_cols: str, column: str = "imo"
) -> DataFrame:
    """Count nulls and empty strings in a text column."""
    return reports.groupBy(*group_cols).agg(*exprs(*_text_aggregates(column)))


def invalid_coordinate_count(reports: DataFrame, *group_cols: str) -> DataFrame:
    """Count parseable points whose coordinates are out of range."""
    return (
        extract_coordinates(reports)
        .groupBy(*group_cols)
        .agg(expr(_INVALID_COORDINATES))
    )


def profile_files(reports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the four profiles above for each daily file. Only the keys are shuffled."""
    aggregates = [
        *_speed_aggregates(rules),
        *_text_aggregates("imo"),
        _INVALID_COORDINATES,
    ]
    file_stats = (
        extract_coordinates(reports)
        .groupBy("file_date")
        .agg(*exprs("count(*) AS row_count", *aggregates))
    )
    return file_stats.join(
        duplicate_summary(reports, "file_date"), "file_date", "left"
    ).selectExpr(
        "file_date",
        "row_count",
        "coalesce(duplicated_groups, 0) AS duplicated_groups",
        "extra_rows",
        "* EXCEPT (file_date, row_count, duplicated_groups, extra_rows)",
    )


def duplicate_versions(reports: DataFrame) -> DataFrame:
    """Count duplicate keys by number of distinct (lat, lon, sog) values; 1 means all match."""
    key_cols = ["mmsi", "base_date_time"]
    return (
        extract_coordinates(reports)
        .groupBy(*key_cols, "lat", "lon", "sog")
        .count()
        .groupBy(*key_cols)
        .agg(*exprs("count(*) AS distinct_versions", "sum(count) AS report_count"))
        .filter("report_count > 1")
        .groupBy("distinct_versions")
        .agg(expr("count(*) AS group_count"))
        .orderBy("distinct_versions")
    )


def late_report_profile(reports: DataFrame) -> DataFrame:
    """Count reports by file and days late; ``new_keys`` counts keys absent from earlier files."""
    identified = filter_identified_reports(reports)
    group_exprs = (
        "file_date",
        f"date_diff(file_date, {day_of('observed_at')}) AS days_late",
    )
    report_counts = identified.groupBy(*exprs(*group_exprs)).agg(
        *exprs("count(*) AS report_count", "count(DISTINCT mmsi) AS vessel_count")
    )
    new_key_counts = (
        identified.groupBy("mmsi", "observed_at")
        .agg(expr("min(file_date) AS file_date"))
        .groupBy(*exprs(*group_exprs))
        .agg(expr("count(*) AS new_keys"))
    )
    return report_counts.join(
        new_key_counts, ["file_date", "days_late"], "left"
    ).fillna(0, "new_keys")


def speeding_by_type(
    reports: DataFrame, rules: Rules = DEFAULT_RULES, top_n: int = 8
) -> DataFrame:
    """Return the reported vessel types with the highest counts of implausible speeds."""
    type_stats = (
        reports.filter(f"sog > {rules.max_reported_knots}")
        .groupBy("vessel_type")
        .agg(
            *exprs(
                "count(*) AS report_count",
                "count(DISTINCT mmsi) AS vessel_count",
                _MAX_SOG,
            )
        )
    )
    return _order_by_count_desc(type_stats, "report_count", "vessel_type").limit(top_n)


def frequent_transmitters(reports: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy-hitter MMSIs in each daily file, using one frequent-items sketch per file.

    Every MMSI with at least ``min_share`` of a file's rows is returned, and none with under half
    of that. The sketch has a fixed size, with error below ``min_share / 10`` in any row order.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(40 / min_share)
    return (
        reports.filter("mmsi IS NOT NULL")
        .groupBy("file_date")
        .agg(
            *exprs(
                "count(*) AS file_rows",
                f"approx_top_k(mmsi, {top_k}, {max_items_tracked}) AS top",
            )
        )
        .selectExpr("file_date", "inline(top) AS (mmsi, estimated_rows)", "file_rows")
        .filter(f"estimated_rows >= {0.75 * min_share}D * file_rows")
    )


def filter_area(reports: DataFrame, area: Area = Area()) -> DataFrame:
    """Filter reports to ``area``, adding ``lat`` and ``lon``. Vessel type is checked per report."""
    conditions = (
        f"{name} BETWEEN {low} AND {high}" for name, (low, high) in vars(area).items()
    )
    return extract_coordinates(reports).filter(" AND ".join(conditions))


def status_distribution(reports: DataFrame) -> DataFrame:
    """Count reports and distinct vessels per navigational status, most frequent first."""
    status_counts = reports.groupBy("status").agg(
        *exprs("count(*) AS pings", "count(DISTINCT mmsi) AS ships")
    )
    return _order_by_count_desc(status_counts, "pings", "status")


def busiest_vessels(reports: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the MMSIs with the most reports."""
    vessels = _vessel_activity(
        reports, f"{round_scaled('min(sog)', 1)} AS min_sog", _MAX_SOG
    )
    return _order_by_count_desc(vessels, "pings", "mmsi").limit(top_n)


def vessels_that_moved(
    reports: DataFrame,
    rules: Rules = DEFAULT_RULES,
    sailing_knots: float = 5,
    top_n: int = 5,
) -> DataFrame:
    """Return the MMSIs with the most reports, among those seen both under way and at rest."""
    moved_expr = (
        f"max(sog) > {sailing_knots} AND {is_at_rest(rules, 'min(sog)')} AS moved"
    )
    vessels = (
        _vessel_activity(reports, _MAX_SOG, moved_expr).filter("moved").drop("moved")
    )
    return _order_by_count_desc(vessels, "pings", "mmsi").limit(top_n)


def state_changes(
    reports: DataFrame, timeline: Timeline, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each vessel's first report and those where its motion state or status changed."""
    tiebreak_cols = ["sog", "status", "lat", "lon"]
    track = extract_coordinates(filter_identified_reports(reports)).selectExpr(
        "mmsi", "observed_at", *tiebreak_cols
    )
    states = timeline.thin_repeaters(
        track, ["lat", "lon"], within=["sog", "status"]
    ).selectExpr("*", f"IF({is_at_rest(rules, 'sog')}, 'at rest', 'moving') AS state")
    return (
        timeline.with_neighbours(
            states, previous=["state", "status"], then_by=tiebreak_cols
        )
        .filter(
            "state IS DISTINCT FROM prev.state OR status IS DISTINCT FROM prev.status"
        )
        .selectExpr(
            "mmsi",
            "observed_at",
            "state",
            "status",
            "sog",
            f"{round_scaled('lat', 4)} AS lat",
            f"{round_scaled('lon', 4)} AS lon",
        )
    )


def _speed_aggregates(rules: Rules) -> list[str]:
    max_knots = rules.max_reported_knots
    return [
        "count_if(sog IS NULL) AS sog_null",
        f"count_if(sog > {max_knots}) AS `sog_over_{max_knots:g}`",
        "max(sog) AS sog_max",
    ]


def _text_aggregates(column: str) -> list[str]:
    return [
        f"count_if({column} IS NULL) AS {column}_null",
        f"count_if({column} = '') AS {column}_blank",
    ]


def _vessel_activity(reports: DataFrame, *aggregates: str) -> DataFrame:
    return reports.groupBy("mmsi").agg(
        *exprs(
            f"min({trim_to_null('vessel_name')}) AS vessel_name",
            "count(*) AS pings",
            "min(base_date_time) AS first_seen",
            "max(base_date_time) AS last_seen",
            *aggregates,
        )
    )


def _order_by_count_desc(df: DataFrame, count_col: str, key_col: str) -> DataFrame:
    return df.orderBy(desc(count_col), asc_nulls_last(key_col))
