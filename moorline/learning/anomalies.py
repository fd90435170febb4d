"""Anomaly scoring of vessel-days relative to their peer group.

Fixed speed thresholds only catch extreme position jumps. Spoofed or faulty tracks more often show
a mismatch between reported and implied speed or course, reporting gaps, or offshore loitering.
"""

from pyspark.sql import DataFrame

from moorline.functions.ais import is_at_rest, is_jump, plausible_speed, vessel_group
from moorline.functions.geo import bearing_deg, wrap_degrees
from moorline.functions.scalars import exprs
from moorline.functions.times import day_of, hours_between
from moorline.operators.lookup import Lookup
from moorline.operators.spatial import CircleIndex
from moorline.operators.timeline import Timeline
from moorline.operators.tracks import FIX_COLUMNS
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.scratch import materialize

# Minimum z-score denominator for each feature, for peer groups with little or no variance.
ANOMALY_FEATURES = {
    "speed_mismatch_knots": 0.5,
    "course_mismatch_deg": 5.0,
    "cruising_knots": 1.0,
    "jump_share": 0.02,
    "longest_gap_hours": 1.0,
    "offshore_rest_share": 0.15,
}

# Expression scored for each feature. The gap transform is roughly linear for a few hours and then
# logarithmic; otherwise a single return from lay-up would dominate all other features.
_SCORING_EXPRS = {name: name for name in ANOMALY_FEATURES} | {
    "longest_gap_hours": "8 * asinh(longest_gap_hours / 8)"
}

# Pseudocount added to daily denominators, so one turn or bad fix can't flag a day with few pings.
_MIN_VALID_STEPS = 4

# Z-score of the 90th percentile of a normal distribution.
_NORMAL_P90 = 1.2816


def compute_daily_features(
    pings: DataFrame,
    vessels: DataFrame,
    approach_index: CircleIndex,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute :data:`ANOMALY_FEATURES` per vessel-day from pings with course and implied speed."""
    dated_pings = pings.selectExpr("*", f"{day_of('observed_at')} AS activity_date")
    group_keys = ["mmsi", "activity_date"]
    offshore_rest_counts = (
        approach_index.outside(dated_pings.filter(is_at_rest(rules)))
        .groupBy(*group_keys)
        .agg(*exprs("count(*) AS offshore_rests"))
    )
    gap_hours = hours_between("prev.observed_at", "observed_at")
    # Steps of a few seconds are mostly GPS noise, and steps of several hours hide course changes.
    is_valid_step = f"{gap_hours} BETWEEN 1 / 60 AND 2 AND NOT {is_jump(rules)}"
    is_moving = f"{is_valid_step} AND knots_from_prev > 3"
    mean_sog = (
        f"({plausible_speed(rules)} + {plausible_speed(rules, 'prev.sog_knots')}) / 2"
    )
    course_error = f"abs({wrap_degrees('cog_deg - track_deg')})"
    peer_group = f"coalesce({vessel_group('vessel_type_code')}, 'type ' || vessel_type_code, 'untyped')"
    return (
        timeline.with_neighbours(dated_pings, previous=[*FIX_COLUMNS, "sog_knots"])
        .selectExpr(
            "*", f"{bearing_deg('prev.lat', 'prev.lon', 'lat', 'lon')} AS track_deg"
        )
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "count(*) AS ping_count",
                f"avg(abs(knots_from_prev - {mean_sog})) FILTER (WHERE {is_valid_step}) "
                "AS speed_mismatch_knots",
                f"sum({course_error}) FILTER (WHERE {is_moving} AND cog_deg >= 0 AND cog_deg < 360) "
                f"/ (count_if({is_moving}) + {_MIN_VALID_STEPS}) AS course_mismatch_deg",
                f"avg(knots_from_prev) FILTER (WHERE {is_moving}) AS cruising_knots",
                f"count_if({is_jump(rules)}) / (count(*) + {_MIN_VALID_STEPS}) AS jump_share",
                f"max({gap_hours}) AS longest_gap_hours",
            )
        )
        .join(offshore_rest_counts, group_keys, "left")
        .join(vessels.selectExpr("mmsi", "vessel_type_code"), "mmsi", "left")
        .selectExpr(
            "*", "coalesce(offshore_rests, 0) / ping_count AS offshore_rest_share"
        )
        .selectExpr(
            *group_keys, f"{peer_group} AS peer_group", "ping_count", *ANOMALY_FEATURES
        )
    )


def score_anomalies(features: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` and its top feature, ``main_symptom`` (null if the score is 0).

    Each feature is converted to a robust z-score against its peer group's median and floored at 0.
    The score is the L2 norm of those z-scores. The quantile baselines are robust to outliers.
    """
    features = materialize(features, "symptoms")
    quantile_exprs = (
        f"percentile_approx({_SCORING_EXPRS[name]}, array(0.5, 0.9)) AS _{name}"
        for name in ANOMALY_FEATURES
    )
    baselines = features.groupBy("peer_group").agg(*exprs(*quantile_exprs))
    z_scores = ", ".join(
        f"struct(greatest(({_SCORING_EXPRS[name]} - _{name}[0]) "
        f"/ greatest((_{name}[1] - _{name}[0]) / {_NORMAL_P90}, {min_scale}), 0) AS points, "
        f"'{name}' AS symptom)"
        for name, min_scale in ANOMALY_FEATURES.items()
    )
    return (
        Lookup.store(baselines, "yardsticks")
        .join(features, ["peer_group"])
        .selectExpr(*features.columns, f"array({z_scores}) AS excesses")
        .selectExpr(
            *features.columns,
            "aggregate(excesses, 0D, (score, one) -> hypot(score, one.points)) AS anomaly_score",
            "IF(array_max(excesses).points > 0, array_max(excesses).symptom, NULL) AS main_symptom",
        )
    )
