"""Predict port call durations and remaining voyage time."""

from pyspark.sql import DataFrame

from moorline.functions.ais import plausible_speed, vessel_group
from moorline.functions.geo import KM_PER_NAUTICAL_MILE, bearing_deg, distance_from_km
from moorline.functions.times import hours_between
from moorline.learning import HOLDOUT_CONDITION
from moorline.learning.regression import DurationModel, valid_dimension
from moorline.operators.timeline import Timeline
from moorline.operators.voyages import pings_under_way, with_port_centres
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.scratch import materialize

_LOG_LENGTH = f"ln({valid_dimension('length_m')} / 200)"

CALL_DURATION_MODEL = DurationModel(
    numbers=[
        _LOG_LENGTH,
        f"pow({_LOG_LENGTH}, 2)",
        f"IF(vessel_group = 'tanker', {_LOG_LENGTH}, 0)",
    ],
    categories=["port_code", "vessel_group", "port_code || '/' || vessel_group"],
    shrinkage=0.1,
)

TIME_TO_ARRIVAL_MODEL = DurationModel(
    numbers=[
        "log1p(remaining_km)",
        "log1p(remaining_km / greatest(speed, 4))",
        "log1p(covered_km)",
        "log1p(elapsed_hours)",
        f"log1p(least(covered_km / {KM_PER_NAUTICAL_MILE} / elapsed_hours, 30))",
        "log1p(greatest(covered_km + remaining_km - direct_km, 0))",
        "IF(speed > 2, heading_home, 0)",
        _LOG_LENGTH,
    ],
    categories=[
        "from_port || '/' || to_port",
        "vessel_group",
        "floor(log2(1 + remaining_km)) || '/' || floor(log2(1 + speed))",
    ],
    shrinkage=0.005,
    offset_hours=1.0,
)


def predict_call_durations(
    calls: DataFrame, holdout_condition: str = HOLDOUT_CONDITION
) -> DataFrame:
    """Predict the duration of each complete port call in the holdout set, as of arrival.

    The features are the port, vessel group and vessel length.
    """
    examples = calls.filter("is_complete").withColumnRenamed(
        "time_in_port_hours", "actual_hours"
    )
    return CALL_DURATION_MODEL.fit_predict(
        examples.filter(f"NOT ({holdout_condition})"),
        examples.filter(holdout_condition),
    ).selectExpr("port_call_id", "mmsi", "port_code", "actual_hours", "predicted_hours")


def predict_arrival_times(
    legs: DataFrame,
    trusted_pings: DataFrame,
    vessels: DataFrame,
    ports: DataFrame,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
    holdout_condition: str = HOLDOUT_CONDITION,
) -> DataFrame:
    """Predict the hours to the known destination for each in-transit ping in the holdout set.

    The features are the route, vessel group and length, time since departure, and the ping's
    position, speed and course. No data from after the ping is used.
    """
    vessel_features = vessels.selectExpr(
        "mmsi", "length_m", f"{vessel_group('vessel_type_code')} AS vessel_group"
    )
    voyages = with_port_centres(legs, ports).join(vessel_features, "mmsi")
    pings = trusted_pings.selectExpr(
        "mmsi", "observed_at", "lat", "lon", "sog_knots", "cog_deg"
    )
    destination_bearing = bearing_deg(
        "lat", "lon", "destination.lat", "destination.lon"
    )
    examples = materialize(
        pings_under_way(voyages, pings, timeline).selectExpr(
            "from_call_id",
            "observed_at",
            "mmsi",
            "from_port",
            "to_port",
            "vessel_group",
            "length_m",
            "direct_km",
            f"greatest({distance_from_km('destination')} - destination.radius_km, 0) AS remaining_km",
            f"greatest({distance_from_km('origin')} - origin.radius_km, 0) AS covered_km",
            f"{hours_between('departed_at', 'observed_at')} AS elapsed_hours",
            f"{plausible_speed(rules)} AS speed",
            f"IF(cog_deg >= 0 AND cog_deg < 360, cos(radians(cog_deg - {destination_bearing})), NULL) "
            "AS heading_home",
            f"{hours_between('observed_at', 'arrived_at')} AS actual_hours",
        ),
        "arrival-examples",
    )
    return TIME_TO_ARRIVAL_MODEL.fit_predict(
        examples.filter(f"NOT ({holdout_condition})"),
        examples.filter(holdout_condition),
    ).selectExpr(
        "from_call_id",
        "observed_at",
        "mmsi",
        "to_port",
        "actual_hours",
        "predicted_hours",
    )
