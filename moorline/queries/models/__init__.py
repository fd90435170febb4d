"""Machine learning jobs. Supervised models return predictions for a 20% holdout set of vessels."""

from pyspark.sql import DataFrame, SparkSession

from moorline.learning import (
    anomalies,
    behaviour,
    durations,
    next_port,
    sea_lanes,
    vessel_groups,
)
from moorline.operators.tracks import steady_positions
from moorline.operators.vessels import PROFILE_COLUMNS
from moorline.operators.visits import index_ports
from moorline.plans.model import TrafficModel
from moorline.queries.support import port_model, unmaterialized_pings
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.scratch import materialize


def learn_vessel_group(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify vessels as cargo, tanker or other from size and movement features.

    Returns one row per vessel that is held out or reports no type, with the model's confidence.
    """
    model = TrafficModel.of_archive(
        spark, folder, *vessel_groups.FEATURE_SOURCE_COLUMNS, rules=rules
    )
    features = vessel_groups.compute_vessel_features(model.pings, rules)
    return vessel_groups.predict_vessel_groups(features, model.vessels)


def learn_call_duration(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the duration of a port call at arrival time.

    Returns one row per complete call of a held-out vessel, including the actual duration.
    """
    model = port_model(spark, folder, *PROFILE_COLUMNS, rules=rules)
    return durations.predict_call_durations(materialize(model.call_facts, "calls"))


def learn_next_port(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict a vessel's next port of call at departure time.

    Returns one row per leg of a held-out vessel, including the actual destination.
    """
    return next_port.predict_next_ports(port_model(spark, folder, rules=rules).legs)


def learn_arrival_time(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the hours remaining to a known destination from each ping en route.

    Returns one row per leg and ping for held-out vessels, including the actual hours remaining.
    """
    model = TrafficModel.of_archive(
        spark, folder, "cog_deg", *PROFILE_COLUMNS, rules=rules
    )
    return durations.predict_arrival_times(
        model.legs, model.trusted, model.vessels, model.ports, model.timeline, rules
    )


def cluster_vessel_behaviour(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster vessels into five segments by their moving and stationary behaviour.

    Returns one row per vessel with a plausible speed. The reported vessel type is not a feature.
    """
    pings = unmaterialized_pings(spark, folder, "mmsi", "sog_knots")
    return behaviour.cluster_vessels(behaviour.compute_behaviour_features(pings, rules))


def score_track_anomalies(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score each vessel-day by how far its movement deviates from that of similar vessels.

    Scores are in robust standard deviations, and most are below 3. ``main_symptom`` identifies the
    top contributing feature.
    """
    model = TrafficModel.of_archive(spark, folder, "cog_deg", rules=rules)
    approach_index = index_ports(model.ports, model.rules.port_margin_km)
    features = anomalies.compute_daily_features(
        model.pings, model.vessels, approach_index, model.timeline, rules
    )
    return anomalies.score_anomalies(features)


def learn_sea_lanes(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the typical route between each pair of ports as a centre line with widths.

    Returns one row per route and waypoint (0 to 20) where at least three voyages were observed.
    """
    model = TrafficModel.of_archive(spark, folder, rules=rules)
    pings = steady_positions(model.tracks, rules)
    return sea_lanes.build_sea_lanes(
        sea_lanes.compute_voyage_waypoints(model.legs, pings, model.timeline, rules)
    )
