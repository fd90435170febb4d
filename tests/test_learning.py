"""Test the ML models for accuracy on held-out vessels and on synthetic patterns."""

import math
import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from moorline.learning import behaviour, next_port, sea_lanes
from moorline.operators.timeline import Timeline
from moorline.queries import models
from tests.awkward import write_archive
from tests.comparison import expected_rows
from tests.rows import HOME, at, report, table, values

PREDICTIVE_JOBS = (
    "learn_vessel_group",
    "learn_call_duration",
    "learn_next_port",
    "learn_arrival_time",
)
DESCRIPTIVE_JOBS = (
    "cluster_vessel_behaviour",
    "score_track_anomalies",
    "learn_sea_lanes",
)
LEGS_SCHEMA = (
    "from_call_id string, mmsi long, from_port string, to_port string, "
    "departed_at timestamp_ntz, arrived_at timestamp_ntz"
)


def run_all(spark, archive_dir: str, job_names: tuple[str, ...]) -> dict:
    def run_job(name: str):
        return getattr(models, name)(spark, archive_dir).toArrow().to_pandas()

    with ThreadPoolExecutor(len(job_names)) as pool:
        return dict(zip(job_names, pool.map(run_job, job_names)))


@pytest.fixture(scope="module")
def fleet(samples) -> str:
    """Return the path of an archive with enough vessels to evaluate a model."""
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def learned(spark, fleet):
    return run_all(spark, fleet, (*PREDICTIVE_JOBS, "cluster_vessel_behaviour"))


def mean_absolute_error(pdf, predicted_hours) -> float:
    return (pdf.actual_hours - predicted_hours).abs().mean()


def test_vessel_group_model_beats_majority_class_baseline(learned, fleet):
    pdf = learned["learn_vessel_group"]
    expected_sql = (
        "SELECT mmsi FROM vessel_profiles WHERE mmsi % 5 = 0 OR vessel_type_code ISNULL"
    )
    assert sorted(pdf.mmsi) == sorted(
        row["mmsi"] for row in expected_rows(fleet, expected_sql)
    )
    labelled = pdf.dropna(subset="actual_group")
    baseline = labelled.actual_group.value_counts(normalize=True).max()
    assert (labelled.predicted_group == labelled.actual_group).mean() >= baseline + 0.3


def test_call_duration_model_beats_median_baseline(learned, fleet):
    pdf = learned["learn_call_duration"]
    [stats] = expected_rows(
        fleet,
        """SELECT median(time_in_port_hours) FILTER (mmsi % 5 != 0) AS usual,
                  count(*) FILTER (mmsi % 5 = 0) AS asked
           FROM port_call_facts WHERE is_complete""",
    )
    assert len(pdf) == pdf.port_call_id.nunique() == stats["asked"]
    assert mean_absolute_error(pdf, pdf.predicted_hours) <= 0.9 * mean_absolute_error(
        pdf, stats["usual"]
    )


def test_next_port_model_beats_most_frequent_destination_baseline(learned, fleet):
    pdf = learned["learn_next_port"]
    routes = expected_rows(
        fleet,
        """SELECT from_port, to_port, count(*) FILTER (mmsi % 5 != 0) AS taught,
                  count(*) FILTER (mmsi % 5 = 0) AS asked
           FROM voyage_legs GROUP BY ALL ORDER BY taught, to_port DESC""",
    )
    top_destinations = {
        route["from_port"]: route["to_port"] for route in routes if route["taught"]
    }
    assert (
        len(pdf)
        == pdf.from_call_id.nunique()
        == sum(route["asked"] for route in routes)
    )
    baseline = (pdf.from_port.map(top_destinations) == pdf.actual_port).mean()
    assert (pdf.predicted_port == pdf.actual_port).mean() > baseline + 0.05


def test_arrival_time_model_beats_median_baseline(learned, fleet):
    pdf = learned["learn_arrival_time"]
    [stats] = expected_rows(
        fleet,
        """SELECT median(epoch(arrived_at - observed_at) / 3600) FILTER (mmsi % 5 != 0) AS usual,
                  count(*) FILTER (mmsi % 5 = 0) AS asked
           FROM voyage_legs JOIN trusted_pings USING (mmsi)
           WHERE observed_at > departed_at AND observed_at < arrived_at""",
    )
    assert len(pdf) == stats["asked"]
    assert mean_absolute_error(pdf, pdf.predicted_hours) <= 0.7 * mean_absolute_error(
        pdf, stats["usual"]
    )


def test_clusters_are_compact_and_converged(learned):
    pdf = learned["cluster_vessel_behaviour"]
    features = pdf[list(behaviour.BEHAVIOUR_FEATURES)].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.cluster_id) == set(range(5))
    centroids = np.array(
        [scaled[pdf.cluster_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.98
    assert (
        squared_distances[range(len(pdf)), pdf.cluster_id].sum()
        <= 0.3 * (scaled**2).sum()
    )


def test_models_return_valid_output_for_malformed_input(strained, awkward):
    results = run_all(strained, awkward, PREDICTIVE_JOBS + DESCRIPTIVE_JOBS)
    assert all(len(pdf) for pdf in results.values())
    prediction_columns = {
        "learn_vessel_group": "predicted_group",
        "learn_next_port": "predicted_port",
    }
    for name, column in prediction_columns.items():
        assert (
            results[name][column].notna().all()
            and results[name].confidence.between(0, 1).all()
        )
    for name in ("learn_call_duration", "learn_arrival_time"):
        assert results[name].predicted_hours.between(0, math.inf, "neither").all()
    assert np.isfinite(results["score_track_anomalies"].anomaly_score).all()
    assert np.isfinite(results["learn_sea_lanes"][["lat", "lon", "width_km"]]).all(
        axis=None
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_cluster_count_matches_distinct_feature_vectors(spark, kinds):
    speeds = [0.0] * 50 + [float(kind) for kind in range(kinds)]
    rows = ({"rest_share": 0.1, "mean_sog": speed, "max_sog": 9.0} for speed in speeds)
    features_df = table(
        spark, rows, "rest_share double, mean_sog double, max_sog double"
    )
    actual = values(
        behaviour.cluster_vessels(features_df).distinct(), "mean_sog", "cluster_id"
    )
    assert actual == [(kind, kind) for kind in range(kinds)]


def test_previous_port_disambiguates_routes_through_a_hub(spark):
    itineraries = {1: "AHBAHBAHB", 2: "CHDCHDCHDCHD", 5: "AHB", 10: "CHD", 15: "ZA"}
    legs = (
        {
            "from_call_id": f"{mmsi}/{n}",
            "mmsi": mmsi,
            "from_port": stops[n],
            "to_port": stops[n + 1],
            "departed_at": at(n),
        }
        for mmsi, stops in itineraries.items()
        for n in range(len(stops) - 1)
    )
    actual_df = next_port.predict_next_ports(table(spark, legs, LEGS_SCHEMA)).where(
        "from_port IN ('H', 'Z')"
    )
    assert values(actual_df, "mmsi", "predicted_port") == [
        (5, "B"),
        (10, "D"),
        (15, "H"),
    ]


def test_injected_anomalies_get_the_highest_scores(spark, tmp_path):
    def make_northbound_track(
        mmsi: int, knots: float = 12, skip: range = range(0), **overrides
    ) -> list[dict]:
        defaults = {"mmsi": mmsi, "sog": knots, "cog": 0.0}
        return [
            report(
                at(step / 2),
                {"lat": knots * step / 120, "lon": mmsi},
                **{**defaults, **overrides},
            )
            for step in range(40)
            if step not in skip
        ]

    anomalies = {
        "course_mismatch_deg": make_northbound_track(1, cog=170.0),
        "cruising_knots": make_northbound_track(2, knots=45),
        "longest_gap_hours": make_northbound_track(3, skip=range(5, 35)),
        "offshore_rest_share": make_northbound_track(4, knots=0),
        "speed_mismatch_knots": make_northbound_track(5, sog=2.0),
    }
    tracks = [
        *anomalies.values(),
        *(make_northbound_track(mmsi, 11 + mmsi % 3) for mmsi in range(10, 50)),
    ]
    archive_dir = write_archive(tmp_path, ais_reports=sum(tracks, []), ports=[HOME])
    outliers_df = models.score_track_anomalies(spark, archive_dir).where(
        "anomaly_score > 3"
    )
    assert values(outliers_df, "main_symptom", by="mmsi") == list(anomalies)


def test_long_reporting_gap_is_not_capped_in_output(spark, tmp_path):
    archive_dir = write_archive(
        tmp_path, ais_reports=[report(at(0)), report(at(120))], ports=[HOME]
    )
    assert values(
        models.score_track_anomalies(spark, archive_dir), "longest_gap_hours"
    ) == [None, 120]


def test_sea_lane_across_antimeridian_is_recovered_despite_outlier(spark):
    rng = random.Random(0)
    offsets = [*np.linspace(-0.05, 0.05, 40), 2.0]
    legs, pings = [], []
    for mmsi, offset in enumerate(offsets):
        hours = rng.randrange(8, 20)
        route = {
            "from_port": "A",
            "to_port": "B",
            "departed_at": at(0),
            "arrived_at": at(hours),
        }
        legs.append({"from_call_id": str(mmsi), "mmsi": mmsi, **route})
        for hour in range(hours + 1):
            lon = (359 + 2 * hour / hours) % 360 - 180
            pings.append(
                {"mmsi": mmsi, "observed_at": at(hour), "lat": offset, "lon": lon}
            )
    pings_df = table(
        spark, pings, "mmsi long, observed_at timestamp_ntz, lat double, lon double"
    )
    waypoints_df = sea_lanes.compute_voyage_waypoints(
        table(spark, legs, LEGS_SCHEMA), pings_df, Timeline()
    )
    lane = (
        sea_lanes.build_sea_lanes(waypoints_df)
        .toArrow()
        .to_pandas()
        .sort_values("waypoint")
    )
    assert list(lane.waypoint) == list(range(21)) and set(lane.voyage_count) == {41}
    assert list(lane.lon % 360) == pytest.approx(np.linspace(179, 181, 21), abs=0.01)
    assert list(lane.along_km) == pytest.approx(np.linspace(0, 222.4, 21), abs=1)
    assert lane.lat.abs().max() < 0.005 and lane.course_deg.between(89, 91).all()
    assert lane.width_km.between(9.5, 11.2).all()
