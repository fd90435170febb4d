"""Cluster vessels by movement behaviour, regardless of their reported type."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moorline.functions.ais import is_at_rest, plausible_speed
from moorline.functions.scalars import exprs
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.scratch import materialize

BEHAVIOUR_FEATURES = ("rest_share", "mean_sog", "max_sog")


def compute_behaviour_features(
    positions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each vessel's at-rest share and mean and max speed from pings with valid speeds."""
    return (
        positions.filter(f"{plausible_speed(rules)} IS NOT NULL")
        .groupBy("mmsi")
        .agg(
            *exprs(
                f"count_if({is_at_rest(rules)}) / count(*) AS rest_share",
                "avg(sog_knots) AS mean_sog",
                "max(sog_knots) AS max_sog",
            )
        )
    )


def cluster_vessels(
    features: DataFrame, num_clusters: int = 5, num_restarts: int = 2
) -> DataFrame:
    """Add ``cluster_id`` using k-means on the standardised features.

    Cluster 0 has the lowest ``rest_share``. The restart with the most non-empty clusters is
    selected, with ties broken by lowest training cost.
    """
    features = materialize(features, "habits")
    stats = features.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in BEHAVIOUR_FEATURES)
    )
    z_scores = [
        f"({name} - {mean}D) / {stddev}D" if stddev else "0D"
        for name, (mean, stddev) in zip(BEHAVIOUR_FEATURES, stats.first())
    ]
    if set(z_scores) == {"0D"}:
        return features.selectExpr("*", "0 AS cluster_id")

    vectors = features.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(z_scores)})"))
    )
    models = [
        KMeans(
            k=num_clusters, initSteps=num_clusters, maxIter=100, tol=1e-3, seed=seed
        ).fit(vectors)
        for seed in range(num_restarts)
    ]
    best_model = min(
        models,
        key=lambda model: (
            -len(_non_empty_clusters(model)),
            model.summary.trainingCost,
        ),
    )
    centroids = best_model.clusterCenters()
    sorted_clusters = sorted(
        _non_empty_clusters(best_model), key=lambda cluster: tuple(centroids[cluster])
    )
    cluster_id = f"int(array_position(array({', '.join(map(str, sorted_clusters))}), prediction) - 1)"
    return best_model.transform(vectors).selectExpr(
        *features.columns, f"{cluster_id} AS cluster_id"
    )


def _non_empty_clusters(model: KMeansModel) -> list[int]:
    return [cluster for cluster, size in enumerate(model.summary.clusterSizes) if size]
