"""Classify vessels as cargo, tanker or other without using their type code as a feature."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from moorline.functions.ais import VESSEL_GROUPS, plausible_speed, vessel_group
from moorline.functions.scalars import exprs
from moorline.learning import HOLDOUT_CONDITION
from moorline.learning.regression import valid_dimension
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.scratch import materialize

FEATURE_SOURCE_COLUMNS = (
    "length_m",
    "width_m",
    "draft_m",
    "nav_status_code",
    "transceiver_class",
)

_GROUPS = f"array{(*VESSEL_GROUPS, 'other')}"
_MISSING_VALUE = -1.0


def compute_vessel_features(
    positions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute size, shape and movement features per vessel. None uses a type code or identifier."""
    speed = plausible_speed(rules)
    dimension_exprs = (
        f"percentile_approx({valid_dimension(f'{name}_m')}, 0.5, 100) AS {name}"
        for name in ("length", "width", "draft")
    )
    return (
        positions.groupBy("mmsi")
        .agg(
            *exprs(
                *dimension_exprs,
                f"avg(double({speed} < {rules.rest_knots})) AS rest_share",
                f"avg({speed}) FILTER (WHERE sog_knots > 5) AS cruising_knots",
                f"stddev_pop({speed}) FILTER (WHERE sog_knots > 2) AS speed_spread",
                "avg(double(nav_status_code = 1)) AS anchored_share",
                "avg(double(transceiver_class = 'A')) AS class_a_share",
            )
        )
        .selectExpr(
            "*",
            "least(width / length, 1) AS beam_ratio",
            "least(draft / length, 1) AS draft_ratio",
        )
    )


def predict_vessel_groups(
    features: DataFrame,
    vessels: DataFrame,
    holdout_condition: str = HOLDOUT_CONDITION,
    seed: int = 7,
) -> DataFrame:
    """Train a random forest and predict the group of each held-out or unlabelled vessel."""
    feature_cols = [name for name in features.columns if name != "mmsi"]
    group = f"coalesce({vessel_group('vessel_type_code')}, 'other')"
    labels = vessels.filter("vessel_type_code IS NOT NULL").selectExpr(
        "mmsi",
        f"{group} AS actual_group",
        f"array_position({_GROUPS}, {group}) - 1 AS label",
    )
    examples = materialize(
        features.fillna(_MISSING_VALUE, feature_cols).join(labels, "mmsi", "left"),
        "traits",
    )
    is_training = f"label IS NOT NULL AND NOT ({holdout_condition})"
    train_df = examples.filter(is_training)
    inference_df = examples.filter(f"NOT ({is_training})")
    if train_df.isEmpty():
        return inference_df.selectExpr(
            "mmsi", "actual_group", "'other' AS predicted_group", "0D AS confidence"
        )

    forest = RandomForestClassifier(
        numTrees=40, maxDepth=6, maxBins=64, featureSubsetStrategy="0.5", seed=seed
    )
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=feature_cols, outputCol="features"), forest]
    )
    return (
        pipeline.fit(train_df)
        .transform(inference_df)
        .withColumn("chances", vector_to_array("probability"))
        .selectExpr(
            "mmsi",
            "actual_group",
            f"{_GROUPS}[int(prediction)] AS predicted_group",
            "least(array_max(chances), 1) AS confidence",
        )
    )
