"""Log-linear regression for durations, where feature effects are multiplicative."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame


def valid_dimension(metres: str) -> str:
    """Return a vessel dimension, or null if it is missing or outside the plausible range."""
    return f"IF({metres} > 0 AND {metres} < 500, {metres}, NULL)"


@dataclass(frozen=True)
class DurationModel:
    """Ridge regression on the logarithm of ``actual_hours``.

    The model is fitted with the normal equations, in a single pass regardless of data size.
    Inverting the log transform estimates the median rather than the mean, which keeps the absolute
    error low.

    Attributes:
        numbers: SQL expressions for the numeric features. Nulls are imputed as 0.
        categories: SQL expressions for the categorical features. Null and unseen values are allowed.
        shrinkage: L2 penalty, which shrinks rare categories towards the overall baseline.
        offset_hours: Added before the log transform, so very short durations don't dominate the fit.
    """

    numbers: Sequence[str]
    categories: Sequence[str]
    shrinkage: float
    offset_hours: float = 0.0

    def fit_predict(self, train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        """Fit on ``train_df`` and add ``predicted_hours`` to ``test_df``.

        Predictions are clipped to the training range, or default to one hour with no training data.
        """
        min_hours, max_hours = train_df.selectExpr(
            "min(actual_hours)", "max(actual_hours)"
        ).first()
        if min_hours == max_hours:
            return test_df.selectExpr("*", f"{min_hours or 1.0}D AS predicted_hours")

        label = f"ln(actual_hours + {self.offset_hours}) AS label"
        model = self._pipeline().fit(self._with_inputs(train_df).selectExpr("*", label))
        clipped_hours = f"least(greatest(exp(prediction) - {self.offset_hours}, {min_hours}D), {max_hours}D)"
        predictions = model.transform(self._with_inputs(test_df))
        return predictions.selectExpr(
            *test_df.columns, f"{clipped_hours} AS predicted_hours"
        )

    def _with_inputs(self, df: DataFrame) -> DataFrame:
        numeric = zip(self.numbers, _feature_names("number", self.numbers))
        categorical = zip(self.categories, _feature_names("category", self.categories))
        return df.selectExpr(
            "*",
            *(f"coalesce(double({expr}), 0) AS {name}" for expr, name in numeric),
            *(
                f"coalesce('=' || string({expr}), '?') AS {name}"
                for expr, name in categorical
            ),
        )

    def _pipeline(self) -> Pipeline:
        category_cols, index_cols, one_hot_cols = (
            _feature_names(prefix, self.categories)
            for prefix in ("category", "code", "flags")
        )
        feature_cols = [*_feature_names("number", self.numbers), *one_hot_cols]
        return Pipeline(
            stages=[
                StringIndexer(
                    inputCols=category_cols, outputCols=index_cols, handleInvalid="keep"
                ),
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
                VectorAssembler(inputCols=feature_cols, outputCol="features"),
                LinearRegression(regParam=self.shrinkage),
            ]
        )


def _feature_names(prefix: str, features: Sequence[str]) -> list[str]:
    return [f"_{prefix}_{index}" for index in range(len(features))]
