"""A classifier that predicts a player's churn probability from a behaviour snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from playerworth.functions.columns import array_of
from playerworth.operators.snapshots import (
    SERIES_COLUMNS,
    WEEKLY_METRICS,
    ZERO_FILLED_METRICS,
)
from playerworth.sources.files import HadoopFileSystem
from playerworth.sources.model_registry import ModelNotFoundError

# Counts and durations are log-transformed so that a few outlier players do not dominate the weights.
# Daily match gaps are excluded: their imputed maxima reflect the date more than the player.
_NUMERIC_COLUMNS = (
    "create_days",
    *(name for metric in ZERO_FILLED_METRICS for name in SERIES_COLUMNS[metric]),
    *(name for metric in WEEKLY_METRICS for name in SERIES_COLUMNS[f"{metric}_week"]),
    *(
        f"greatest({', '.join(SERIES_COLUMNS[level])})"
        for level in ("level", "level_training")
    ),
)
CHURN_FEATURES = (
    "initial_channel",
    *(f"log1p(greatest({column}, 0))" for column in _NUMERIC_COLUMNS),
    *(f"IF({column} > 0, 1, 0)" for column in SERIES_COLUMNS["online_time"]),
)


def build_churn_examples(
    snapshots: DataFrame, features: Sequence[str] = CHURN_FEATURES
) -> DataFrame:
    """Select each flattened snapshot's account, date, account age and label, and assemble its feature vector."""
    feature_vector = array_to_vector(array_of(features).cast("array<double>"))
    return snapshots.select(
        "account_id", "date", "create_days", "lost", feature_vector.alias("features")
    )


@dataclass(frozen=True)
class ChurnClassifier:
    """A logistic regression model whose features are SQL expressions over flattened snapshot columns."""

    regression: LogisticRegressionModel
    features: Sequence[str]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str] = CHURN_FEATURES,
        reg_param: float = 0.02,
    ) -> ChurnClassifier:
        """Train on the output of `build_churn_examples` for the same features, skipping unlabelled rows."""
        examples = examples.filter("lost IS NOT NULL")
        if examples.isEmpty():
            raise ValueError("there are no snapshots to learn from")
        estimator = LogisticRegression(
            labelCol="lost", family="binomial", regParam=reg_param, tol=1e-4
        )
        return cls(estimator.fit(examples), features)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChurnClassifier:
        """Load a classifier written by `save`. Raises `ModelNotFoundError` if none exists at `path`."""
        fs = HadoopFileSystem(spark, path)
        if not fs.exists(f"{path}/features.json"):
            raise ModelNotFoundError(f"{path} holds no churn model")
        features = fs.read_json(f"{path}/features.json")
        return cls(LogisticRegressionModel.load(f"{path}/regression"), features)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory. The feature list is written last as the completion marker."""
        self.regression.save(f"{path}/regression")
        HadoopFileSystem(spark, path).write_json(f"{path}/features.json", self.features)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Predict churn `probability` for examples built by `build_churn_examples` with this model's features."""
        predictions = self.regression.transform(examples)
        probability = vector_to_array(predictions["probability"])[1]
        return predictions.select(
            "account_id",
            "date",
            "create_days",
            "lost",
            probability.alias("probability"),
        )
