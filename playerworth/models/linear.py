"""Linear revenue models, evaluated as native Spark column expressions."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from playerworth.functions.columns import double_literal
from playerworth.schemas import BOOLEAN, DOUBLE, FEATURES, INT, LONG, STRING, columns
from playerworth.session import create_local_df

INTERCEPT = "(intercept)"
MODEL_VERSION = "model_version"


def _feature_element_sql(feature: str) -> str:
    return f"get(features, {FEATURES.index(feature)})"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and coefficients keyed by feature name. Missing features have a coefficient of 0."""

    intercept: float
    coefficients: Mapping[str, float]

    @property
    def weights(self) -> list[float]:
        """The coefficients, ordered to match the `features` array."""
        return [self.coefficients.get(name, 0.0) for name in FEATURES]

    def prediction(self) -> Column:
        """Return the unclipped prediction as an expression over the `features` column."""
        terms = (
            f"{_feature_element_sql(name)} * {double_literal(self.coefficients[name])}"
            for name in nonzero_features([self])
        )
        return F.expr(" + ".join([double_literal(self.intercept), *terms]))

    def terms(self) -> dict[str, float]:
        """Return every feature's coefficient, including zeros, followed by the intercept."""
        return {**dict(zip(FEATURES, self.weights)), INTERCEPT: self.intercept}


@dataclass(frozen=True)
class ModelVersion:
    """A saved model, the registration month (yyyyMM) it serves, and its prior for unseen categories."""

    number: int
    pred_month: int
    prior_mean: float
    model: LinearModel


def lookup_model_version(scope_col: str, versions: Mapping[int, int]) -> Column:
    """Map `scope_col` to a `model_version` using `versions`, returning null for unmapped values."""
    cases = " ".join(
        f"WHEN {value} THEN {version}L" for value, version in versions.items()
    )
    return F.expr(f"CASE {scope_col} {cases} END" if cases else "bigint(NULL)").alias(
        MODEL_VERSION
    )


def nonzero_features(models: Iterable[LinearModel]) -> list[str]:
    """Return the features with a nonzero coefficient in any model. Only these need to be read."""
    selected_features = {
        name
        for model in models
        for name, weight in model.coefficients.items()
        if weight != 0
    }
    return [name for name in FEATURES if name in selected_features]


def predict_by(
    df: DataFrame,
    scope_col: str,
    models: Mapping[int, LinearModel],
    feature_sql: Callable[[str], str] = _feature_element_sql,
) -> DataFrame:
    """Add a `prediction` from the model identified by `scope_col`, or null if there is no such model.

    `feature_sql` returns the SQL for a feature's value, by default its element in the `features` array.
    """
    features = nonzero_features(models.values())
    weight_fields = [
        StructField(f"{name}_weight", DOUBLE, nullable=False) for name in features
    ]
    schema = StructType(
        [
            StructField("model_scope", LONG),
            StructField("intercept", DOUBLE),
            *weight_fields,
        ]
    )
    model_rows = [
        (key, model.intercept, *map(model.terms().get, features))
        for key, model in models.items()
    ]
    # An outer join would make every weight nullable and the generated code too large for the JVM to compile, so
    # unmatched rows join to a placeholder row instead. The models are broadcast: at most 78 numbers each.
    models_df = create_local_df(
        df.sparkSession, [*model_rows, (None, None, *[0.0] * len(features))], schema
    )
    join_key = F.when(F.col(scope_col).isin(list(models)), F.col(scope_col))
    joined_df = df.join(
        F.broadcast(models_df), join_key.eqNullSafe(F.col("model_scope"))
    )
    prediction_sql = " + ".join(
        [*(f"{feature_sql(name)} * {name}_weight" for name in features), "intercept"]
    )
    return joined_df.withColumn("prediction", F.expr(prediction_sql)).drop(
        *schema.names
    )


def coefficient_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return one row per model term, with the selected features ranked by descending coefficient."""
    selected_features = [
        name for name, weight in model.coefficients.items() if weight != 0
    ]
    ranked_features = sorted(
        selected_features, key=lambda name: (-model.coefficients[name], name)
    )
    positions = {name: position for position, name in enumerate(ranked_features, 1)}
    rows = [
        (name, weight, name in positions, positions.get(name))
        for name, weight in model.terms().items()
    ]
    return create_local_df(
        spark,
        rows,
        columns(feature=STRING, coefficient=DOUBLE, selected=BOOLEAN, position=INT),
    )
