"""Registry of revenue models, storing each version's weights, category encodings and stage."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playerworth import schemas
from playerworth.dates import REVENUE_DAYS
from playerworth.models.linear import (
    MODEL_VERSION,
    LinearModel,
    ModelVersion,
    lookup_model_version,
)
from playerworth.operators.encoding import CategoryEncoders
from playerworth.operators.merging import keep_last
from playerworth.session import create_local_df, run_concurrently
from playerworth.sources.files import CommitLog, HadoopFileSystem
from playerworth.sources.reports import CSV_OPTIONS, write_csv

PRODUCTION = "Production"

_TABLE_SCHEMAS = {
    "model_versions": schemas.MODEL_VERSIONS_SCHEMA,
    "model_weights": schemas.MODEL_WEIGHTS_SCHEMA,
    "model_encodings": schemas.MODEL_ENCODINGS_SCHEMA,
}


class ModelNotFoundError(LookupError):
    """Raised when the requested model is not in the registry."""


class ModelRegistry:
    """File-based model registry.

    Imported models may be stored at the root as the tables `model_versions`, `model_weights` and
    `model_encodings`. Each published model gets a subdirectory with the same three tables and its
    reports, which is committed to the registry only after all writes have completed.

    The root registry holds the 180-day models. Every other horizon has its own registry in a subdirectory, so
    publishing for one horizon never supersedes another horizon's model.
    """

    def __init__(self, spark: SparkSession, path: str, horizon: int = REVENUE_DAYS):
        self.spark = spark
        self.horizon = horizon
        self.path = (
            path
            if horizon == REVENUE_DAYS
            else f"{path}/{schemas.label_for_horizon(horizon)}"
        )
        self._files = HadoopFileSystem(spark, self.path)
        self._log = CommitLog(spark, f"{self.path}/_published")

    def production(self) -> ModelVersion:
        """Return the latest production version."""
        return self._newest(f"stage = '{PRODUCTION}'")

    def version(self, version_id: int) -> ModelVersion:
        """Return the given version, regardless of its stage."""
        return self._newest(f"{MODEL_VERSION} = {version_id}")

    def monthly_versions(self) -> list[ModelVersion]:
        """Return the latest production version for each month that has one, ordered by month."""
        production_df = self._read("model_versions").filter(f"stage = '{PRODUCTION}'")
        return self._with_weights(
            sorted(keep_last(production_df, ["pred_month"], [MODEL_VERSION]).collect())
        )

    def encoders(self, versions: Sequence[ModelVersion]) -> CategoryEncoders:
        """Load the category encoders for the given versions, scoped by `model_version`."""
        priors = {version.number: version.prior_mean for version in versions}
        encodings_df = self._read("model_encodings").filter(
            F.col(MODEL_VERSION).isin(list(priors))
        )
        return CategoryEncoders.from_table(encodings_df, MODEL_VERSION, priors)

    def published_by(self, run_id: str) -> int | None:
        """Return the version ID published by `run_id`, or None if the run did not publish one."""
        commit_ids = reversed(self._log.numbers())
        return next(
            (
                commit_id
                for commit_id in commit_ids
                if self._log.read(commit_id)["run_id"] == run_id
            ),
            None,
        )

    def report(self, version_id: int, name: str, schema: StructType) -> DataFrame:
        """Read a CSV report published with the given version."""
        return (
            self.spark.read.schema(schema)
            .options(**CSV_OPTIONS)
            .csv(f"{self.folder(version_id)}/{name}")
        )

    def folder(self, version_id: int) -> str:
        """Return the directory containing a published version's tables and reports."""
        # Versions published together share one commit, keyed by the highest version ID.
        commit_id = min(
            candidate for candidate in self._log.numbers() if candidate >= version_id
        )
        return f"{self.path}/{self._log.read(commit_id)['folder']}"

    def publish(
        self,
        model: LinearModel,
        encoders: CategoryEncoders,
        pred_month: int,
        reports: Mapping[str, DataFrame],
        run_id: str | None = None,
    ) -> int:
        """Publish a model with its encoders and small CSV reports as the next production version."""
        (scope,) = encoders.priors
        return self._publish({scope: (pred_month, model)}, encoders, reports, run_id)[
            -1
        ]

    def publish_monthly(
        self, models: Mapping[int, LinearModel], encoders: CategoryEncoders
    ) -> list[int]:
        """Publish monthly models and their month-scoped encoders in one commit, and return the version IDs."""
        models_by_scope = {
            month: (month, model) for month, model in sorted(models.items())
        }
        return self._publish(models_by_scope, encoders, {}, None) if models else []

    def _publish(
        self,
        models_by_scope: Mapping[int, tuple[int, LinearModel]],
        encoders: CategoryEncoders,
        reports: Mapping[str, DataFrame],
        run_id: str | None,
    ) -> list[int]:
        """Publish each encoder scope's (month, model) pair as a new version."""
        latest_version = (
            self._read("model_versions").agg(F.max(MODEL_VERSION)).first()[0] or 0
        )
        version_ids = {
            scope: version_id
            for version_id, scope in enumerate(models_by_scope, latest_version + 1)
        }
        version_rows, weight_rows = [], []
        for scope, (month, model) in models_by_scope.items():
            version_rows.append(
                (
                    version_ids[scope],
                    month,
                    PRODUCTION,
                    model.intercept,
                    encoders.priors[scope],
                )
            )
            weight_rows += [
                (version_ids[scope], *term) for term in model.coefficients.items()
            ]
        tables = {
            "model_versions": create_local_df(
                self.spark, version_rows, schemas.MODEL_VERSIONS_SCHEMA
            ).coalesce(1),
            "model_weights": create_local_df(
                self.spark, weight_rows, schemas.MODEL_WEIGHTS_SCHEMA
            ).coalesce(1),
            "model_encodings": encoders.table.select(
                lookup_model_version(encoders.scope, version_ids),
                "feature",
                "category",
                "encoded",
            ),
        }
        model_dir = f"models/{uuid.uuid4().hex}"

        def write_artifact(name: str) -> None:
            if name in tables:
                tables[name].write.parquet(f"{self.path}/{model_dir}/{name}.parquet")
            else:
                write_csv(reports[name].coalesce(1), f"{self.path}/{model_dir}/{name}")

        run_concurrently(self.spark, write_artifact, [*tables, *reports])
        entry = {
            "folder": model_dir,
            "run_id": run_id,
            "horizon": self.horizon,
            "features": schemas.FEATURES,
        }
        self._log.add(max(version_ids.values()), entry)
        return list(version_ids.values())

    def _read(self, table: str) -> DataFrame:
        paths = [
            f"{self.path}/{self._log.read(commit)['folder']}/{table}.parquet"
            for commit in self._log.numbers()
        ]
        if self._files.exists(imported_path := f"{self.path}/{table}.parquet"):
            paths.append(imported_path)
        if not paths:
            return create_local_df(self.spark, [], _TABLE_SCHEMAS[table])
        return self.spark.read.schema(_TABLE_SCHEMAS[table]).parquet(*paths)

    def _newest(self, condition: str) -> ModelVersion:
        latest_rows = (
            self._read("model_versions")
            .filter(condition)
            .orderBy(F.desc(MODEL_VERSION))
            .take(1)
        )
        if not latest_rows:
            raise ModelNotFoundError(f"{self.path} holds no model with {condition}")
        return self._with_weights(latest_rows)[0]

    def _with_weights(self, version_rows: Sequence[Row]) -> list[ModelVersion]:
        version_ids = [row.model_version for row in version_rows]
        condition = F.col(MODEL_VERSION).isin(version_ids) & F.expr(
            f"feature IN {schemas.FEATURES}"
        )
        weights_df = self._read("model_weights").filter(condition)
        weights = {
            (version_id, feature): weight
            for version_id, feature, weight in weights_df.collect()
        }

        def build_model_version(row: Row) -> ModelVersion:
            version_id = row.model_version
            coefs = {
                name: weights[version_id, name]
                for name in schemas.FEATURES
                if (version_id, name) in weights
            }
            return ModelVersion(
                version_id,
                row.pred_month,
                row.prior_mean,
                LinearModel(row.intercept, coefs),
            )

        return [build_model_version(row) for row in version_rows]
