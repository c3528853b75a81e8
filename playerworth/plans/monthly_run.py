"""End-to-end monthly pipeline from raw events to published predictions for newly registered players."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerworth.dates import scoring_month
from playerworth.functions.calendar import in_date_range
from playerworth.functions.features import assemble_features, pack_numeric_features
from playerworth.operators.scoring import build_prediction_events, build_payloads
from playerworth.plans.cohorts import refresh_cohorts
from playerworth.plans.scoring import export_scoring_files
from playerworth.plans.training import train_revenue_model, read_training_summary
from playerworth.rules import DEFAULT_RULES, GameRules
from playerworth.session import materialize
from playerworth.sources.files import publish_once
from playerworth.sources.model_registry import ModelRegistry
from playerworth.sources.scoring_files import read_scoring_files, write_payloads
from playerworth.sources.tables import read_cohorts


def refresh_train_and_score(
    spark: SparkSession,
    events_path: str,
    users_path: str,
    table_path: str,
    registry_path: str,
    output_path: str,
    run_date: date,
    rules: GameRules = DEFAULT_RULES,
    max_records: int | None = None,
) -> DataFrame:
    """Refresh the cohort table, publish a new model, and use it to score the month's new accounts.

    Scoring files and payloads are written to `output_path/<run date>`. Each stage commits atomically, and a
    rerun for the same date skips completed stages, so no event is published twice.
    There is one payload per registration date, split into parts of at most `max_records` events if that is set.
    Returns the events, with the regularization strength selected during training as `alpha`.
    """
    registry = ModelRegistry(spark, registry_path)
    run_id = f"monthly-{run_date}"
    version_number = registry.published_by(run_id)
    if version_number is None:
        refresh_cohorts(
            spark, events_path, users_path, table_path, run_date, rules=rules
        )
        version_number = train_revenue_model(
            spark, table_path, registry_path, run_date, run_id=run_id
        )
    version = registry.version(version_number)

    scoring_files_path = f"{output_path}/{run_date}/scoring_files"
    new_accounts = read_cohorts(spark, table_path).filter(
        in_date_range("register_date_utc8", scoring_month(run_date))
    )
    export_scoring_files(new_accounts, registry, version, scoring_files_path, run_id)
    features = assemble_features(
        pack_numeric_features(read_scoring_files(spark, scoring_files_path))
    )
    events = materialize(build_prediction_events(features, version.model))

    def export_payloads(path: str) -> None:
        payloads = build_payloads(
            events, ["register_date_utc8"], "account_id", datetime.now(UTC), max_records
        )
        write_payloads(payloads, path)

    publish_once(spark, f"{output_path}/{run_date}/payloads", run_id, export_payloads)
    return events.withColumn(
        "alpha", F.lit(read_training_summary(registry, version_number).first().alpha)
    )
