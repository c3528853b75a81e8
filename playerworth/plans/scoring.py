"""Batch scoring jobs that apply saved models to input files and to the cohort table."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerworth.dates import REVENUE_DAYS
from playerworth.functions.features import expand_features
from playerworth.models.linear import MODEL_VERSION, ModelVersion
from playerworth.operators import forecasts, scoring
from playerworth.schemas import MARKETING_COSTS_SCHEMA
from playerworth.session import materialize
from playerworth.sources.files import fingerprint_input, publish_once
from playerworth.sources.model_registry import ModelRegistry
from playerworth.sources.reports import write_csv, write_report
from playerworth.sources.scoring_files import (
    read_delivered_lines,
    write_payloads,
    write_scoring_files,
)
from playerworth.sources.tables import read_cohorts, read_table


def validate_files(spark: SparkSession, data_path: str, output: str) -> DataFrame:
    """Validate input lines and split them into a typed `accepted` table and a `rejected` table under `output`.

    Returns the validation status of every line.
    """
    validated = materialize(
        scoring.validate_lines(read_delivered_lines(spark, data_path))
    )
    expand_features(scoring.get_accepted_lines(validated)).write.parquet(
        f"{output}/accepted"
    )
    scoring.get_rejected_lines(validated).write.parquet(f"{output}/rejected")
    return validated.select("file_id", "line_no", "fields", "status", "bad_field")


def score_files(
    spark: SparkSession,
    registry_path: str,
    data_path: str,
    output: str,
    max_records: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Score input files with the production model and return the prediction events and their payloads.

    Each file's events are written to `output/payloads` as one JSON document, or in chunks of `max_records`. Invalid
    lines go to `output/quarantine`. `output` is tied to one input and model version: a rerun writes only the missing
    outputs, and raises `FileExistsError` if the files or the model have changed.
    """
    version = ModelRegistry(spark, registry_path).production()
    source_id = (
        f"{fingerprint_input(spark, data_path)} and model version {version.number}"
    )
    validated = materialize(
        scoring.validate_lines(read_delivered_lines(spark, data_path))
    )
    publish_once(
        spark,
        f"{output}/quarantine",
        source_id,
        scoring.get_rejected_lines(validated).write.parquet,
    )

    events = materialize(
        scoring.build_prediction_events(
            scoring.get_accepted_lines(validated), version.model
        )
    )
    payloads = materialize(
        scoring.build_payloads(
            events, ["file_id"], "line_no", datetime.now(UTC), max_records
        )
    )
    publish_once(
        spark,
        f"{output}/payloads",
        source_id,
        lambda path: write_payloads(payloads, path),
    )
    return events.withColumn(MODEL_VERSION, F.expr(f"{version.number}L")), payloads


def export_scoring_files(
    cohorts: DataFrame,
    registry: ModelRegistry,
    version: ModelVersion,
    path: str,
    source_id: str,
) -> None:
    """Encode cohort rows for a model version and write them as CSV scoring files, unless already exported.

    `source_id` identifies the input rows. Raises `FileExistsError` if `path` was written from a different source or
    for a different model version.
    """

    def write(staging_path: str) -> None:
        write_scoring_files(
            forecasts.encode_for_version(
                cohorts, version, registry.encoders([version])
            ),
            staging_path,
        )

    publish_once(
        registry.spark, path, f"{source_id} and model version {version.number}", write
    )


def export_cohort_table(
    spark: SparkSession, cohorts_path: str, registry_path: str, path: str
) -> None:
    """Export all current rows of the cohort table as CSV scoring files for the production model."""
    registry = ModelRegistry(spark, registry_path)
    source_id = fingerprint_input(spark, cohorts_path)
    export_scoring_files(
        read_cohorts(spark, cohorts_path),
        registry,
        registry.production(),
        path,
        source_id,
    )


def score_stored_cohorts(
    spark: SparkSession,
    cohorts_path: str,
    registry_path: str,
    horizon: int = REVENUE_DAYS,
) -> tuple[DataFrame, list[ModelVersion]]:
    """Score each stored account with its registration month's model; return the scores and the model versions."""
    registry = ModelRegistry(spark, registry_path, horizon)
    versions = registry.monthly_versions()
    scored = forecasts.score_cohorts(
        read_cohorts(spark, cohorts_path),
        versions,
        registry.encoders(versions),
        horizon,
    )
    return scored, versions


def export_predictions(
    spark: SparkSession,
    cohorts_path: str,
    registry_path: str,
    path: str,
    horizon: int = REVENUE_DAYS,
) -> DataFrame:
    """Write every stored account's prediction as CSV to a new directory, and return the rows written."""
    scored, _ = score_stored_cohorts(spark, cohorts_path, registry_path, horizon)
    predictions = materialize(
        scored.select("account_id", "register_date_utc8", MODEL_VERSION, "pred")
    )
    write_csv(predictions, path)
    return predictions


def write_forecast_reports(
    spark: SparkSession,
    cohorts_path: str,
    registry_path: str,
    costs_path: str,
    output: str,
    first_week: date,
    refresh_date: date,
) -> None:
    """Write the marketing CSV reports for `first_week` and later weeks to new directories under `output`.

    `refresh_date` is the date of the cohort table's last refresh. It determines which accounts have complete revenue.
    """
    scored, versions = score_stored_cohorts(spark, cohorts_path, registry_path)
    scored = scored.filter(f"week_start >= DATE '{first_week}'")
    scores = materialize(scored.select(*forecasts.SCORE_COLUMNS))
    mature_scores = scores.filter(
        f"date_add(register_date_utc8, {REVENUE_DAYS}) <= DATE '{refresh_date}'"
    )
    costs = read_table(spark, costs_path, MARKETING_COSTS_SCHEMA)
    reports = {
        "weekly": (
            forecasts.compute_weekly_forecast(scores, refresh_date),
            ["week_start"],
        ),
        "deciles": (
            forecasts.compute_prediction_deciles(mature_scores),
            [MODEL_VERSION, "decile"],
        ),
        "top_players": (forecasts.top_players(scores), ["week_start", "position"]),
        "contributions": (
            forecasts.compute_forecast_contributions(scored, versions),
            ["week_start", "feature"],
        ),
    }
    for name, (report, sort_columns) in reports.items():
        write_report(report, f"{output}/{name}", sort_columns)
    # Channel is a free-text column, so the size of this report is unbounded.
    write_csv(
        forecasts.compute_marketing_payback(scores, costs, first_week).sort(
            "week_start", "channel"
        ),
        f"{output}/payback",
    )
