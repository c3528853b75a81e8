"""Queries that validate, export and score model input files. The data directory also holds the saved models."""

from pyspark.sql import DataFrame, SparkSession

from playerworth.functions.features import pack_numeric_features
from playerworth.plans import monthly_run, scoring
from playerworth.plans.cohorts import import_cohorts
from playerworth.plans.restatement import restate_predictions
from playerworth.queries.settings import RUN_DATE
from playerworth.session import new_scratch_dir
from playerworth.sources.scoring_files import read_scoring_files
from playerworth.sources.tables import DataPaths


def scoring_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each input line, including the reason for any rejection."""
    return scoring.validate_files(
        spark, DataPaths(data_dir).scoring_lines, new_scratch_dir(spark, "validation")
    )


def scoring_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cohort table as CSV scoring files for the production model, and read them back."""
    path = new_scratch_dir(spark, "scoring-files")
    scoring.export_cohort_table(spark, DataPaths(data_dir).cohorts, data_dir, path)
    return pack_numeric_features(read_scoring_files(spark, path))


def revenue_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the input files with the production model and return one prediction event per valid line."""
    input_path = DataPaths(data_dir).scoring_lines
    output = new_scratch_dir(spark, "scoring")
    events, _ = scoring.score_files(spark, data_dir, input_path, output)
    return events.select(
        "file_id",
        "line_no",
        "account_id",
        "model_version",
        "ts_replace",
        "pred",
        "event_id",
    )


def prediction_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input file's predictions in the JSON envelope expected by the event tracker."""
    input_path = DataPaths(data_dir).scoring_lines
    output = new_scratch_dir(spark, "scoring")
    _, payloads = scoring.score_files(spark, data_dir, input_path, output)
    return payloads


def prediction_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming updates into a copy of the cohort table and return the predictions that changed."""
    paths = DataPaths(data_dir)
    output = new_scratch_dir(spark, "restatement")
    table = import_cohorts(spark, paths.cohorts, f"{output}/cohorts")
    return restate_predictions(
        spark, paths.cohort_updates, table.path, data_dir, output
    )


def refresh_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the cohort table, retrain on it, and publish predictions for the latest month."""
    paths = DataPaths(data_dir)
    output = new_scratch_dir(spark, "monthly-run")
    table = import_cohorts(spark, paths.cohorts, f"{output}/cohorts")
    events = monthly_run.refresh_train_and_score(
        spark,
        paths.events,
        paths.users,
        table.path,
        f"{output}/models",
        output,
        RUN_DATE,
    )
    return events.select(
        "account_id", "register_date_utc8", "ts_replace", "event_id", "pred", "alpha"
    )
