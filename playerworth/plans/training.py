"""Monthly training job for the revenue model."""

import logging
import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playerworth.dates import (
    REVENUE_DAYS,
    DateRange,
    scoring_month,
    serving_month,
    training_window,
)
from playerworth.models.lasso import fit_lasso, search_alpha
from playerworth.models.linear import coefficient_table
from playerworth.operators.folds import NUM_FOLDS, NUM_REPEATS
from playerworth.operators.samples import training_matrix
from playerworth.schemas import DATE, DOUBLE, INT, LONG, columns
from playerworth.session import create_local_df, materialize
from playerworth.sources.model_registry import ModelRegistry
from playerworth.sources.reports import materialize_report
from playerworth.sources.tables import read_cohorts

logger = logging.getLogger(__name__)

# Each alpha search task emits the moments of all 500 folds, which is too much overhead for a small partition.
MIN_ROWS_PER_TASK = 5_000

SUMMARY_SCHEMA = columns(
    model_start_date=DATE,
    model_end_date=DATE,
    pred_month=INT,
    train_rows=LONG,
    alpha=DOUBLE,
    cv_mape=DOUBLE,
    cv_rmse=DOUBLE,
    feature_num=INT,
)


def default_training_window(run_date: date) -> DateRange:
    """Return the four-month registration window to train on for the given run date."""
    return training_window(scoring_month(run_date).start)


def train_revenue_model(
    spark: SparkSession,
    cohorts_path: str,
    registry_path: str,
    date_or_window: date | DateRange,
    repeats: int = NUM_REPEATS,
    folds: int = NUM_FOLDS,
    run_id: str | None = None,
    horizon: int = REVENUE_DAYS,
) -> int:
    """Tune, validate and publish a Lasso model for `horizon`-day revenue, and return its version number.

    `date_or_window` is either the run date or the registration date range to train on. The version is saved with its
    encoders and the `summary` and `coefficients` CSV reports, and is promoted to production immediately.
    """
    window = (
        date_or_window
        if isinstance(date_or_window, DateRange)
        else default_training_window(date_or_window)
    )
    matrix, encoders = training_matrix(
        read_cohorts(spark, cohorts_path), window, horizon
    )
    matrix = materialize(matrix)
    if (num_rows := matrix.count()) < folds:
        raise ValueError(
            f"{num_rows} accounts signed up from {window}, too few for {folds} folds"
        )

    matrix = matrix.coalesce(math.ceil(num_rows / MIN_ROWS_PER_TASK))
    alpha = search_alpha(matrix, repeats=repeats, folds=folds).best_alpha
    fit = fit_lasso(matrix, alpha, folds)

    month = serving_month(window)
    errors = fit.validation
    summary = (
        window.start,
        window.end,
        month,
        num_rows,
        alpha,
        errors.mape,
        errors.rmse,
        len(fit.model.coefficients),
    )
    reports = {
        "summary": create_local_df(spark, [summary], SUMMARY_SCHEMA),
        "coefficients": get_selected_features(coefficient_table(spark, fit.model)),
    }
    version = ModelRegistry(spark, registry_path, horizon).publish(
        fit.model, encoders, month, reports, run_id
    )
    logger.info(
        "published version %d for %d: alpha %.4g, error of totals %s%%",
        version,
        month,
        alpha,
        errors.mape,
    )
    return version


def get_selected_features(coefficients: DataFrame) -> DataFrame:
    """Return the features selected by the Lasso, in descending order of signed coefficient."""
    return materialize_report(
        coefficients.filter("selected").drop("selected"), ["position"]
    )


def read_training_summary(registry: ModelRegistry, version: int) -> DataFrame:
    """Read the single-row training summary for a model version."""
    return registry.report(version, "summary", SUMMARY_SCHEMA)
