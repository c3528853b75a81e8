"""Train, publish and apply monthly models to forecast weekly revenue over multiple horizons."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playerworth.dates import BacktestCalendar, DateRange
from playerworth.models.lasso import DEFAULT_ALPHA, fit_lassos
from playerworth.models.linear import MODEL_VERSION, predict_by, lookup_model_version
from playerworth.operators.encoding import CategoryEncoders
from playerworth.operators.evaluation import horizon_report
from playerworth.operators.merging import union_results
from playerworth.operators.samples import (
    MODEL_MONTH,
    get_backtest_test_rows,
    get_backtest_training_rows,
)
from playerworth.schemas import label_for_horizon
from playerworth.session import run_concurrently
from playerworth.sources.model_registry import ModelRegistry
from playerworth.sources.reports import write_report
from playerworth.sources.tables import read_cohorts

_PREDICTION_COLUMNS = (
    "account_id",
    "week_start",
    MODEL_MONTH,
    MODEL_VERSION,
    "pay_amount_7days",
    "label",
    "prediction",
)


def forecast_horizons(
    spark: SparkSession,
    cohorts_path: str,
    registry_path: str,
    output_path: str,
    horizons: Sequence[int],
    weeks: DateRange,
    last_refresh_date: date,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Forecast the weeks that start in `weeks` for each horizon, and return one row per horizon and week.

    Each month has its own Lasso model and encoders, fitted on cohorts that were mature by then. They are published
    to the horizon's registry and reloaded for scoring. Per-account forecasts are written to
    `output_path/predictions` and the CSV report to `output_path/weekly`. The cohort table's `last_refresh_date`
    determines which weeks have a forecast error reported.
    """
    if not {label_for_horizon(horizon) for horizon in horizons}:
        raise ValueError("name at least one horizon")

    def forecast_horizon(horizon: int) -> DataFrame:
        calendar = BacktestCalendar(weeks, horizon)
        registry = ModelRegistry(spark, registry_path, horizon)
        cohorts = read_cohorts(spark, cohorts_path, calendar.all_days)
        training_samples = get_backtest_training_rows(cohorts, calendar)
        encoders = CategoryEncoders.fit(training_samples, MODEL_MONTH)
        fits = fit_lassos(
            encoders.training_matrix(training_samples), MODEL_MONTH, alpha
        )
        version_numbers = registry.publish_monthly(
            {month: fit.model for month, fit in fits.items()}, encoders
        )

        path = f"{output_path}/predictions/horizon={horizon}"
        _predict(
            get_backtest_test_rows(cohorts, calendar), registry, version_numbers
        ).select(*_PREDICTION_COLUMNS).write.parquet(path)
        return horizon_report(
            spark.read.parquet(path), cohorts, calendar, last_refresh_date
        )

    reports = run_concurrently(spark, forecast_horizon, sorted(set(horizons)))
    return write_report(
        union_results(reports), f"{output_path}/weekly", ["horizon", "week_start"]
    )


def _predict(
    samples: DataFrame, registry: ModelRegistry, version_numbers: Sequence[int]
) -> DataFrame:
    """Score each row with its month's saved model among `version_numbers`; the prediction is null if there is none."""
    versions = [
        version
        for version in registry.monthly_versions()
        if version.number in version_numbers
    ]
    with_version = samples.select(
        "*",
        lookup_model_version(
            MODEL_MONTH, {version.pred_month: version.number for version in versions}
        ),
    )
    models = {version.number: version.model for version in versions}
    return predict_by(
        registry.encoders(versions).matrix(with_version), MODEL_VERSION, models
    )
