"""Queries for revenue forecasts, using the production models saved alongside the tables in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from playerworth.operators import forecasts
from playerworth.plans.horizons import forecast_horizons
from playerworth.plans.scoring import export_predictions, score_stored_cohorts
from playerworth.queries.settings import COHORT_REFRESH_DATE, FORECAST_DATES, TEST_DATES
from playerworth.schemas import HORIZONS, MARKETING_COSTS_SCHEMA
from playerworth.session import new_scratch_dir
from playerworth.sources.tables import DataPaths, read_table


def rolling_monthly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored account with its registration month's model, and export the predictions as CSV."""
    return export_predictions(
        spark,
        DataPaths(data_dir).cohorts,
        data_dir,
        new_scratch_dir(spark, "predictions"),
    )


def weekly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 180-day revenue per weekly cohort, with the forecast error for mature cohorts."""
    return forecasts.compute_weekly_forecast(
        _load_scored_cohorts(spark, data_dir), COHORT_REFRESH_DATE
    )


def horizon_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish new monthly models and return weekly 60, 90, 120 and 180-day revenue forecasts with their errors."""
    cohorts_path = DataPaths(data_dir).cohorts
    output = new_scratch_dir(spark, "horizons")
    return forecast_horizons(
        spark,
        cohorts_path,
        f"{output}/models",
        output,
        HORIZONS,
        FORECAST_DATES,
        COHORT_REFRESH_DATE,
    )


def marketing_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast revenue with marketing cost per week and channel."""
    costs = read_table(
        spark, DataPaths(data_dir).marketing_costs, MARKETING_COSTS_SCHEMA
    )
    return forecasts.compute_marketing_payback(
        _load_scored_cohorts(spark, data_dir), costs, TEST_DATES.start
    )


def prediction_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration and lift by prediction decile for each production model's mature accounts."""
    mature_scores = _load_scored_cohorts(spark, data_dir).filter(
        f"register_date_utc8 <= DATE '{TEST_DATES.end}'"
    )
    return forecasts.compute_prediction_deciles(mature_scores)


def top_predicted_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 100 new players by predicted revenue."""
    return forecasts.top_players(_load_scored_cohorts(spark, data_dir))


def forecast_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each weekly forecast into per-feature contributions."""
    return forecasts.compute_forecast_contributions(
        *score_stored_cohorts(spark, DataPaths(data_dir).cohorts, data_dir)
    )


def _load_scored_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = score_stored_cohorts(spark, DataPaths(data_dir).cohorts, data_dir)
    return scored
