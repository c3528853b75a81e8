"""Queries for player churn."""

from pyspark.sql import DataFrame, SparkSession

from playerworth.dates import DateRange
from playerworth.operators import churn, daily, snapshots
from playerworth.operators.accounts import account_profiles
from playerworth.plans.churn import (
    compute_snapshots,
    predict_churn,
    score_churn_risk,
    store_snapshots,
    train_churn_model,
)
from playerworth.queries.inputs import load_events, load_users
from playerworth.queries.settings import (
    CHURN_BACKFILL_DATES,
    CHURN_TRAINED_THROUGH,
    LOGGED_DATES,
    RUN_DATE,
    SNAPSHOT_DATES,
    TRAILING_DATES,
)
from playerworth.session import new_scratch_dir
from playerworth.sources.tables import DataPaths


def churn_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store 21-day behaviour snapshots with a churn label, and return them with one array per metric."""
    paths = DataPaths(data_dir)
    table_path = new_scratch_dir(spark, "snapshots")
    table = store_snapshots(
        spark,
        paths.events,
        paths.users,
        table_path,
        SNAPSHOT_DATES.start,
        SNAPSHOT_DATES.end,
    )
    return snapshots.to_series_arrays(table.read())


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn label per established player and date; it is null until the outcome is known."""
    events, profiles = _load_events_and_profiles(spark, data_dir)
    return churn.churn_labels(
        daily.compute_daily_online_time(events), profiles, LOGGED_DATES.end
    )


def churn_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily churn rate by install platform, with the recent revenue from churned players."""
    events, profiles = _load_events_and_profiles(spark, data_dir)
    return churn.churn_rate_by_channel(
        daily.aggregate_days(events, ["online_time", "paid"]),
        profiles,
        LOGGED_DATES.end,
    )


def trailing_week_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity trends for recently active players over the three weeks before each date."""
    return snapshots.compute_trailing_weekly_activity(
        load_events(spark, data_dir), TRAILING_DATES
    )


def churn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each established player's churn probability with a model trained on earlier snapshots."""
    paths = DataPaths(data_dir)
    snapshot_history = compute_snapshots(
        spark, paths.events, paths.users, SNAPSHOT_DATES
    )
    return predict_churn(
        snapshot_history, CHURN_TRAINED_THROUGH, new_scratch_dir(spark, "churn-model")
    )


def churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the churn model, then write ranked risk scores for the previous month and the run date."""
    paths = DataPaths(data_dir)
    output = new_scratch_dir(spark, "churn")
    training_dates = DateRange(SNAPSHOT_DATES.start, CHURN_TRAINED_THROUGH)
    train_churn_model(
        compute_snapshots(spark, paths.events, paths.users, training_dates),
        f"{output}/model",
    )
    for scoring_dates in (CHURN_BACKFILL_DATES, RUN_DATE):
        table = score_churn_risk(
            spark,
            paths.events,
            paths.users,
            f"{output}/model",
            f"{output}/risk",
            scoring_dates,
            LOGGED_DATES.end,
        )
    return table.read()


def _load_events_and_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_events(spark, data_dir), account_profiles(load_users(spark, data_dir))
