"""Queries for new-player cohorts: first-week features, revenue and the cohort table."""

from pyspark.sql import DataFrame, SparkSession

from playerworth.functions.features import pack_numeric_features
from playerworth.operators import cohorts, first_week, monitoring
from playerworth.operators.break_even import compute_break_even
from playerworth.operators.experiments import compute_holdout_effects
from playerworth.operators.impact import compute_change_impact
from playerworth.plans.cohorts import (
    import_cohorts,
    merge_cohort_updates,
    refresh_cohorts,
)
from playerworth.queries.inputs import load_cohorts, load_events, load_users
from playerworth.queries.settings import (
    LOGGED_DATES,
    LOGGED_WEEKS,
    OPERATIONS_CHANGE_DATE,
    REGISTRATION_DATES,
    RUN_DATE,
)
from playerworth.schemas import (
    CHANGE_AUDIENCE_SCHEMA,
    MARKETING_COSTS_SCHEMA,
    OPERATION_CHANGES_SCHEMA,
)
from playerworth.session import new_scratch_dir
from playerworth.sources.tables import (
    DataPaths,
    open_cohort_table,
    read_cohorts,
    read_table,
)


def first_week_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each new player's first-week payments."""
    return cohorts.compute_first_week_payments(
        *_load_events_and_users(spark, data_dir), REGISTRATION_DATES
    )


def first_week_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each new player's first-week ad views, clicks and ad revenue."""
    return _compute_family_features(spark, data_dir, first_week.ADS)


def first_week_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new player's daily login flag and online minutes for their first week."""
    return _compute_family_features(spark, data_dir, first_week.ACTIVITY)


def first_week_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new player's first-week trends in activity and spending."""
    return _compute_family_features(spark, data_dir, first_week.TRENDS)


def first_week_level_and_hour_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new player's first-week trends in level and first login hour."""
    return _compute_family_features(spark, data_dir, first_week.LEVEL_AND_HOUR_TRENDS)


def first_week_battles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each new player's first-week matches, overall and against human opponents."""
    return _compute_family_features(spark, data_dir, first_week.BATTLES)


def first_week_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each new player's first-week diamond spending by purpose, with totals for both currencies."""
    return _compute_family_features(spark, data_dir, first_week.CURRENCY)


def first_week_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each new player's first-week quests, talent upgrades and training level."""
    return _compute_family_features(spark, data_dir, first_week.PROGRESS)


def revenue_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's cumulative revenue at 60, 90, 120 and 180 days (partial until the horizon has passed)."""
    return cohorts.compute_revenue_horizons(
        *_load_events_and_users(spark, data_dir), REGISTRATION_DATES, RUN_DATE
    )


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for each weekly cohort by days since registration."""
    return monitoring.compute_revenue_curve(
        *_load_events_and_users(spark, data_dir), LOGGED_WEEKS.start, LOGGED_DATES.end
    )


def approx_payer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payer revenue quantiles per registration month and channel."""
    return monitoring.compute_payer_quantiles(load_cohorts(spark, data_dir))


def operations_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the impact of a game operations change on spending by new and established players."""
    history = load_cohorts(spark, data_dir)
    return compute_change_impact(
        *_load_events_and_users(spark, data_dir),
        history,
        OPERATIONS_CHANGE_DATE,
        LOGGED_DATES,
    )


def change_holdout_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spending between the treatment and holdout groups of each logged change."""
    paths = DataPaths(data_dir)
    changes = read_table(spark, paths.operation_changes, OPERATION_CHANGES_SCHEMA)
    audience = read_table(spark, paths.change_audience, CHANGE_AUDIENCE_SCHEMA)
    return compute_holdout_effects(
        load_events(spark, data_dir), changes, audience, LOGGED_DATES
    )


def marketing_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day on which actual revenue covered the marketing cost of each weekly cohort and channel."""
    costs = read_table(
        spark, DataPaths(data_dir).marketing_costs, MARKETING_COSTS_SCHEMA
    )
    return compute_break_even(
        *_load_events_and_users(spark, data_dir), costs, LOGGED_WEEKS, RUN_DATE
    )


def cohort_table_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new cohort table from raw events, for all registrations that the log covers."""
    paths = DataPaths(data_dir)
    table_path = new_scratch_dir(spark, "cohorts")
    refresh_cohorts(
        spark, paths.events, paths.users, table_path, RUN_DATE, REGISTRATION_DATES
    )
    return pack_numeric_features(
        open_cohort_table(spark, table_path).read().drop("update_id")
    )


def cohort_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute cohorts with incomplete revenue and upsert them into a copy of the cohort table."""
    paths = DataPaths(data_dir)
    table = import_cohorts(spark, paths.cohorts, new_scratch_dir(spark, "cohorts"))
    refresh_cohorts(spark, paths.events, paths.users, table.path, RUN_DATE)
    return pack_numeric_features(read_cohorts(spark, table.path))


def cohort_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming cohort updates into a copy of the cohort table."""
    paths = DataPaths(data_dir)
    output = new_scratch_dir(spark, "cohorts")
    table = import_cohorts(spark, paths.cohorts, f"{output}/table")
    merge_cohort_updates(
        spark, paths.cohort_updates, table.path, f"{output}/quarantine"
    )
    return pack_numeric_features(read_cohorts(spark, table.path))


def _load_events_and_users(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_events(spark, data_dir), load_users(spark, data_dir)


def _compute_family_features(
    spark: SparkSession, data_dir: str, family: first_week.FeatureFamily
) -> DataFrame:
    return cohorts.compute_first_week_features(
        *_load_events_and_users(spark, data_dir), REGISTRATION_DATES, family
    )
