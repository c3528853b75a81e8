"""Churn eligibility, labels and rates.

A player is eligible on date T if the account meets the minimum age and was active on T-1. They have churned
(`lost`) if they have no session in the absence window after T. Day T counts as neither history nor a return.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playerworth.functions.columns import to_aliased_columns
from playerworth.rules import DEFAULT_RULES, GameRules

LOOKBACK_DAYS = 21


def day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-account window from `start_offset` to `end_offset` days relative to the current row."""
    return (
        Window.partitionBy("account_id")
        .orderBy("day_number")
        .rangeBetween(start_offset, end_offset)
    )


def add_day_number(daily_df: DataFrame) -> DataFrame:
    """Add the `day_number` column that `day_range_window` orders by."""
    return daily_df.withColumn("day_number", F.unix_date("real_date"))


def add_churn_labels(
    daily_df: DataFrame,
    observed_through: date | None,
    rules: GameRules,
    **extra_cols: Column,
) -> DataFrame:
    """Add `date` (the following day) and `lost` (whether the player churned after that date) to each row.

    `daily_df` has one row per account-day, with a null `online_time` if there was no session. Days after
    `observed_through` are excluded, and the label is null if the player has not returned but the absence
    window is still open. `extra_cols` are additional window columns computed in the same pass.
    """
    churn_label = (
        F.count("online_time").over(day_range_window(2, rules.absence_days + 1)) == 0
    ).cast("int")
    if observed_through is not None:
        daily_df = daily_df.filter(f"real_date <= DATE '{observed_through}'")
        is_window_complete = F.expr(
            f"datediff(DATE '{observed_through}', real_date) > {rules.absence_days}"
        )
        churn_label = F.when((churn_label == 0) | is_window_complete, churn_label)
    return add_day_number(daily_df).withColumns(
        {"date": F.date_add("real_date", 1), "lost": churn_label, **extra_cols}
    )


def is_churn_eligible(rules: GameRules) -> Column:
    """Return a predicate for active players who meet the minimum account age. Requires labelled rows with `create_date`."""
    return F.expr(
        f"online_time > 0 AND datediff(date, create_date) >= {rules.established_days}"
    )


def churn_labels(
    daily_df: DataFrame,
    profiles: DataFrame,
    observed_through: date,
    rules: GameRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the churn label for each eligible player and date, or null if the outcome is not yet known."""
    labelled_df = _label_observed_days(daily_df, profiles, observed_through, rules)
    return labelled_df.select("account_id", "date", "create_days", "lost")


def compute_churn_alerts(
    daily_df: DataFrame,
    profiles: DataFrame,
    observed_through: date,
    rules: GameRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the players and dates with confirmed churn, with their online minutes on the previous day."""
    churned_df = _label_observed_days(
        daily_df, profiles, observed_through, rules
    ).filter("lost = 1")
    return churned_df.selectExpr(
        "account_id", "date", "create_days", "online_time AS last_minutes"
    )


def churn_rate_by_channel(
    daily_df: DataFrame,
    profiles: DataFrame,
    observed_through: date,
    rules: GameRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the churn rate and recent revenue (total and from churned players) per date and channel flag.

    `daily_df` must contain `paid` and `online_time`. Players whose label is not yet known are excluded.
    """
    recent_revenue = F.sum("paid").over(day_range_window(1 - LOOKBACK_DAYS, 0))
    labelled_df = _label_observed_days(
        daily_df, profiles, observed_through, rules, recently_paid=recent_revenue
    )
    agg_exprs = {
        "players": "count(*)",
        "lost_players": "sum(lost)",
        "churn_rate": "avg(lost)",
        "recent_revenue": "double(coalesce(sum(recently_paid), 0))",
        "lost_revenue": "double(coalesce(sum(recently_paid) FILTER (WHERE lost = 1), 0))",
    }
    return (
        labelled_df.filter("lost IS NOT NULL")
        .groupBy("date", "initial_channel")
        .agg(*to_aliased_columns(agg_exprs))
    )


def _label_observed_days(
    daily_df: DataFrame,
    profiles: DataFrame,
    observed_through: date,
    rules: GameRules,
    **extra_cols: Column,
) -> DataFrame:
    return (
        add_churn_labels(daily_df, observed_through, rules, **extra_cols)
        .join(
            profiles.select("account_id", "create_date", "initial_channel"),
            "account_id",
        )
        .filter(is_churn_eligible(rules))
        .withColumn("create_days", F.datediff("date", "create_date"))
    )
