"""Estimate the impact of a game operations change on player spending.

The change applies to all players at once, so there is no control group and a pre/post comparison is used:

* New players: first-week revenue of players who registered after the change versus those whose first week
  ended before it. The same two windows 52 weeks earlier provide the seasonal adjustment.
* Established players: post-change revenue of players active in the window before the change versus the
  same metric one window earlier, so both periods include normal churn.

The estimate is confounded by anything else that happened on the same date.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerworth.dates import FIRST_WEEK_DAYS, DateRange
from playerworth.functions.calendar import life_day, in_date_range
from playerworth.functions.columns import (
    to_aliased_columns,
    fill_missing_category,
    fill_zero,
)
from playerworth.operators.accounts import account_profiles
from playerworth.operators.daily import aggregate_days
from playerworth.operators.scans import filter_events_by_date_range
from playerworth.rules import DEFAULT_RULES, GameRules

# Spending is too skewed for a normal-approximation confidence interval below this sample size.
MIN_PLAYERS = 30
Z_95 = 1.96

_YEAR = timedelta(weeks=52)


def compute_change_impact(
    events: DataFrame,
    users: DataFrame,
    cohorts: DataFrame,
    change_date: date,
    observed_range: DateRange,
    window_days: int = 28,
    rules: GameRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the change in revenue per player by population and channel, with a 95% confidence interval and verdict.

    Rows with `all_channels` set have a null channel and cover a whole population. Raises `ValueError` if the
    comparison needs dates outside `observed_range`, since missing days would be treated as zero spend.
    """
    analysis_range = _analysis_date_range(change_date, window_days)
    if (
        analysis_range.start < observed_range.start
        or analysis_range.end > observed_range.end
    ):
        raise ValueError(
            f"a change on {change_date} is judged on the days from {analysis_range}, but the log covers {observed_range}"
        )
    players = _aggregate_player_revenue(
        events, users, change_date, window_days, rules
    ).unionByName(_get_prior_year_players(cohorts, change_date, window_days))
    # Some established players appear in both periods, and their covariance narrows the confidence interval.
    variance = (
        "try_divide(var_samp(before), count(before)) + try_divide(var_samp(after), count(after))"
        " - coalesce(2 * covar_samp(before, after) * count(before + after) / count(before) / count(after), 0)"
    )
    period_exprs = {
        "players_before": "count(before)",
        "players_after": "count(after)",
        "revenue_before": "avg(before)",
        "revenue_after": "avg(after)",
    }
    comparisons = (
        players.filter("coalesce(before, after) IS NOT NULL")
        .withColumn(
            "channel",
            F.expr(f"explode(array({fill_missing_category('channel')}, NULL))"),
        )
        .groupBy("population", "channel", "seasonal")
        .agg(*to_aliased_columns({**period_exprs, "variance": variance}))
    )
    effect_exprs = {
        **{name: f"max({name}) FILTER (WHERE NOT seasonal)" for name in period_exprs},
        "seasonal_change": "max(revenue_after - revenue_before) FILTER (WHERE seasonal AND variance >= 0)",
        "std_error": "IF(count_if(NOT seasonal AND variance >= 0) = 1, sqrt(sum(variance)), NULL)",
    }
    verdict = f"""
        CASE
            WHEN least(players_before, players_after) < {MIN_PLAYERS} THEN 'too_few_players'
            WHEN effect_low > 0 THEN 'raised'
            WHEN effect_high < 0 THEN 'lowered'
            ELSE 'no_clear_change'
        END
    """
    return (
        comparisons.groupBy(
            "population", F.expr("channel IS NULL AS all_channels"), "channel"
        )
        .agg(*to_aliased_columns(effect_exprs))
        .filter("players_before IS NOT NULL")
        .selectExpr(
            f"DATE '{change_date}' AS change_date",
            "*",
            "revenue_after - revenue_before - coalesce(seasonal_change, 0) AS effect",
            f"effect - {Z_95} * std_error AS effect_low",
            f"effect + {Z_95} * std_error AS effect_high",
            f"{verdict} AS verdict",
        )
    )


def _analysis_date_range(change_date: date, window_days: int) -> DateRange:
    return DateRange(change_date, change_date).widened(
        2 * window_days, window_days + FIRST_WEEK_DAYS - 2
    )


def _before_after_revenue_sql(
    change_date: date, window_days: int, revenue_sql: str
) -> tuple[str, str]:
    """Build SQL for a new player's pre-change and post-change revenue, each null if the player is not in that cohort."""
    days_since_change = f"datediff(register_date, DATE '{change_date}')"
    return (
        f"IF({days_since_change} + {FIRST_WEEK_DAYS - 1} BETWEEN -{window_days} AND -1, {revenue_sql}, NULL)",
        f"IF({days_since_change} BETWEEN 0 AND {window_days - 1}, {revenue_sql}, NULL)",
    )


def _aggregate_player_revenue(
    events: DataFrame,
    users: DataFrame,
    change_date: date,
    window_days: int,
    rules: GameRules,
) -> DataFrame:
    analysis_range = _analysis_date_range(change_date, window_days)
    daily_metrics = aggregate_days(
        filter_events_by_date_range(events, analysis_range, rules),
        ["online_time", "paid"],
        rules,
    )
    profiles = account_profiles(users, rules).selectExpr(
        "account_id", "create_date AS register_date", "channel"
    )

    def established_revenue_sql(window_index: int) -> str:
        """Build SQL for a player's revenue in a window, if established at its start and active in the previous one."""
        account_age = f"datediff(DATE '{change_date + timedelta(window_index * window_days)}', register_date)"
        was_active = (
            f"count(online_time) FILTER (WHERE window = {window_index - 1}) > 0"
        )
        revenue = (
            f"double(coalesce(sum(paid) FILTER (WHERE window = {window_index}), 0))"
        )
        return f"IF({account_age} >= {rules.established_days} AND {was_active}, {revenue}, NULL)"

    first_week_revenue = f"double(coalesce(sum(paid) FILTER (WHERE life_day BETWEEN 1 AND {FIRST_WEEK_DAYS}), 0))"
    window_col = F.expr(
        f"floor(datediff(real_date, DATE '{change_date}') / {window_days})"
    )
    before, after = _before_after_revenue_sql(change_date, window_days, "first_week")
    return (
        profiles.join(daily_metrics, "account_id", "left")
        .withColumns({"life_day": life_day(), "window": window_col})
        .groupBy(*profiles.columns)
        .agg(
            *to_aliased_columns(
                {
                    "first_week": first_week_revenue,
                    "earlier": established_revenue_sql(-1),
                    "later": established_revenue_sql(0),
                }
            )
        )
        .selectExpr(
            f"stack(2, 'new', {before}, {after}, 'established', earlier, later) AS (population, before, after)",
            "channel",
            "FALSE AS seasonal",
        )
    )


def _get_prior_year_players(
    cohorts: DataFrame, change_date: date, window_days: int
) -> DataFrame:
    prior_year_date = change_date - _YEAR
    registration_range = DateRange(prior_year_date, prior_year_date).widened(
        window_days + FIRST_WEEK_DAYS, window_days
    )
    before, after = _before_after_revenue_sql(
        prior_year_date, window_days, fill_zero("pay_amount_7days")
    )
    return cohorts.filter(
        in_date_range("register_date", registration_range)
    ).selectExpr(
        "'new' AS population",
        f"{before} AS before",
        f"{after} AS after",
        "channel",
        "TRUE AS seasonal",
    )
