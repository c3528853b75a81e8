"""Ad spend break-even analysis by registration week and channel, based on actual payments."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerworth.dates import REVENUE_DAYS, DateRange
from playerworth.functions.calendar import life_day, week_start, in_date_range
from playerworth.functions.columns import to_aliased_columns, fill_missing_category
from playerworth.functions.events import IS_PAYMENT
from playerworth.operators.accounts import account_profiles
from playerworth.operators.daily import aggregate_days
from playerworth.operators.forecasts import get_weekly_costs
from playerworth.operators.merging import union_results
from playerworth.operators.scans import filter_events_by_date_range
from playerworth.rules import DEFAULT_RULES, GameRules
from playerworth.session import materialize

_COHORT_KEYS = ("week_start", "channel")


def compute_break_even(
    events: DataFrame,
    users: DataFrame,
    costs: DataFrame,
    week_range: DateRange,
    run_date: date,
    rules: GameRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute cost, 180-day cohort revenue and break-even date per channel and week start (Monday) in `week_range`.

    `status` is `no_cost`, `paid_back`, `missed` once every player's 180-day horizon has ended, or otherwise `open`.
    Payments are pre-aggregated by cohort and day, so the running total reads one row per day regardless of cohort size.
    """
    accounts = materialize(
        account_profiles(users, rules)
        .select(
            "account_id",
            "create_date",
            week_start("register_date_utc8").alias("week_start"),
            F.expr(f"{fill_missing_category('channel')} AS channel"),
        )
        .filter(in_date_range("week_start", week_range))
    )
    # Start one day early: weeks use calendar dates, and a registration's game day can be the previous date.
    event_range = DateRange(week_range.start - timedelta(1), run_date - timedelta(1))
    daily_revenue = (
        aggregate_days(
            filter_events_by_date_range(events.filter(IS_PAYMENT), event_range, rules),
            ["paid"],
            rules,
        )
        .join(accounts, "account_id")
        .filter(life_day(registered="create_date").between(1, REVENUE_DAYS))
        .groupBy(*_COHORT_KEYS, "real_date")
        .agg(F.sum("paid").alias("paid"))
    )
    cohort_sizes = accounts.groupBy(*_COHORT_KEYS).agg(F.count("*").alias("accounts"))
    cohort_costs = (
        get_weekly_costs(costs, week_range.start)
        .groupBy(*_COHORT_KEYS)
        .agg(F.sum("cost_amount").alias("cost"))
    )

    cohort_window = Window.partitionBy(*_COHORT_KEYS)
    agg_exprs = {
        "accounts": "coalesce(sum(accounts), 0)",
        "cost": "CAST(coalesce(max(cost), 0) AS DECIMAL(22, 2))",
        "revenue": "CAST(coalesce(sum(paid), 0) AS DECIMAL(30, 6))",
        "break_even_date": "min(real_date) FILTER (WHERE cost > 0 AND earned >= cost)",
    }
    status_sql = f"""
        CASE
            WHEN cost <= 0 THEN 'no_cost'
            WHEN break_even_date IS NOT NULL THEN 'paid_back'
            WHEN date_add(week_start, {6 + REVENUE_DAYS}) <= DATE '{run_date}' THEN 'missed'
            ELSE 'open'
        END
    """
    return (
        union_results(
            [
                daily_revenue,
                cohort_sizes,
                cohort_costs.filter(in_date_range("week_start", week_range)),
            ]
        )
        .withColumns(
            {
                "cost": F.max("cost").over(cohort_window),
                "earned": F.sum("paid").over(cohort_window.orderBy("real_date")),
            }
        )
        .groupBy(*_COHORT_KEYS)
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr(
            "*",
            "datediff(break_even_date, week_start) AS days_to_break_even",
            f"{status_sql} AS status",
        )
    )
