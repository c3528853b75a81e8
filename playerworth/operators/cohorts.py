"""Build the cohort table: one row per new player, with first-week features and revenue labels."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerworth.dates import FIRST_WEEK_DAYS, REVENUE_DAYS, DateRange
from playerworth.functions.calendar import game_day, life_day
from playerworth.functions.columns import to_aliased_columns
from playerworth.functions.events import IS_PAYMENT
from playerworth.operators import daily
from playerworth.operators.accounts import get_registrations
from playerworth.operators.first_week import ALL_GAMEPLAY, FeatureFamily
from playerworth.operators.joins import apply_bloom_filter
from playerworth.operators.merging import keep_last
from playerworth.operators.scans import filter_events_by_date_range
from playerworth.rules import DEFAULT_RULES, GameRules
from playerworth.schemas import HORIZONS, LABELS, NUMERIC_FEATURES, PROFILE_COLUMNS
from playerworth.session import materialize

_FIRST_WEEK_PAYMENT_FILTER = (
    f"FILTER (WHERE payments > 0 AND life_day <= {FIRST_WEEK_DAYS})"
)
_PAYMENT_FEATURES = {
    "pay_count_7days": f"coalesce(sum(payments) {_FIRST_WEEK_PAYMENT_FILTER}, 0)",
    "pay_amount_7days": f"double(coalesce(sum(paid) {_FIRST_WEEK_PAYMENT_FILTER}, 0))",
    "pay_amount_avg": f"double(sum(paid) {_FIRST_WEEK_PAYMENT_FILTER}) / sum(payments) {_FIRST_WEEK_PAYMENT_FILTER}",
    "first_pay_amount": f"min_by(first_amount, life_day) {_FIRST_WEEK_PAYMENT_FILTER}",
    "first_pay_day": f"min(life_day) {_FIRST_WEEK_PAYMENT_FILTER}",
}


def compute_first_week_features(
    events: DataFrame,
    users: DataFrame,
    registration_range: DateRange,
    family: FeatureFamily,
    rules: GameRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute a family of first-week features for all accounts registered in the range, including inactive ones."""
    accounts = get_registrations(users, registration_range, rules).select(
        "account_id", "register_date"
    )
    daily_df = _aggregate_daily_gameplay(events, registration_range, family, rules)
    return _aggregate_to_horizon(accounts, daily_df, family.features).drop(
        "register_date"
    )


def compute_first_week_payments(
    events: DataFrame,
    users: DataFrame,
    registration_range: DateRange,
    rules: GameRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each account's first-week payment count, sum and mean, and its first payment's amount and day."""
    accounts = get_registrations(users, registration_range, rules).select(
        "account_id", "register_date"
    )
    daily_df = _aggregate_daily_payments(
        events, registration_range, FIRST_WEEK_DAYS, rules
    )
    return _aggregate_to_horizon(accounts, daily_df, _PAYMENT_FEATURES).drop(
        "register_date"
    )


def compute_revenue_horizons(
    events: DataFrame,
    users: DataFrame,
    registration_range: DateRange,
    run_date: date,
    rules: GameRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute revenue per account and horizon before `run_date`. Totals are partial until the account is `mature`."""
    accounts = get_registrations(users, registration_range, rules).select(
        "account_id", "register_date"
    )
    daily_df = _aggregate_daily_payments(
        events, registration_range, REVENUE_DAYS, rules
    )
    return _aggregate_to_horizon(
        accounts, daily_df, _revenue_label_exprs(run_date)
    ).selectExpr(
        "*",
        f"datediff(DATE '{run_date}', register_date) AS observed_days",
        f"observed_days >= {REVENUE_DAYS} AS mature",
    )


def build_cohort_rows(
    events: DataFrame,
    users: DataFrame,
    registration_range: DateRange,
    run_date: date,
    rules: GameRules = DEFAULT_RULES,
) -> DataFrame:
    """Build cohort table rows, with all features and labels, for the accounts registered in the range."""
    accounts = materialize(
        get_registrations(users, registration_range, rules).select(*PROFILE_COLUMNS)
    )
    daily_df = _aggregate_daily_gameplay(
        _prefilter_first_week_events(events, accounts, rules),
        registration_range,
        ALL_GAMEPLAY,
        rules,
    ).unionByName(
        _aggregate_daily_payments(events, registration_range, REVENUE_DAYS, rules),
        allowMissingColumns=True,
    )
    agg_exprs = {
        "day": "dayofmonth(register_date)",
        **ALL_GAMEPLAY.features,
        **_PAYMENT_FEATURES,
        **_revenue_label_exprs(run_date),
    }
    numeric_exprs = {
        name: f"double({agg_exprs[name]})" for name in NUMERIC_FEATURES + LABELS
    }
    return _aggregate_to_horizon(accounts, daily_df, numeric_exprs)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate cohort updates by account, keeping the highest `update_id`, and replace NaN with null."""
    latest_df = keep_last(
        updates.filter("account_id IS NOT NULL"), ["account_id"], ["update_id"]
    )
    numeric_exprs = [
        f"nanvl({name}, NULL) AS {name}" for name in NUMERIC_FEATURES + LABELS
    ]
    return latest_df.selectExpr(*PROFILE_COLUMNS, *numeric_exprs, "update_id")


def _prefilter_first_week_events(
    events: DataFrame, accounts: DataFrame, rules: GameRules
) -> DataFrame:
    """Bloom-filter events to roughly these accounts' first weeks at scan time, before building wide daily rows."""
    first_week_dates = F.array(
        *(F.date_add("register_date", offset) for offset in range(FIRST_WEEK_DAYS))
    )
    keys_df = accounts.select(
        "account_id", F.explode(first_week_dates).alias("real_date")
    )
    dated_events = events.withColumn("real_date", game_day("event_time", rules))
    return apply_bloom_filter(dated_events, keys_df, daily.DAY_KEYS).drop("real_date")


def _aggregate_daily_gameplay(
    events: DataFrame,
    registration_range: DateRange,
    family: FeatureFamily,
    rules: GameRules,
) -> DataFrame:
    filtered_events = filter_events_by_date_range(
        events, registration_range.widened(after=FIRST_WEEK_DAYS - 1), rules
    )
    daily_df = daily.aggregate_days(filtered_events, family.metrics, rules)
    return daily_df.withColumn("horizon", F.lit(FIRST_WEEK_DAYS))


def _aggregate_daily_payments(
    events: DataFrame, registration_range: DateRange, horizon: int, rules: GameRules
) -> DataFrame:
    payments = filter_events_by_date_range(
        events.filter(IS_PAYMENT), registration_range.widened(after=horizon - 1), rules
    )
    agg_exprs = {
        "payments": "count(*)",
        "paid": "sum(pay_amount)",
        "first_amount": "double(min(struct(event_time, pay_amount)).pay_amount)",
    }
    return (
        daily.group_by_account_day(payments, rules)
        .agg(*to_aliased_columns(agg_exprs))
        .withColumn("horizon", F.lit(horizon))
    )


def _revenue_label_exprs(run_date: date) -> dict[str, str]:
    filter_prefix = f"real_date < DATE '{run_date}' AND life_day"
    return {
        label: f"double(coalesce(sum(paid) FILTER (WHERE {filter_prefix} <= {horizon}), 0))"
        for label, horizon in zip(LABELS, HORIZONS)
    }


def _aggregate_to_horizon(
    accounts: DataFrame, daily_df: DataFrame, agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate each account's daily rows whose `life_day` is between 1 and the row's `horizon`."""
    daily_df = daily_df.withColumnRenamed("account_id", "player")
    join_condition = F.expr("account_id = player") & life_day().between(
        1, F.col("horizon")
    )
    joined_df = accounts.join(daily_df, join_condition, "left").withColumn(
        "life_day", life_day()
    )
    return joined_df.groupBy(*accounts.columns).agg(*to_aliased_columns(agg_exprs))
