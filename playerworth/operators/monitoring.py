"""Dashboard metrics for the whole player base. Partial aggregation and sketches keep large groups cheap to compute."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerworth.dates import REVENUE_DAYS, DateRange
from playerworth.functions.calendar import (
    game_day,
    life_day,
    week_start,
    in_date_range,
    year_month,
)
from playerworth.functions.columns import to_aliased_columns, fill_missing_category
from playerworth.functions.events import IS_ATTRIBUTABLE, IS_SESSION
from playerworth.operators.accounts import get_registrations
from playerworth.operators.daily import aggregate_days
from playerworth.operators.samples import prepare_samples
from playerworth.operators.scans import filter_events_by_date_range
from playerworth.rules import DEFAULT_RULES, GameRules
from playerworth.schemas import NUMERIC_FEATURES
from playerworth.session import materialize

ACTIVE_WINDOW_DAYS = (1, 7, 21)
LATE_THRESHOLD_HOURS = (2, 24, 72)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 HyperLogLog registers give a standard error of 0.8%; the quantiles' relative rank error is at most 1/5,000.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 5000


def estimate_active_players(
    events: DataFrame, rules: GameRules = DEFAULT_RULES
) -> DataFrame:
    """Count sessions per game day and estimate distinct players over the trailing 1, 7 and 21 days."""
    # Hash the IDs first because the sketch ignores empty strings, which must count as an account ID.
    sketch = f"hll_sketch_agg(xxhash64(account_id), {_SKETCH_BITS})"
    daily_sketches = (
        _sessions(events, rules)
        .groupBy("real_date")
        .agg(*to_aliased_columns({"sessions": "count(*)", "sketch": sketch}))
    )
    estimate_exprs = {
        f"active_{window_days}": f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {window_days}))"
        for window_days in ACTIVE_WINDOW_DAYS
    }
    return (
        daily_sketches.withColumn(
            "age", F.expr(f"explode(sequence(0, {max(ACTIVE_WINDOW_DAYS) - 1}))")
        )
        .groupBy(F.expr("date_add(real_date, age) AS real_date"))
        .agg(
            *to_aliased_columns(
                {"sessions": "sum(sessions) FILTER (WHERE age = 0)", **estimate_exprs}
            )
        )
        .filter("sessions IS NOT NULL")
    )


def compute_session_quantiles(
    events: DataFrame, rules: GameRules = DEFAULT_RULES
) -> DataFrame:
    """Compute weekly quantiles of uncapped session minutes and count the sessions that exceed the cap."""
    agg_exprs = {
        "sessions": "count(*)",
        "over_cap": f"count_if(online_time / 60 > {rules.session_cap_minutes})",
        **_quantile_exprs("online_time / 60"),
    }
    return (
        _sessions(events, rules)
        .groupBy(week_start("real_date").alias("week_start"))
        .agg(*to_aliased_columns(agg_exprs))
    )


def compute_payer_quantiles(cohorts: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 revenue per payer by registration month and channel."""
    payers = cohorts.filter(
        "register_date IS NOT NULL AND revenue_180 > 0 AND NOT isnan(revenue_180)"
    )
    grouped_payers = payers.groupBy(
        year_month("register_date").alias("register_month"),
        F.expr(f"{fill_missing_category('channel')} AS channel"),
    )
    return grouped_payers.agg(
        *to_aliased_columns(
            {
                "payers": "count(*)",
                "revenue": "sum(revenue_180)",
                **_quantile_exprs("revenue_180"),
            }
        )
    )


def compute_revenue_curve(
    events: DataFrame,
    users: DataFrame,
    first_week: date,
    observed_through: date,
    rules: GameRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute retention and revenue per weekly cohort for each life day that all its accounts have reached."""
    observed_range = DateRange(first_week, observed_through)
    accounts = materialize(
        get_registrations(users, observed_range, rules)
        .select(
            "account_id",
            "register_date",
            week_start("register_date").alias("week_start"),
        )
        .filter(f"week_start >= DATE '{first_week}'")
    )
    cohort_metrics = (
        aggregate_days(
            filter_events_by_date_range(events, observed_range, rules),
            ["login_counts", "paid"],
            rules,
        )
        .join(accounts, "account_id")
        .groupBy("week_start", life_day().alias("life_day"))
        .agg(
            *to_aliased_columns({"logins": "count(login_counts)", "paid": "sum(paid)"})
        )
    )
    max_life_day = f"least({REVENUE_DAYS}, datediff(DATE '{observed_through}', date_add(week_start, 6)) + 1)"
    cohort_spine = (
        accounts.groupBy("week_start")
        .agg(F.count("*").alias("accounts"))
        .filter(f"{max_life_day} >= 1")
        .withColumn("life_day", F.expr(f"explode(sequence(1, {max_life_day}))"))
    )
    cumulative_window = Window.partitionBy("week_start").orderBy("life_day")
    return (
        cohort_spine.join(cohort_metrics, ["week_start", "life_day"], "left")
        .withColumn("paid_so_far", F.sum("paid").over(cumulative_window))
        .selectExpr(
            "week_start",
            "life_day",
            "accounts",
            "coalesce(logins, 0) AS active",
            "active / accounts AS retention",
            "double(coalesce(paid, 0)) AS revenue",
            "double(coalesce(paid_so_far, 0)) AS cumulative_revenue",
            "cumulative_revenue / accounts AS ltv",
        )
    )


def compute_event_lateness(
    events: DataFrame, rules: GameRules = DEFAULT_RULES
) -> DataFrame:
    """Count late-arriving events and the earlier game days they affect, grouped by the game day they were received."""
    dated_events = events.filter("event_time IS NOT NULL").withColumns(
        {
            "received_date": game_day("received_time", rules),
            "real_date": game_day("event_time", rules),
        }
    )
    count_exprs = {
        "events": "count(*)",
        "from_the_future": "count_if(event_time > received_time)",
        **{
            f"over_{hours}_hours": f"count_if(event_time < received_time - INTERVAL {hours} HOURS)"
            for hours in LATE_THRESHOLD_HOURS
        },
    }
    total_exprs = {
        **{name: f"sum({name})" for name in count_exprs},
        "days_reopened": "count_if(real_date < received_date)",
    }
    daily_counts = dated_events.groupBy("received_date", "real_date").agg(
        *to_aliased_columns(count_exprs)
    )
    return daily_counts.groupBy("received_date").agg(*to_aliased_columns(total_exprs))


def compute_feature_drift(cohorts: DataFrame, training_window: DateRange) -> DataFrame:
    """Compute the drift in each numeric feature's mean for each registration month after the training window.

    `shift` is measured in training standard deviations and is null for features that were constant in training.
    """
    register_month = F.when(
        ~in_date_range("register_date_utc8", training_window),
        year_month("register_date_utc8"),
    )
    monthly_stats = (
        prepare_samples(
            cohorts.filter(f"register_date_utc8 >= DATE '{training_window.start}'")
        )
        .select(
            register_month.alias("register_month"),
            F.expr("posexplode_outer(numeric_features) AS (slot, value)"),
        )
        .groupBy("register_month", "slot")
        .agg(
            *to_aliased_columns(
                {
                    "accounts": "count(*)",
                    "mean": "avg(value)",
                    "stddev": "stddev_pop(value)",
                }
            )
        )
    )
    training_stats = {
        f"train_{name}": F.max(
            F.expr(f"IF(register_month IS NULL, {name}, NULL)")
        ).over(Window.partitionBy("slot"))
        for name in ("mean", "stddev")
    }
    return (
        monthly_stats.withColumns(training_stats)
        .filter("register_month IS NOT NULL")
        .selectExpr(
            "register_month",
            f"array({', '.join(map(repr, NUMERIC_FEATURES))})[slot] AS feature",
            "accounts",
            "mean",
            "train_mean",
            "try_divide(mean - train_mean, train_stddev) AS shift",
        )
    )


def _sessions(events: DataFrame, rules: GameRules) -> DataFrame:
    sessions = events.filter(f"{IS_ATTRIBUTABLE} AND {IS_SESSION}")
    return sessions.withColumn("real_date", game_day("event_time", rules))


def _quantile_exprs(value_sql: str) -> dict[str, str]:
    probabilities = ", ".join(f"{probability}D" for probability in QUANTILES.values())
    percentiles = (
        f"percentile_approx({value_sql}, array({probabilities}), {_QUANTILE_ACCURACY})"
    )
    return {name: f"{percentiles}[{index}]" for index, name in enumerate(QUANTILES)}
