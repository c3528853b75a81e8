"""Player behaviour features over the 21-day lookback window before a snapshot date.

Slot 1 is the oldest day in the window and slot 21 is the day before the snapshot date. Weeks 1 to 3 cover slots
1-7, 8-14 and 15-21.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerworth.dates import DateRange
from playerworth.functions.calendar import in_date_range
from playerworth.functions.columns import to_aliased_columns
from playerworth.operators import daily
from playerworth.operators.churn import (
    LOOKBACK_DAYS,
    day_range_window,
    is_churn_eligible,
    add_churn_labels,
)
from playerworth.operators.scans import filter_events_by_date_range
from playerworth.rules import DEFAULT_RULES, GameRules
from playerworth.schemas import DATE, DOUBLE, INT, LONG, STRING, columns
from playerworth.session import materialize

SLOTS = range(1, LOOKBACK_DAYS + 1)
WEEKS = range(1, LOOKBACK_DAYS // 7 + 1)

# Daily snapshot metrics, grouped by imputation strategy. A missing gap between matches is filled
# with that day's maximum gap, because 0 would imply the highest engagement.
ZERO_FILLED_METRICS = ("online_time", *daily.MATCH_TIMES, *daily.MATCH_COUNTS, "quest")
MAX_FILLED_METRICS = daily.MATCH_GAPS
UNFILLED_METRICS = ("first_hour", "level", "level_training")
WEEKLY_METRICS = (
    "login_counts",
    "development_talent",
    "iaa_daily_count",
    "diamond_consume",
    "login_days",
    "online_time",
    *daily.MATCH_GAPS,
)

# Maps each time series to its flattened column names.
SERIES_COLUMNS = {
    **{
        metric: [f"{metric}_{slot}" for slot in SLOTS]
        for metric in ZERO_FILLED_METRICS + MAX_FILLED_METRICS + UNFILLED_METRICS
    },
    **{
        f"{metric}_week": [f"{metric}_week_{week}" for week in WEEKS]
        for metric in WEEKLY_METRICS
    },
}

_SCALAR_COLUMN_TYPES = {
    "account_id": STRING,
    "date": DATE,
    "create_days": INT,
    "initial_channel": INT,
    "lost": INT,
}
_SERIES_TYPES = {
    "online_time": DOUBLE,
    "online_time_week": DOUBLE,
    **dict.fromkeys(UNFILLED_METRICS, INT),
}
SNAPSHOTS_SCHEMA = columns(
    **_SCALAR_COLUMN_TYPES,
    **{
        name: _SERIES_TYPES.get(series, LONG)
        for series, names in SERIES_COLUMNS.items()
        for name in names
    },
)


def required_date_range(
    dates: DateRange, rules: GameRules = DEFAULT_RULES
) -> DateRange:
    """Return the range of game days needed to compute features and labels for the snapshot dates."""
    return dates.widened(LOOKBACK_DAYS, rules.absence_days)


def build_behaviour_snapshots(
    daily_df: DataFrame,
    profiles: DataFrame,
    dates: DateRange,
    rules: GameRules = DEFAULT_RULES,
    observed_through: date | None = None,
) -> DataFrame:
    """Build one flat row per date and eligible player from `daily_metrics`, with 21-day history and a churn label.

    If `observed_through` (the last fully logged day) is set, labels not yet known by then are null. A single
    shuffle by account covers all dates, and lookback windows are sliced only for days that produce a snapshot.
    """
    histories = materialize(
        _build_account_histories(daily_df, profiles, dates, rules, observed_through)
    )
    lookback_expr = f"slice(calendar, greatest(place - {LOOKBACK_DAYS - 2}, 1), least(place + 1, {LOOKBACK_DAYS}))"
    eligible_indices_expr = (
        "filter(sequence(0, size(calendar) - 1), place -> calendar[place].assessed)"
    )
    eligible_days = histories.selectExpr(
        "*",
        f"explode(transform({eligible_indices_expr}, place -> {lookback_expr})) AS seen",
    ).selectExpr(
        "account_id",
        "initial_channel",
        "element_at(seen, -1).day_number AS day_number",
        "element_at(seen, -1).lost AS lost",
        "date_from_unix_date(day_number + 1) AS date",
        "datediff(date, create_date) AS create_days",
        "seen.day_number AS seen_days",
        "seen.values AS seen_values",
    )
    history_expr = (
        f"transform(sequence(day_number - {LOOKBACK_DAYS - 1}, day_number),"
        " wanted -> get(seen_values, int(array_position(seen_days, wanted)) - 1)) AS history"
    )
    # The broadcast side has at most one row of 21 entries per requested date.
    return (
        eligible_days.selectExpr(*_SCALAR_COLUMN_TYPES, history_expr)
        .join(F.broadcast(_compute_max_match_gaps(histories, dates)), "date", "left")
        .selectExpr(*_SCALAR_COLUMN_TYPES, *_flat_column_exprs())
    )


def to_series_arrays(snapshots: DataFrame) -> DataFrame:
    """Pack each metric's flattened columns into one array column, ordered oldest first."""
    array_exprs = [
        f"array({', '.join(names)}) AS {series}"
        for series, names in SERIES_COLUMNS.items()
    ]
    return snapshots.selectExpr(*_SCALAR_COLUMN_TYPES, *array_exprs)


def compute_trailing_weekly_activity(
    events: DataFrame, dates: DateRange, rules: GameRules = DEFAULT_RULES
) -> DataFrame:
    """Compute weekly online minutes, days played and days logged in for accounts with a session in the lookback."""
    lookback_events = filter_events_by_date_range(
        events, dates.widened(LOOKBACK_DAYS, -1), rules
    )
    daily_df = daily.aggregate_days(
        lookback_events, ["online_time", "login_counts"], rules
    )
    # Repartition by account before the 21x explode so the aggregation needs no further shuffle.
    exploded = _explode_to_snapshot_dates(daily_df.repartition("account_id"), dates)
    daily_exprs = {
        "online_time": "online_time",
        "login_days": "IF(online_time > 0, 1, 0)",
        "login_counts": "login_counts",
    }
    weekly_exprs = {
        f"{metric}_week_{week}": f"coalesce(sum(IF((slot + 6) DIV 7 = {week}, {expr}, NULL)), 0)"
        for metric, expr in daily_exprs.items()
        for week in WEEKS
    }
    totals = exploded.groupBy("account_id", "date").agg(
        *to_aliased_columns({**weekly_exprs, "sessions": "count(online_time)"})
    )
    return totals.filter("sessions > 0").drop("sessions")


def _explode_to_snapshot_dates(daily_df: DataFrame, dates: DateRange) -> DataFrame:
    """Explode each daily row to every snapshot `date` whose lookback includes it, with its `slot` in that window."""
    exploded = daily_df.withColumn(
        "slot", F.expr(f"explode(sequence(1, {LOOKBACK_DAYS}))")
    )
    with_snapshot_date = exploded.withColumn(
        "date", F.expr(f"date_add(real_date, {LOOKBACK_DAYS + 1} - slot)")
    )
    return with_snapshot_date.filter(in_date_range("date", dates))


def _build_account_histories(
    daily_df: DataFrame,
    profiles: DataFrame,
    dates: DateRange,
    rules: GameRules,
    observed_through: date | None,
) -> DataFrame:
    """Collect each account's daily rows into one sorted array, whose size is bounded by the date range.

    Each element holds the day's label, its metric `values`, and the days since the last and until the next session.
    """
    session_day = F.expr("IF(online_time IS NOT NULL, day_number, NULL)")
    current_day = F.col("day_number")
    session_offsets = {
        "since_session": current_day
        - F.max(session_day).over(day_range_window(1 - LOOKBACK_DAYS, 0)),
        "until_session": F.min(session_day).over(day_range_window(0, LOOKBACK_DAYS - 1))
        - current_day,
    }
    metrics_struct = F.expr(
        f"struct({', '.join(daily.DAILY_METRICS)}, IF(online_time > 0, 1, 0) AS login_days) AS values"
    )
    is_eligible = (is_churn_eligible(rules) & in_date_range("date", dates)).alias(
        "assessed"
    )
    account_cols = ("account_id", "create_date", "initial_channel")
    return (
        add_churn_labels(
            daily_df.filter(
                in_date_range("real_date", required_date_range(dates, rules))
            ),
            observed_through,
            rules,
            **session_offsets,
        )
        .join(profiles.select(*account_cols), "account_id", "left")
        .groupBy(*account_cols)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        current_day,
                        "lost",
                        is_eligible,
                        *session_offsets,
                        metrics_struct,
                    )
                )
            ).alias("calendar")
        )
    )


def _compute_max_match_gaps(histories: DataFrame, dates: DateRange) -> DataFrame:
    """For each date, map each slot to the maximum match gaps across accounts with a session in the lookback window.

    Whether an account has such a session depends only on `since_session` and `until_session`, so rows are
    pre-aggregated by day and those two offsets before being exploded to snapshot dates.
    """
    daily_df = histories.selectExpr("inline(calendar)").selectExpr(
        "date_from_unix_date(day_number) AS real_date",
        "since_session",
        "until_session",
        "values.*",
    )
    gap_cols_sql = ", ".join(MAX_FILLED_METRICS)
    max_gap_exprs = to_aliased_columns(
        {metric: f"max({metric})" for metric in MAX_FILLED_METRICS}
    )
    max_gaps_by_offset = (
        daily_df.filter(f"coalesce({gap_cols_sql}) IS NOT NULL")
        .groupBy("real_date", "since_session", "until_session")
        .agg(*max_gap_exprs)
    )
    return (
        _explode_to_snapshot_dates(max_gaps_by_offset, dates)
        .filter(f"slot - since_session >= 1 OR slot + until_session <= {LOOKBACK_DAYS}")
        .groupBy("date", "slot")
        .agg(*max_gap_exprs)
        .groupBy("date")
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct(slot, struct({gap_cols_sql})))) AS longest"
            )
        )
    )


def _flat_column_exprs() -> list[str]:
    """Build a SQL expression for each column in `SERIES_COLUMNS` from the `history` array and `longest` gap map."""

    def build_slot_expr(metric: str, slot: int) -> str:
        value_expr = f"history[{slot - 1}].{metric}"
        if metric in ZERO_FILLED_METRICS:
            return f"coalesce({value_expr}, 0)"
        return (
            f"coalesce({value_expr}, longest[{slot}].{metric})"
            if metric in MAX_FILLED_METRICS
            else value_expr
        )

    def build_weekly_sum_expr(metric: str, week: int) -> str:
        return " + ".join(
            f"coalesce(history[{index}].{metric}, 0L)"
            for index in range(7 * week - 7, 7 * week)
        )

    daily_metrics = ZERO_FILLED_METRICS + MAX_FILLED_METRICS + UNFILLED_METRICS
    return [
        *(
            f"{build_slot_expr(metric, slot)} AS {metric}_{slot}"
            for metric in daily_metrics
            for slot in SLOTS
        ),
        *(
            f"{build_weekly_sum_expr(metric, week)} AS {metric}_week_{week}"
            for metric in WEEKLY_METRICS
            for week in WEEKS
        ),
    ]
