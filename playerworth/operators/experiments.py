"""Estimate the effect of a change on spending by comparing treated players with a holdout group.

Both groups are observed over the same dates, so seasonality and other changes affect them equally. Pre-period
spending explains much of the variance in post-period spending. Adjusting for it (CUPED) narrows the confidence
interval and prevents a chance imbalance of high spenders between the groups from being mistaken for an effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerworth.dates import DateRange
from playerworth.functions.calendar import in_date_range
from playerworth.functions.columns import to_aliased_columns
from playerworth.functions.events import IS_PAYMENT
from playerworth.operators.accounts import VALID_ACCOUNT_ID_PATTERN
from playerworth.operators.daily import aggregate_days
from playerworth.operators.impact import MIN_PLAYERS, Z_95
from playerworth.operators.joins import broadcast_if_small
from playerworth.operators.merging import keep_last
from playerworth.operators.scans import filter_events_by_date_range
from playerworth.rules import DEFAULT_RULES, GameRules

_GROUP_CONDITIONS = {"reached": "reached", "held_back": "NOT reached"}


def compute_holdout_effects(
    events: DataFrame,
    changes: DataFrame,
    assignments: DataFrame,
    observed_range: DateRange,
    window_days: int = 28,
    rules: GameRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each change's per-player revenue by group, `effect`, confidence interval and verdict over `window_days`.

    Only valid accounts are included, each in the group of its latest assignment. The verdict is `undated` if the
    change has no start date, `not_logged` if it started before `observed_range`, and `too_early` if its window extends
    past that range. Metrics for `too_early` changes cover the days observed so far.
    """
    started_changes = changes.filter(
        in_date_range("start_date", observed_range)
    ).select("change_id", "start_date")
    valid_assignments = assignments.filter(
        F.col("account_id").rlike(VALID_ACCOUNT_ID_PATTERN)
    )
    players = (
        keep_last(valid_assignments, ["change_id", "account_id"], ["assignment_id"])
        .filter("reached IS NOT NULL")
        .join(broadcast_if_small(started_changes), "change_id")
    )
    window_index = f"floor(datediff(real_date, start_date) / {window_days})"
    revenue_exprs = {
        name: f"double(coalesce(sum(paid) FILTER (WHERE {window_index} = {index}), 0))"
        for name, index in {"before": -1, "after": 0}.items()
    }
    daily_payments = aggregate_days(
        filter_events_by_date_range(events.filter(IS_PAYMENT), observed_range, rules),
        ["paid"],
        rules,
    )
    player_revenue = (
        players.join(daily_payments, "account_id", "left")
        .groupBy("account_id", "change_id", "reached")
        .agg(*to_aliased_columns(revenue_exprs))
    )

    stat_exprs = {
        "players": "count(*)",
        "revenue": "avg(after)",
        "earlier": "avg(before)",
        "var_after": "var_samp(after)",
        "var_before": "var_samp(before)",
        "covariance": "covar_samp(after, before)",
    }
    group_stat_exprs = {
        f"{name}_{group}": f"{expr} FILTER (WHERE {condition})"
        for name, expr in stat_exprs.items()
        for group, condition in _GROUP_CONDITIONS.items()
    }
    slope = "coalesce(regr_slope(after, before), 0)"
    change_stats = player_revenue.groupBy("change_id").agg(
        *to_aliased_columns({**group_stat_exprs, "slope": slope})
    )
    variance = " + ".join(
        f"try_divide(var_after_{group} - 2 * slope * covariance_{group} + pow(slope, 2) * var_before_{group},"
        f" players_{group})"
        for group in _GROUP_CONDITIONS
    )
    verdict = f"""
        CASE
            WHEN start_date IS NULL THEN 'undated'
            WHEN start_date < DATE '{observed_range.start}' THEN 'not_logged'
            WHEN datediff(DATE '{observed_range.end}', start_date) + 1 < {window_days} THEN 'too_early'
            WHEN coalesce(least(players_reached, players_held_back), 0) < {MIN_PLAYERS} THEN 'too_few_players'
            WHEN effect_low > 0 THEN 'raised'
            WHEN effect_high < 0 THEN 'lowered'
            ELSE 'no_clear_change'
        END
    """
    return changes.join(change_stats, "change_id", "left").selectExpr(
        "change_id",
        "change_name",
        "start_date",
        *(
            f"coalesce(players_{group}, 0) AS players_{group}"
            for group in _GROUP_CONDITIONS
        ),
        *(f"revenue_{group}" for group in _GROUP_CONDITIONS),
        "revenue_reached - revenue_held_back - slope * (earlier_reached - earlier_held_back) AS effect",
        f"sqrt(abs({variance})) AS std_error",
        f"effect - {Z_95} * std_error AS effect_low",
        f"effect + {Z_95} * std_error AS effect_high",
        f"{verdict} AS verdict",
    )
