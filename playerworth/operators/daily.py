"""Metrics per player and game day.

Nearly every job starts here. Events are aggregated to account-days map-side, before any shuffle or join.
This limits downstream skew, since even the most active account has at most one row per day.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

from playerworth.functions import events as ev
from playerworth.functions.calendar import game_day
from playerworth.functions.columns import to_aliased_columns
from playerworth.operators.matches import (
    compute_daily_match_seconds,
    extract_match_events,
)
from playerworth.rules import DEFAULT_RULES, GameRules
from playerworth.schemas import DATE, DIAMOND_SINKS, DOUBLE, INT, LONG, STRING, columns
from playerworth.session import materialize

DAY_KEYS = ("account_id", "real_date")

SESSION_METRICS = (
    "online_time",
    "first_hour",
    "login_counts",
    "level",
    "level_training",
)
MATCH_TIMES = tuple(f"{mode}_time" for mode in ev.MODES)
MATCH_GAPS = tuple(f"{mode}_next_time" for mode in ev.MODES)
MATCH_COUNTS = tuple(f"{mode}_counts" for mode in ev.MODES)
MATCH_METRICS = MATCH_TIMES + MATCH_GAPS + MATCH_COUNTS
WIN_COUNTS = tuple(f"{mode}_win_counts" for mode in ev.MODES)
ECONOMY_METRICS = ("development_talent", "quest", "iaa_daily_count", "diamond_consume")
DAILY_METRICS = SESSION_METRICS + MATCH_METRICS + ECONOMY_METRICS

_DAILY_METRIC_TYPES = {
    **dict.fromkeys(DAILY_METRICS, INT),
    **dict.fromkeys((*MATCH_METRICS, "quest", "diamond_consume"), LONG),
    "online_time": DOUBLE,
}


def daily_schema(metrics: Sequence[str]) -> StructType:
    """Return the schema of a table that stores a subset of `DAILY_METRICS`."""
    return columns(
        account_id=STRING,
        real_date=DATE,
        **{name: _DAILY_METRIC_TYPES[name] for name in metrics},
    )


@dataclass(frozen=True)
class Metric:
    """A daily metric: a per-event value aggregated over the day, or null if no event contributes a value.

    Attributes:
        events: Names of the events to include.
        value: SQL expression evaluated for each matching event.
        combine: Aggregate function. Each option can be reapplied to merge partial aggregates.
        where: Additional SQL predicate on the event.
        per: Divisor applied once, after aggregation.
    """

    events: tuple[str, ...]
    value: str = "1"
    combine: Literal["sum", "min", "max"] = "sum"
    where: str = "TRUE"
    per: int | None = None

    @property
    def sql(self) -> str:
        """The SQL aggregate expression over one account-day's events."""
        agg_sql = f"{self.combine}(IF({ev.event_name_in(*self.events)} AND {self.where}, {self.value}, NULL))"
        return f"{agg_sql} / {self.per}" if self.per else agg_sql


def metric_catalog(rules: GameRules = DEFAULT_RULES) -> dict[str, Metric]:
    """Return all daily metrics that can be computed with a simple aggregate, keyed by name."""
    return {**_session_catalog(rules), **_match_catalog(), **_economy_catalog()}


def _session_catalog(rules: GameRules) -> dict[str, Metric]:
    logins, logouts = (ev.LOGIN,), (ev.LOGOUT,)
    capped_seconds = f"least(online_time, {rules.session_cap_minutes * 60})"
    hour = f"hour(event_time - INTERVAL {rules.hour_offset} HOURS)"
    return {
        "online_time": Metric(logouts, capped_seconds, where=ev.HAS_DURATION, per=60),
        # Summing whole microseconds avoids order-dependent rounding, so equal daily durations always compare equal.
        "online_micros": Metric(
            logouts, f"rint({capped_seconds} * 1e6)", where=ev.HAS_DURATION
        ),
        "first_hour": Metric(
            logins, hour, "min", where=f"{hour} >= {rules.earliest_login_hour}"
        ),
        "login_counts": Metric(logins, combine="max"),
        "level": Metric(logouts, "level", "max"),
        "level_training": Metric(logouts, "level_training", "max"),
        "session_events": Metric(logins + logouts),
    }


def _match_catalog() -> dict[str, Metric]:
    end_events = ev.MATCH_ENDS
    return {
        **{
            name: Metric((end_event,))
            for name, end_event in zip(MATCH_COUNTS, end_events)
        },
        **{
            name: Metric((end_event,), where=ev.IS_WIN)
            for name, end_event in zip(WIN_COUNTS, end_events)
        },
        "match_events": Metric(ev.MATCH_STARTS + end_events),
        "battle": Metric(end_events),
        "wins": Metric(end_events, where=ev.IS_WIN),
        "power_total": Metric(end_events, "power_diff"),
        "power_readings": Metric(end_events, where="power_diff IS NOT NULL"),
        "real_battle": Metric(end_events, where="is_real"),
        "real_wins": Metric(end_events, where=f"is_real AND {ev.IS_WIN}"),
        "real_power_total": Metric(end_events, "power_diff", where="is_real"),
        "real_power_readings": Metric(
            end_events, where="is_real AND power_diff IS NOT NULL"
        ),
        "ping_total": Metric(end_events, "ping"),
        "ping_readings": Metric(end_events, where="ping IS NOT NULL"),
        "rank_class": Metric(end_events, "rank_class", "max"),
    }


def _economy_catalog() -> dict[str, Metric]:
    def build_spend_metric(event: str, where: str = "TRUE") -> Metric:
        return Metric(
            (event,), f"{event}_amount", where=f"{event}_amount > 0 AND {where}"
        )

    ads, payments = (ev.AD,), (ev.PAYMENT,)
    return {
        "quest": Metric((ev.QUEST,)),
        "development_talent": Metric((ev.TALENT,), combine="max"),
        "talent_upgrades": Metric((ev.TALENT,)),
        "ads": Metric(ads),
        "iaa_daily_count": Metric(
            ads, "iaa_daily_count", "max", where=ev.IS_REWARDED_AD
        ),
        "iaa_income": Metric(ads, "iaa_income", where="NOT isnan(iaa_income)"),
        "iaa_click": Metric(ads, "iaa_click"),
        "diamond_consume": build_spend_metric(ev.DIAMOND_SPEND),
        "sapphire_consume": build_spend_metric(ev.SAPPHIRE_SPEND),
        **{
            f"diamond_{sink}": build_spend_metric(ev.DIAMOND_SPEND, f"sink = '{sink}'")
            for sink in DIAMOND_SINKS
        },
        "payments": Metric(payments, where=ev.IS_PAYMENT),
        "paid": Metric(payments, "pay_amount", where=ev.IS_PAYMENT),
    }


def group_by_account_day(
    events: DataFrame, rules: GameRules = DEFAULT_RULES
) -> GroupedData:
    """Group events by `account_id` and game day (`real_date`), dropping those without an account or timestamp."""
    date_col = game_day("event_time", rules).alias("real_date")
    return events.filter(ev.IS_ATTRIBUTABLE).groupBy("account_id", date_col)


def aggregate_days(
    events: DataFrame,
    metrics: Sequence[str],
    rules: GameRules = DEFAULT_RULES,
    any_event: bool = False,
) -> DataFrame:
    """Compute `metrics` in one pass, for each account-day with an event used by at least one of them.

    If `any_event` is true, include every account-day with an event, regardless of event name.
    """
    catalog = metric_catalog(rules)
    if not any_event:
        event_names = {name for metric in metrics for name in catalog[metric].events}
        events = events.filter(ev.event_name_in(*sorted(event_names)))
    return group_by_account_day(events, rules).agg(
        *to_aliased_columns({name: catalog[name].sql for name in metrics})
    )


def combine_days(partial: DataFrame) -> DataFrame:
    """Merge unioned partial results of `aggregate_days`, equivalent to aggregating all their events in one pass."""
    catalog = metric_catalog()
    agg_exprs = {
        name: f"{catalog[name].combine}({name})"
        for name in partial.columns
        if name not in DAY_KEYS
    }
    return partial.groupBy(*DAY_KEYS).agg(*to_aliased_columns(agg_exprs))


def compute_daily_online_time(
    events: DataFrame, rules: GameRules = DEFAULT_RULES
) -> DataFrame:
    """Compute online minutes for each account-day with a session, including zero-length sessions."""
    return aggregate_days(events.filter(ev.HAS_DURATION), ["online_time"], rules)


def compute_session_metrics(
    events: DataFrame, rules: GameRules = DEFAULT_RULES
) -> DataFrame:
    """Compute online minutes, first login hour, login flag and levels for account-days with a login or logout."""
    return aggregate_days(events, SESSION_METRICS, rules)


def compute_economy_metrics(
    events: DataFrame, rules: GameRules = DEFAULT_RULES
) -> DataFrame:
    """Compute talent use, quests, rewarded ads and diamonds spent for account-days with any of them."""
    return aggregate_days(events, ECONOMY_METRICS, rules).filter(
        _any_not_null_sql(*ECONOMY_METRICS)
    )


def compute_win_counts(
    events: DataFrame, rules: GameRules = DEFAULT_RULES
) -> DataFrame:
    """Count matches won per mode for account-days with at least one win."""
    return aggregate_days(events.filter(ev.IS_WIN), WIN_COUNTS, rules)


def compute_match_metrics(
    events: DataFrame, rules: GameRules = DEFAULT_RULES
) -> DataFrame:
    """Compute match time, time between starts and completed matches for account-days with a match start or end."""
    daily_df = aggregate_days(events, ("match_events", *MATCH_COUNTS), rules)
    return _add_match_seconds(daily_df, events, rules).selectExpr(
        *DAY_KEYS, *MATCH_METRICS
    )


def daily_metrics(events: DataFrame, rules: GameRules = DEFAULT_RULES) -> DataFrame:
    """Compute session, match and economy metrics as one wide row for each account-day with any of them."""
    base_metrics = (
        "session_events",
        "match_events",
        *SESSION_METRICS,
        *MATCH_COUNTS,
        *ECONOMY_METRICS,
    )
    daily_df = aggregate_days(events, base_metrics, rules).filter(
        _any_not_null_sql("session_events", "match_events", *ECONOMY_METRICS)
    )
    return _add_match_seconds(daily_df, events, rules).selectExpr(
        *DAY_KEYS, *DAILY_METRICS
    )


def _add_match_seconds(
    daily_df: DataFrame, events: DataFrame, rules: GameRules
) -> DataFrame:
    daily_df = materialize(daily_df)
    return daily_df.join(
        compute_daily_match_seconds(
            extract_match_events(events, rules), day_sizes=daily_df
        ),
        list(DAY_KEYS),
        "left",
    )


def _any_not_null_sql(*metrics: str) -> str:
    return " OR ".join(f"{name} IS NOT NULL" for name in metrics)
