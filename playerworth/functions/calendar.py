"""Date expressions. Event timestamps are timezone-naive, so nothing here depends on the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from playerworth.dates import DateRange
from playerworth.rules import GameRules

# The time zone in which the event log's naive timestamps are recorded.
EVENT_TIMEZONE = timezone(timedelta(hours=8))


def event_clock_now() -> datetime:
    """Return the current time as a naive datetime in the event log's time zone."""
    return datetime.now(EVENT_TIMEZONE).replace(tzinfo=None)


def game_day(timestamp_col: str, rules: GameRules) -> Column:
    """Return the game day on which a timestamp falls."""
    return F.expr(f"CAST({timestamp_col} - INTERVAL {rules.hour_offset} HOURS AS DATE)")


def day_start(day: date, rules: GameRules) -> datetime:
    """Return the start of a game day as a naive datetime in the event log's time zone."""
    return datetime.combine(day, time()) + timedelta(hours=rules.hour_offset)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal; `lit` would interpret the value in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def in_date_range(date_col: str, date_range: DateRange) -> Column:
    """Return a predicate that matches dates within the inclusive range."""
    return F.expr(
        f"{date_col} >= DATE '{date_range.start}' AND {date_col} <= DATE '{date_range.end}'"
    )


def in_dates(date_col: str, dates: Iterable[date]) -> Column:
    """Return a predicate that matches any of `dates`, which must not be empty."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
    return F.expr(f"{date_col} IN ({date_literals})")


def week_start(date_col: str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def year_month(date_col: str) -> Column:
    """Return the month of a date as a yyyyMM integer."""
    return F.expr(f"year({date_col}) * 100 + month({date_col})")


def life_day(date_col: str = "real_date", registered: str = "register_date") -> Column:
    """Return the account's age in days on a date, counting the registration date as day 1."""
    return F.expr(f"datediff({date_col}, {registered}) + 1")
