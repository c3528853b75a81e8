"""Date ranges and schedules for the refresh, training and backtest jobs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR, date, timedelta

FIRST_WEEK_DAYS = 7
REVENUE_DAYS = 180

# Each monthly model is trained on registrations that lag its serving month by this range of months.
TRAINING_MAX_LAG_MONTHS = 10
TRAINING_MIN_LAG_MONTHS = 7


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `start` to `end`."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"the start {self.start} is after the end {self.end}")

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    def __iter__(self) -> Iterator[date]:
        return (
            self.start + timedelta(n) for n in range((self.end - self.start).days + 1)
        )

    def widened(self, before: int = 0, after: int = 0) -> DateRange:
        """Return this range extended by the given days on each side; negative values shrink it."""
        return DateRange(self.start - timedelta(before), self.end + timedelta(after))


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def to_year_month(day: date) -> int:
    """Return the month of `day` as a yyyyMM integer."""
    return day.year * 100 + day.month


def year_month_to_date(year_month: int) -> date:
    """Return the first day of a yyyyMM month, clamping the year and month to their valid ranges."""
    year, month_of_year = divmod(year_month, 100)
    return date(min(max(year, MINYEAR), MAXYEAR), min(max(month_of_year, 1), 12), 1)


def refresh_range(run_date: date) -> DateRange:
    """Return the registration dates whose first week is complete but whose 180-day revenue may have changed."""
    return DateRange(
        run_date - timedelta(REVENUE_DAYS + 1),
        run_date - timedelta(FIRST_WEEK_DAYS + 1),
    )


def scoring_month(run_date: date) -> DateRange:
    """Return the month of the latest registrations with a complete first week as of `run_date`."""
    latest_register_date = refresh_range(run_date).end
    return DateRange(
        month_start(latest_register_date),
        month_start(latest_register_date, 1) - timedelta(1),
    )


def training_window(serving_date: date) -> DateRange:
    """Return the latest four registration months whose labels are mature when the month of `serving_date` begins."""
    end_exclusive = month_start(serving_date, 1 - TRAINING_MIN_LAG_MONTHS)
    return DateRange(
        month_start(serving_date, -TRAINING_MAX_LAG_MONTHS),
        end_exclusive - timedelta(1),
    )


def serving_month(window: DateRange) -> int:
    """Return the month (yyyyMM) served by a model trained on `window`: the seventh to start on or after its end."""
    first_month_start = month_start(window.end - timedelta(1), 1)
    return to_year_month(month_start(first_month_start, 6))


@dataclass(frozen=True)
class BacktestCalendar:
    """A walk-forward schedule: each Monday in `span` starts a test week, scored by that month's model.

    The models forecast revenue over `horizon` days. Training windows do not depend on the horizon.
    """

    span: DateRange
    horizon: int = REVENUE_DAYS

    def __post_init__(self) -> None:
        if not self.mondays:
            raise ValueError(f"no week starts from {self.span}")

    @property
    def mondays(self) -> list[date]:
        """The start date of each test week."""
        return [day for day in self.span if day.weekday() == 0]

    @property
    def test_days(self) -> DateRange:
        """The registration dates in the test set: whole weeks, even if the last one extends past `span`."""
        return DateRange(self.mondays[0], self.mondays[-1] + timedelta(6))

    @property
    def windows(self) -> dict[int, DateRange]:
        """The training window of each model month (yyyyMM), oldest first."""
        return {
            to_year_month(monday): training_window(monday) for monday in self.mondays
        }

    @property
    def all_days(self) -> DateRange:
        """The registration dates from the first training day to the last test day."""
        return DateRange(self.training_days.start, self.test_days.end)

    @property
    def training_days(self) -> DateRange:
        """The registration dates covered by at least one training window."""
        return DateRange(
            training_window(self.mondays[0]).start,
            training_window(self.mondays[-1]).end,
        )
