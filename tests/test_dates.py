"""Tests for the date ranges used by the refresh, training and backtest jobs."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playerworth import GameRules
from playerworth.dates import (
    BacktestCalendar,
    DateRange,
    to_year_month,
    refresh_range,
    scoring_month,
    serving_month,
)
from playerworth.plans.training import default_training_window


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after the end"):
        DateRange(date(2023, 1, 2), date(2023, 1, 1))


def test_game_rules_reject_out_of_range_hour_offset():
    with pytest.raises(ValueError, match="hour_offset"):
        GameRules(hour_offset=24)


def test_refresh_range_covers_181_to_8_days_ago():
    assert refresh_range(date(2023, 8, 1)) == DateRange(
        date(2023, 2, 1), date(2023, 7, 24)
    )


@pytest.mark.parametrize(
    ("run_date", "start", "end", "month"),
    [
        (date(2025, 1, 8), date(2024, 2, 1), date(2024, 5, 31), 202412),
        (date(2025, 1, 9), date(2024, 3, 1), date(2024, 6, 30), 202501),
    ],
)
def test_training_window_advances_on_ninth_of_month(run_date, start, end, month):
    window = default_training_window(run_date)
    assert (window.start, window.end, serving_month(window)) == (start, end, month)


def test_serving_month_is_earlier_when_window_ends_on_first_of_month():
    assert serving_month(DateRange(date(2024, 1, 1), date(2024, 5, 1))) == 202411
    assert serving_month(DateRange(date(2024, 1, 1), date(2024, 5, 2))) == 202412


@given(st.dates(date(2000, 1, 1), date(2100, 1, 1)))
def test_default_window_is_mature_and_serves_scoring_month(run_date):
    window = default_training_window(run_date)
    scoring_range = scoring_month(run_date)
    assert (scoring_range.start - window.end).days >= 180
    assert serving_month(window) == to_year_month(scoring_range.start)


def test_backtest_assigns_full_weeks_to_month_of_week_start():
    calendar = BacktestCalendar(DateRange(date(2022, 12, 27), date(2023, 1, 30)))
    assert calendar.test_days == DateRange(date(2023, 1, 2), date(2023, 2, 5))
    assert calendar.windows == {202301: DateRange(date(2022, 3, 1), date(2022, 6, 30))}


def test_backtest_rejects_range_without_monday():
    with pytest.raises(ValueError, match="no week"):
        BacktestCalendar(DateRange(date(2023, 1, 3), date(2023, 1, 8)))
