"""Dates and tuning budgets for the predefined queries, based on the game's tables as of `RUN_DATE`."""

from datetime import date, timedelta

from playerworth.dates import BacktestCalendar, DateRange, refresh_range
from playerworth.models.tuning import Budget
from playerworth.operators.churn import LOOKBACK_DAYS
from playerworth.plans.training import default_training_window
from playerworth.rules import DEFAULT_RULES

RUN_DATE = date(2023, 8, 1)

# Game days fully covered by the event log, the first Monday in that range, and the start dates of complete weeks.
LOGGED_DATES = DateRange(date(2023, 1, 1), RUN_DATE - timedelta(1))
FIRST_LOGGED_WEEK = date(2023, 1, 2)
LOGGED_WEEKS = DateRange(FIRST_LOGGED_WEEK, LOGGED_DATES.end - timedelta(6))
# Registration dates whose first week is fully covered by the event log.
REGISTRATION_DATES = DateRange(LOGGED_DATES.start, refresh_range(RUN_DATE).end)
# Dates with a full three-week lookback window, and the subset whose churn label is also known.
TRAILING_DATES = DateRange(LOGGED_DATES.start + timedelta(LOOKBACK_DAYS), RUN_DATE)
SNAPSHOT_DATES = DateRange(
    TRAILING_DATES.start, LOGGED_DATES.end - timedelta(DEFAULT_RULES.absence_days)
)
CHURN_TRAINED_THROUGH = date(2023, 5, 31)
CHURN_BACKFILL_DATES = DateRange(date(2023, 7, 1), LOGGED_DATES.end)
OPERATIONS_CHANGE_DATE = date(2023, 6, 1)

COHORT_REFRESH_DATE = date(2023, 7, 20)
TRAINING_WINDOW = default_training_window(RUN_DATE)
# Registration dates used to evaluate forecasts; their 180-day revenue is complete.
TEST_DATES = DateRange(date(2022, 8, 1), date(2023, 1, 15))
BACKTEST_CALENDAR = BacktestCalendar(TEST_DATES)
# Weeks to forecast, including those with incomplete revenue.
FORECAST_DATES = DateRange(TEST_DATES.start, LOGGED_DATES.end)

# The default hyperparameter search runs 500 fits of hundreds of trees per month, with one Spark job per tree level.
# That takes days on a single machine, so the predefined queries default to a budget that finishes in minutes.
QUERY_BUDGET = Budget(trials=5, folds=2, max_trees=25)
