"""Tests for the forecast, revenue and marketing reports against hand-computed results."""

from decimal import Decimal

import pytest

from playerworth import DateRange, schemas
from playerworth.operators.monitoring import (
    compute_feature_drift,
    compute_revenue_curve,
)
from playerworth.queries import forecasts
from playerworth.queries.cohorts import marketing_break_even
from tests.rows import (
    game_time,
    make_cohort,
    day,
    make_event,
    create_df,
    make_payment,
    make_user,
    values,
    write_parquet,
)

FIRST_WEEK = day(2)
SECOND_WEEK = day(9)
LAST_WEEK = day(198)


def _make_cost(cost_id: int, spend_day: int, channel: str | None, amount: int) -> dict:
    return {
        "cost_id": cost_id,
        "spend_date": day(spend_day),
        "channel": channel,
        "cost_amount": Decimal(amount),
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write the cohort, marketing cost and model tables and return their directory.

    The single model, 1 + 2 x first-week payments + the encoded channel, predicts 26, 4, 6, 8 and 44.
    """
    path = tmp_path_factory.mktemp("reports")
    accounts = [
        ("a", 2, "apple", 10, 30),
        ("b", 8, None, 0, 10),
        ("c", 8, "apple", None, 0),
        ("d", 9, "new", 2, 16),
    ]
    rows = [
        make_cohort(
            account_id,
            day(register_day),
            channel=channel,
            pay_amount_7days=pay_amount,
            revenue_180=revenue,
            quest=99,
        )
        for account_id, register_day, channel, pay_amount, revenue in [
            *accounts,
            ("e", 198, None, 20, 20),
        ]
    ]
    costs = [
        _make_cost(1, 3, "apple", 20),
        _make_cost(1, 3, "apple", 20),
        _make_cost(2, 8, "apple", -4),
        _make_cost(3, 2, None, 5),
    ]
    write_parquet(path / "game_info.parquet", rows, schemas.COHORTS_SCHEMA)
    write_parquet(
        path / "marketing_costs.parquet",
        [*costs, _make_cost(4, 9, "radio", 7)],
        schemas.MARKETING_COSTS_SCHEMA,
    )
    model_tables = {
        "model_versions": (
            [(1, 202301, "Production", 1, 3)],
            schemas.MODEL_VERSIONS_SCHEMA,
        ),
        "model_weights": (
            [(1, "pay_amount_7days", 2), (1, "channel", 1)],
            schemas.MODEL_WEIGHTS_SCHEMA,
        ),
        "model_encodings": (
            [(1, "channel", "apple", 5)],
            schemas.MODEL_ENCODINGS_SCHEMA,
        ),
    }
    for name, (records, schema) in model_tables.items():
        write_parquet(
            path / f"{name}.parquet",
            [dict(zip(schema.names, record)) for record in records],
            schema,
        )
    return str(path)


def test_weekly_forecast(spark, folder):
    weeks = values(
        forecasts.weekly_revenue_forecast(spark, folder),
        "week_start",
        "pred_revenue",
        "ape",
        "median_ape",
    )
    assert weeks == [
        (FIRST_WEEK, 36, 10, 30),
        (SECOND_WEEK, 8, 50, 30),
        (LAST_WEEK, 44, None, 30),
    ]


def test_marketing_payback(spark, folder):
    payback_df = forecasts.marketing_payback(spark, folder)
    assert values(
        payback_df,
        "week_start",
        "channel",
        "accounts",
        "cost",
        "cost_per_account",
        "payback_ratio",
    ) == [
        (FIRST_WEEK, "0", 1, 5, 5, 0.8),
        (FIRST_WEEK, "apple", 2, 16, 8, 2),
        (SECOND_WEEK, "new", 1, 0, 0, None),
        (SECOND_WEEK, "radio", 0, 7, None, 0),
        (LAST_WEEK, "0", 1, 0, 0, None),
    ]


def test_deciles_rank_only_mature_accounts(spark, folder):
    deciles = values(
        forecasts.prediction_deciles(spark, folder),
        "decile",
        "pred_ltv",
        "revenue_share",
    )
    assert deciles == [(1, 26, 30 / 56), (3, 8, 16 / 56), (6, 6, 0), (8, 4, 10 / 56)]


def test_top_players(spark, folder):
    first_week_df = forecasts.top_predicted_players(spark, folder).filter(
        f"week_start = DATE '{FIRST_WEEK}'"
    )
    assert values(first_week_df, "position", "account_id", "expected_further") == [
        (1, "a", 16),
        (2, "c", 6),
        (3, "b", 4),
    ]


def test_feature_contributions_sum_to_forecast(spark, folder):
    first_week_df = forecasts.forecast_drivers(spark, folder).filter(
        f"week_start = DATE '{FIRST_WEEK}'"
    )
    expected = [
        ("(intercept)", 3, 1),
        ("channel", 13, 13 / 3),
        ("pay_amount_7days", 20, 20 / 3),
    ]
    assert values(first_week_df, "feature", "contribution", "per_account") == expected


def test_revenue_curve_includes_only_life_days_reached_by_entire_cohort(spark):
    users_df = create_df(
        spark, [make_user("1", 2, 0), make_user("2", 8, 1)], schemas.USERS_SCHEMA
    )
    rows = [
        make_event("login", game_time(2)),
        make_event("login", game_time(8), "2"),
        make_event("login", game_time(10), "2"),
    ]
    rows += [
        make_payment(game_time(1), 99),
        make_payment(game_time(2), 4),
        make_payment(game_time(10), 2, "2"),
        make_payment(game_time(5), 99),
    ]
    curve_df = compute_revenue_curve(
        create_df(spark, rows, schemas.EVENTS_SCHEMA), users_df, FIRST_WEEK, day(10)
    )
    assert values(curve_df, "life_day", "retention", "revenue", "ltv") == [
        (1, 1, 4, 2),
        (2, 0, 0, 2),
        (3, 0.5, 2, 3),
    ]


def test_drift_is_measured_in_training_standard_deviations(spark):
    rows = [
        make_cohort(str(register_day), day(register_day), quest=quest)
        for register_day, quest in [(0, 99), (1, None), (31, 4), (32, 8)]
    ]
    drift_df = compute_feature_drift(
        create_df(spark, rows, schemas.COHORTS_SCHEMA), DateRange(day(1), day(31))
    ).dropna()
    assert values(
        drift_df, "register_month", "feature", "mean", "train_mean", "shift"
    ) == [(202302, "quest", 8, 2, 3)]


def test_break_even_uses_180_day_revenue_window_per_player(spark, tmp_path):
    registrations = [
        ("1", 2, "paid"),
        ("2", 8, "paid"),
        ("3", 2, "missed"),
        ("4", 198, None),
        ("5", 198, "free"),
    ]
    users = [
        make_user(account_id, register_day, int(account_id), initial_channel=channel)
        for account_id, register_day, channel in registrations
    ]
    payments = [
        make_payment(game_time(1), 99),
        make_payment(game_time(3), 4),
        make_payment(game_time(3), 4),
        make_payment(game_time(187), 2, "2"),
    ]
    payments += [
        make_payment(game_time(181), 1, "3"),
        make_payment(game_time(182), 99, "3"),
        make_payment(game_time(213), 99, "4"),
    ]
    costs = [
        _make_cost(1, 8, "paid", 10),
        _make_cost(2, 2, "missed", 5),
        _make_cost(3, 198, None, 5),
        _make_cost(4, 212, "later", 5),
    ]
    write_parquet(tmp_path / "game_users.parquet", users, schemas.USERS_SCHEMA)
    write_parquet(tmp_path / "game_events.parquet", payments, schemas.EVENTS_SCHEMA)
    write_parquet(
        tmp_path / "marketing_costs.parquet", costs, schemas.MARKETING_COSTS_SCHEMA
    )
    assert values(
        marketing_break_even(spark, str(tmp_path)),
        "channel",
        "revenue",
        "days_to_break_even",
        "status",
    ) == [
        ("0", 0, None, "open"),
        ("free", 0, None, "no_cost"),
        ("missed", 1, None, "missed"),
        ("paid", 10, 185, "paid_back"),
    ]
