"""Tests for approximate metrics against exact values, and for impact analysis against simulated effects."""

from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from playerworth.operators.experiments import compute_holdout_effects
from playerworth.operators.impact import compute_change_impact
from playerworth.operators.monitoring import (
    QUANTILES,
    estimate_active_players,
    compute_event_lateness,
)
from playerworth.queries.activity import approx_active_players, approx_session_quantiles
from playerworth.queries.cohorts import (
    approx_payer_quantiles,
    change_holdout_effects,
    operations_impact,
)
from playerworth.queries.settings import LOGGED_DATES
from playerworth.schemas import (
    CHANGE_AUDIENCE_SCHEMA,
    COHORTS_SCHEMA,
    EVENTS_SCHEMA,
    OPERATION_CHANGES_SCHEMA,
    USERS_SCHEMA,
)
from tests.comparing import run_reference_sql
from tests.rows import (
    game_time,
    make_cohort,
    day,
    make_event,
    create_df,
    make_payment,
    make_session,
    make_user,
    values,
)


@pytest.fixture(params=["odd_dir", "large_data_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def _sessions(data_dir: str) -> pd.DataFrame:
    events = run_reference_sql("dated_events", data_dir)
    return (
        events.select(["account_id", "real_date", "online_time", "session_seconds"])
        .to_pandas()
        .dropna()
    )


def _assert_quantiles(row, exact_values: pd.Series) -> None:
    for name, probability in QUANTILES.items():
        assert exact_values.min() <= row[name] <= exact_values.max()
        assert (exact_values < row[name]).sum() <= (probability + 0.002) * len(
            exact_values
        ) + 1
        assert (exact_values <= row[name]).sum() >= (probability - 0.002) * len(
            exact_values
        ) - 1


def test_approx_active_players_are_close_to_exact_counts(spark, folder):
    sessions_by_date = _sessions(folder).groupby("real_date").account_id
    players_by_date = sessions_by_date.agg(set)
    session_counts = sessions_by_date.size()
    estimates = approx_active_players(spark, folder).collect()
    assert {row.real_date: row.sessions for row in estimates} == dict(session_counts)
    for row in estimates:
        for window_days in (1, 7, 21):
            active_players = set().union(
                *(
                    players_by_date.get(row.real_date - timedelta(days_ago), ())
                    for days_ago in range(window_days)
                )
            )
            assert row[f"active_{window_days}"] == pytest.approx(
                len(active_players), rel=0.03, abs=0.5
            )


def test_active_player_estimate_is_accurate_at_high_cardinality(spark):
    events_df = spark.range(300_000).selectExpr(
        "string(id) AS account_id",
        "TIMESTAMP_NTZ '2023-01-01 12:00:00' AS event_time",
        "'logout' AS event_name",
        "1D AS online_time",
    )
    assert estimate_active_players(events_df).first().active_21 == pytest.approx(
        300_000, rel=0.03
    )


def test_session_quantiles_are_within_rank_error_tolerance(spark, folder):
    sessions = _sessions(folder)
    minutes_by_week = (sessions.online_time / 60).groupby(
        sessions.real_date.map(lambda d: d - timedelta(d.weekday()))
    )
    weekly_quantiles = approx_session_quantiles(spark, folder).collect()
    assert len(weekly_quantiles) == minutes_by_week.ngroups
    for row in weekly_quantiles:
        exact_values = minutes_by_week.get_group(row.week_start)
        assert (row.sessions, row.over_cap) == (
            len(exact_values),
            (exact_values > 180).sum(),
        )
        _assert_quantiles(row, exact_values)


def test_event_lateness_counts(spark):
    event_times = [
        game_time(9, 13),
        game_time(9, 10),
        game_time(9, 9),
        game_time(8, 11),
        game_time(8, 1),
        game_time(5),
        None,
    ]
    events_df = create_df(
        spark,
        [
            make_event("login", event_time, received_time=game_time(9))
            for event_time in event_times
        ],
        EVENTS_SCHEMA,
    )
    assert compute_event_lateness(events_df).first().asDict() == {
        "received_date": day(9),
        "events": 6,
        "from_the_future": 1,
        "over_2_hours": 4,
        "over_24_hours": 3,
        "over_72_hours": 1,
        "days_reopened": 2,
    }


def test_change_impact_detects_simulated_lift_and_controls_for_seasonality(spark):
    rng, change_day = Random(3), 100
    users = []
    events = []
    prior_year_cohorts = []
    amounts_by_group = {}

    def register_user(channel: str, register_day: int) -> str:
        users.append(
            make_user(
                str(len(users)), register_day, len(users), initial_channel=channel
            )
        )
        return users[-1]["account_id"]

    # New players in both channels pay 5 more after the change; "seasonal" had the same lift last year.
    for channel, prior_year_lift in {"lifted": 0, "seasonal": 5}.items():
        for is_post_change, register_day in enumerate((change_day - 7, change_day)):
            amounts = amounts_by_group[channel, is_post_change] = [
                rng.randint(1, 9) for _ in range(60)
            ]
            for amount in amounts:
                account_id = register_user(channel, register_day)
                events += [
                    make_payment(
                        game_time(register_day + 6),
                        amount + 5 * is_post_change,
                        account_id,
                    ),
                    make_payment(game_time(register_day + 7), 99, account_id),
                ]
                prior_year_amount = amount + prior_year_lift * is_post_change
                prior_year_cohorts.append(
                    make_cohort(
                        account_id,
                        day(register_day - 364),
                        channel=channel,
                        pay_amount_7days=prior_year_amount,
                    )
                )
    # Established players all pay 2 less than in the pre-change window.
    for _ in range(60):
        account_id = register_user("veterans", 1)
        amount = rng.randint(3, 90)
        events += [
            make_session(change_day - 29, account_id),
            make_session(change_day - 1, account_id),
        ]
        events += [
            make_payment(game_time(change_day - 1), amount, account_id),
            make_payment(game_time(change_day), amount - 2, account_id),
        ]

    input_dfs = (
        create_df(spark, events, EVENTS_SCHEMA),
        create_df(spark, users, USERS_SCHEMA),
        create_df(spark, prior_year_cohorts, COHORTS_SCHEMA),
    )
    impact = {
        (row.population, row.channel): row
        for row in compute_change_impact(
            *input_dfs, day(change_day), LOGGED_DATES
        ).collect()
    }
    assert all(row.all_channels == (row.channel is None) for row in impact.values())

    outcomes = {key: (round(row.effect, 9), row.verdict) for key, row in impact.items()}
    assert outcomes == {
        ("new", "lifted"): (5, "raised"),
        ("new", "seasonal"): (0, "no_clear_change"),
        ("new", None): (2.5, "raised"),
        ("established", "veterans"): (-2, "lowered"),
        ("established", None): (-2, "lowered"),
    }
    variance = 2 * sum(
        np.var(amounts_by_group["lifted", is_post_change], ddof=1) / 60
        for is_post_change in (0, 1)
    )
    assert impact["new", "lifted"].std_error == pytest.approx(np.sqrt(variance))
    assert impact["established", "veterans"].std_error == pytest.approx(0, abs=1e-6)


def test_change_impact_reports_too_few_players_for_small_samples(spark, odd_dir):
    assert {row.verdict for row in operations_impact(spark, odd_dir).collect()} == {
        "too_few_players"
    }


@pytest.mark.parametrize("change", [30, 206])
def test_change_impact_rejects_dates_near_event_log_boundaries(spark, change):
    input_dfs = (
        create_df(spark, [], EVENTS_SCHEMA),
        create_df(spark, [], USERS_SCHEMA),
        create_df(spark, [], COHORTS_SCHEMA),
    )
    with pytest.raises(ValueError, match="the log covers"):
        compute_change_impact(*input_dfs, day(change), LOGGED_DATES)


def test_holdout_detects_simulated_lift_and_controls_for_baseline_imbalance(spark):
    rng = Random(4)
    events = []
    audience = []
    observations = {}

    def assign_group(change_id: int, account_id: str, treated: bool | None) -> None:
        audience.append(
            dict(
                zip(
                    CHANGE_AUDIENCE_SCHEMA.names,
                    (len(audience), change_id, account_id, treated),
                )
            )
        )

    for change_id, lift, baseline_imbalance in [(1, 3, 0), (2, 0, 12)]:
        for index in range(400):
            account_id, treated = f"{change_id}.{index}", index % 2 == 1
            pre_spend = rng.randint(5, 90) + baseline_imbalance * treated
            observations[account_id] = (
                treated,
                pre_spend,
                pre_spend + rng.randint(-4, 4) + lift * treated,
            )
            events += [
                make_payment(game_time(99), pre_spend, account_id),
                make_payment(game_time(127), observations[account_id][2], account_id),
            ]
            events += [
                make_payment(game_time(71), 999 * treated, account_id),
                make_payment(game_time(128), 999 * treated, account_id),
            ]
            assign_group(change_id, account_id, not treated)
            assign_group(change_id, account_id, treated)
    assign_group(1, "guest", True)
    assign_group(1, "9", None)
    start_dates = {
        1: day(100),
        2: day(100),
        3: day(100),
        4: day(200),
        5: None,
        6: day(-5),
    }
    changes_df = create_df(
        spark,
        [
            {"change_id": key, "start_date": start_date}
            for key, start_date in start_dates.items()
        ],
        OPERATION_CHANGES_SCHEMA,
    )
    effects_df = compute_holdout_effects(
        create_df(spark, events, EVENTS_SCHEMA),
        changes_df,
        create_df(spark, audience, CHANGE_AUDIENCE_SCHEMA),
        LOGGED_DATES,
    )
    lift_row, *_ = rows = effects_df.orderBy("change_id").collect()

    expected_verdicts = [
        "raised",
        "no_clear_change",
        "too_few_players",
        "too_early",
        "undated",
        "not_logged",
    ]
    assert [row.verdict for row in rows] == expected_verdicts
    treated, pre_spend, post_spend = np.array(list(observations.values())[:400]).T
    adjusted_groups = [
        (post_spend - np.polyfit(pre_spend, post_spend, 1)[0] * pre_spend)[
            treated == arm
        ]
        for arm in (1, 0)
    ]
    assert (lift_row.players_reached, lift_row.effect) == (
        200,
        pytest.approx(adjusted_groups[0].mean() - adjusted_groups[1].mean()),
    )
    assert lift_row.std_error == pytest.approx(
        np.sqrt(sum(group.var(ddof=1) / 200 for group in adjusted_groups))
    )


def test_every_logged_change_gets_one_verdict(spark, data_dir):
    changes_df = spark.read.parquet(f"{data_dir}/operation_changes.parquet")
    verdicts_df = change_holdout_effects(spark, data_dir).where("verdict IS NOT NULL")
    assert values(verdicts_df, "change_id") == values(changes_df, "change_id")
