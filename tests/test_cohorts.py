"""Tests for account profiles, first-week features and the jobs that maintain the cohort table."""

from datetime import date

import pytest

from playerworth import DateRange
from playerworth.operators import cohorts, first_week
from playerworth.operators.accounts import account_profiles
from playerworth.plans.cohorts import merge_cohort_updates, refresh_cohorts
from playerworth.queries.cohorts import cohort_table_backfill
from playerworth.schemas import (
    COHORT_UPDATES_SCHEMA,
    COHORTS_SCHEMA,
    EVENTS_SCHEMA,
    USERS_SCHEMA,
    SchemaError,
)
from playerworth.sources.tables import DataPaths, open_cohort_table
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
    write_parquet,
)

FIRST_DAY = DateRange(day(1), day(1))
RUN_DATE = date(2023, 8, 1)


def test_profiles_require_ids_of_digits_and_dots_and_keep_entire_latest_row(spark):
    rows = [
        make_user(account, 1, order)
        for order, account in enumerate(["1.2", "a1", "", None, "12\n", "１２"])
    ]
    rows += [make_user("12", 5, 11), make_user("12", 1, 10, initial_channel="apple")]
    profiles = account_profiles(create_df(spark, rows, USERS_SCHEMA))
    assert values(profiles, "account_id", "create_date", "channel") == [
        ("1.2", day(1), None),
        ("12", day(5), None),
    ]


def test_revenue_includes_payments_through_last_day_of_each_horizon(spark):
    payments = [
        make_payment(game_time(day_number), amount)
        for day_number, amount in [(0, 16), (7, 1), (8, 2), (180, 4), (181, 8)]
    ]
    events = create_df(spark, payments, EVENTS_SCHEMA)
    users = create_df(spark, [make_user("1", 1)], USERS_SCHEMA)
    actual = cohorts.build_cohort_rows(events, users, FIRST_DAY, day(300))
    assert actual.columns == COHORTS_SCHEMA.names
    assert values(
        actual, "pay_amount_7days", "first_pay_day", "revenue_60", "revenue_180"
    ) == [(1, 7, 3, 7)]


def test_trends_treat_inactive_days_as_zero_and_equal_values_as_no_increase(spark):
    rows = [
        make_session(day_number, seconds=60 * minutes)
        for day_number, minutes in [(1, 10), (3, 20), (6, 30), (7, 40)]
    ]
    rows += [
        make_session(1, "2", 0.3),
        make_session(2, "2", 0.1),
        make_session(2, "2", 0.2),
    ]
    users = create_df(spark, [make_user("1", 1, 0), make_user("2", 1, 1)], USERS_SCHEMA)
    trends = cohorts.compute_first_week_features(
        create_df(spark, rows, EVENTS_SCHEMA), users, FIRST_DAY, first_week.TRENDS
    )
    account_1, account_2 = values(
        trends, "account_id", "online_time_slope", "online_time_slope_count"
    )
    assert account_1 == ("1", pytest.approx(130 / 28), 3)
    assert account_2[2] == 0


def _compute_first_week_features(
    spark, family: first_week.FeatureFamily, rows: list[dict]
) -> dict:
    users = create_df(spark, [make_user("1", 1)], USERS_SCHEMA)
    features = cohorts.compute_first_week_features(
        create_df(spark, rows, EVENTS_SCHEMA), users, FIRST_DAY, family
    ).drop("account_id")
    return {name: value for name, value in features.first().asDict().items() if value}


def test_computes_ad_features(spark):
    ads = [(3, 0.5, 3), (3, float("nan"), None), (7, 0.25, 11), (8, 9.0, 9)]
    rows = [
        make_event(
            "iaa_end", game_time(day_number), iaa_income=income, iaa_click=clicks
        )
        for day_number, income, clicks in ads
    ]
    expected = {
        "iaa_count_7days": 3,
        "iaa_income_7days": 0.75,
        "iaa_click_avg": 2,
        "iaa_first_day": 3,
    }
    assert _compute_first_week_features(spark, first_week.ADS, rows) == expected


def test_computes_battle_features(spark):
    rows = [
        make_event(
            "game_ranked_end",
            game_time(1),
            game_result="勝利",
            is_real=True,
            power_diff=10,
            ping=30,
            rank_class=2,
        ),
        make_event(
            "game_ranked_end", game_time(1), is_real=True, power_diff=20, ping=30
        ),
        make_event(
            "game_unranked_end",
            game_time(1),
            is_real=False,
            power_diff=-60,
            rank_class=5,
        ),
        make_event("game_unranked_end", game_time(2), ping=90),
        make_event("game_ranked_start", game_time(2), game_result="勝利", rank_class=9),
    ]
    assert _compute_first_week_features(spark, first_week.BATTLES, rows) == {
        "battle": 4,
        "battle_real_count": 2,
        "battle_real": 0.5,
        "battle_win_ratio": 0.25,
        "battle_real_win_ratio": 0.5,
        "battle_power_diff": -10,
        "battle_real_power_diff": 15,
        "battle_ping": 50,
        "battle_rank_class": 5,
    }


def test_computes_currency_features(spark):
    diamond_spends = [
        ("coin", 5),
        ("coin", 2),
        ("coin", -4),
        ("sticker", 1),
        ("unlisted", 6),
    ]
    rows = [
        make_event(
            "diamond_consume", game_time(2), sink=sink, diamond_consume_amount=amount
        )
        for sink, amount in diamond_spends
    ]
    rows.append(
        make_event(
            "sapphire_consume",
            game_time(7),
            sapphire_consume_amount=21,
            diamond_consume_amount=99,
        )
    )
    assert _compute_first_week_features(spark, first_week.CURRENCY, rows) == {
        "diamond_coin": 7,
        "diamond_sticker": 1,
        "diamond_consume": 14,
        "diamond_consume_avg": 2,
        "sapphire_consume": 21,
        "sapphire_consume_avg": 3,
    }


def test_computes_progress_features(spark):
    rows = [
        make_event("development_talent", game_time(day_number))
        for day_number in (1, 4, 4, 8, 8, 8)
    ]
    rows += [
        make_event("daily_quest", game_time(7)),
        make_session(2, level_training=6),
        make_session(3, level_training=4),
    ]
    expected = {"quest": 1, "talent_sum": 3, "talent_max_count": 2, "level_training": 6}
    assert _compute_first_week_features(spark, first_week.PROGRESS, rows) == expected


def test_backfill_without_accounts_in_range_returns_empty_table(spark, tmp_path):
    write_parquet(tmp_path / "game_events.parquet", [make_session(1)], EVENTS_SCHEMA)
    write_parquet(tmp_path / "game_users.parquet", [make_user("1", -400)], USERS_SCHEMA)
    assert cohort_table_backfill(spark, str(tmp_path)).isEmpty()


def test_refresh_without_registrations_in_range_writes_nothing(
    spark, odd_dir, tmp_path
):
    data_paths = DataPaths(odd_dir)
    table_path = tmp_path / "cohorts"
    assert (
        refresh_cohorts(
            spark,
            data_paths.events,
            data_paths.users,
            str(table_path),
            date(2010, 1, 1),
        )
        == 0
    )
    assert not table_path.exists()


def test_merge_upserts_entire_rows_and_quarantines_null_account_ids(spark, tmp_path):
    existing_rows = [
        make_cohort("1", day(1), channel="a", quest=1.0),
        make_cohort("2", day(1), channel="b", quest=2.0),
    ]
    table = open_cohort_table(spark, str(tmp_path / "cohorts")).create(
        create_df(spark, existing_rows, COHORTS_SCHEMA)
    )
    updates = [
        make_cohort("2", day(40), channel="banana", quest=float("nan"), update_id=9),
        make_cohort("2", day(1), channel="stale", quest=5.0, update_id=8),
        make_cohort("3", None, channel="c", quest=3.0, update_id=1),
        make_cohort(None, day(1), update_id=2),
    ]
    updates_path = write_parquet(
        tmp_path / "updates.parquet", updates, COHORT_UPDATES_SCHEMA
    )

    for _ in range(2):
        assert (
            merge_cohort_updates(
                spark, updates_path, table.path, str(tmp_path / "quarantine")
            )
            == 2
        )

    assert values(table.read(), "account_id", "register_date", "channel", "quest") == [
        ("1", day(1), "a", 1),
        ("2", day(40), "banana", None),
        ("3", None, "c", 3),
    ]
    assert values(spark.read.parquet(str(tmp_path / "quarantine")), "update_id") == [2]


def test_merge_ignores_stale_update_after_another_job_rewrites_partition(
    spark, tmp_path
):
    table = open_cohort_table(spark, str(tmp_path / "cohorts"))

    def merge_update(update_id: int) -> None:
        rows = [make_cohort("1", day(1), quest=update_id, update_id=update_id)]
        updates_path = write_parquet(
            tmp_path / f"{update_id}.parquet", rows, COHORT_UPDATES_SCHEMA
        )
        merge_cohort_updates(
            spark, updates_path, table.path, str(tmp_path / f"quarantine-{update_id}")
        )

    merge_update(9)
    table.upsert(create_df(spark, [make_cohort("2", day(2))], COHORTS_SCHEMA))
    merge_update(8)
    assert values(table.read(), "account_id", "quest") == [("1", 9), ("2", None)]


def test_merge_rejects_updates_with_missing_columns(spark, tmp_path):
    updates_path = write_parquet(
        tmp_path / "updates.parquet", [], COHORT_UPDATES_SCHEMA[:-1]
    )
    with pytest.raises(SchemaError, match="revenue_180"):
        merge_cohort_updates(
            spark, updates_path, str(tmp_path / "cohorts"), str(tmp_path / "quarantine")
        )
