"""Tests for churn labels, behaviour snapshots and the churn classifier."""

from datetime import date

import pytest

from playerworth import DateRange
from playerworth.models.churn import CHURN_FEATURES, ChurnClassifier
from playerworth.operators import churn, daily
from playerworth.operators.accounts import account_profiles
from playerworth.operators.snapshots import (
    SNAPSHOTS_SCHEMA,
    to_series_arrays,
    build_behaviour_snapshots,
)
from playerworth.plans.churn import predict_churn, score_churn_risk, store_snapshots
from playerworth.plans.daily_metrics import refresh_daily_metrics
from playerworth.queries.churn import churn_classifier, churn_scoring
from playerworth.schemas import EVENTS_SCHEMA, USERS_SCHEMA
from playerworth.sources.model_registry import ModelNotFoundError
from playerworth.sources.tables import DataPaths
from tests.comparing import assert_same_rows, run_reference_sql
from tests.rows import (
    game_time,
    day,
    make_event,
    create_df,
    make_payment,
    make_session,
    make_user,
    values,
)


def _profiles(spark, **registration_days: int):
    rows = [
        make_user(name.lstrip("_"), day_number, order)
        for order, (name, day_number) in enumerate(registration_days.items())
    ]
    return account_profiles(create_df(spark, rows, USERS_SCHEMA))


def test_churn_labels_only_count_returns_in_next_five_days(spark):
    return_days = {"1": 22, "2": 23, "3": 27, "4": 28}
    rows = [make_session(21, account) for account in return_days]
    rows += [
        make_session(day_number, account, seconds=0)
        for account, day_number in return_days.items()
    ]
    metrics = daily.compute_daily_online_time(create_df(spark, rows, EVENTS_SCHEMA))
    profiles = _profiles(spark, _1=1, _2=1, _3=1, _4=1)

    def collect_labels(observed_through: int) -> list:
        labels = churn.churn_labels(metrics, profiles, day(observed_through))
        return [label for _, label in values(labels, "account_id", "lost")]

    assert collect_labels(30) == [1, 0, 0, 1]
    assert collect_labels(26) == [None, 0, None, None]


def test_computes_churn_rate_and_trailing_three_week_revenue(spark):
    rows = [make_session(30, account) for account in "123"] + [
        make_session(32, "1", seconds=0)
    ]
    rows += [
        make_payment(game_time(30), 5),
        make_payment(game_time(10), 2, "2"),
        make_payment(game_time(9), 99, "2"),
        make_payment(game_time(31), 99, "3"),
    ]
    users = [
        make_user("1", 1, 0, initial_channel="apple"),
        make_user("2", 1, 1, initial_channel="apple"),
        make_user("3", 1, 2),
    ]
    metrics = daily.aggregate_days(
        create_df(spark, rows, EVENTS_SCHEMA), ["online_time", "paid"]
    )
    rates = churn.churn_rate_by_channel(
        metrics, account_profiles(create_df(spark, users, USERS_SCHEMA)), day(36)
    )
    assert values(rates, *rates.columns) == [
        (day(31), 0, 1, 1, 1, 0, 0),
        (day(31), 1, 2, 1, 0.5, 7, 2),
    ]


def test_snapshots_pivot_daily_metrics_and_impute_match_gaps_from_all_candidates(spark):
    def make_match_starts(account: str, gap_seconds: int) -> list[dict]:
        return [
            make_event("game_ranked_start", game_time(20, seconds=offset), account)
            for offset in (0, gap_seconds)
        ]

    rows = [
        make_session(day_number, seconds=60 * day_number)
        for day_number in (0, 1, 7, 8, 21, 22)
    ]
    rows += [
        *make_match_starts("1", 100),
        make_session(21, "2"),
        *make_match_starts("2", 900),
        make_session(21, "3"),
        *make_match_starts("no sessions", 5000),
    ]
    profiles = _profiles(spark, _1=2, _2=19, _3=8)
    metrics = daily.daily_metrics(create_df(spark, rows, EVENTS_SCHEMA))
    snapshots = build_behaviour_snapshots(
        metrics, profiles, DateRange(day(22), day(22))
    )
    account_1, account_3 = snapshots.orderBy("account_id").collect()

    assert snapshots.columns == SNAPSHOTS_SCHEMA.names and len(SNAPSHOTS_SCHEMA) == 260
    assert [
        account_1[f"online_time_{day_index}"] for day_index in (1, 2, 7, 8, 21)
    ] == [1, 0, 7, 8, 21]
    assert [account_1[f"online_time_week_{week}"] for week in (1, 2, 3)] == [8, 8, 21]
    assert (account_1.game_ranked_next_time_20, account_3.game_ranked_next_time_20) == (
        100,
        900,
    )
    assert (
        account_3.create_days,
        account_3.game_ranked_next_time_19,
        account_3.level_21,
    ) == (14, None, None)


def test_overlapping_runs_from_events_and_stored_metrics_match_single_run(
    spark, odd_dir, tmp_path
):
    data_paths = DataPaths(odd_dir)
    table_path = str(tmp_path / "snapshots")
    store_snapshots(
        spark,
        data_paths.events,
        data_paths.users,
        table_path,
        date(2023, 2, 16),
        date(2023, 7, 26),
    )
    metrics_table = refresh_daily_metrics(
        spark, data_paths.events, str(tmp_path / "daily")
    )
    table = store_snapshots(
        spark,
        metrics_table.path,
        data_paths.users,
        table_path,
        date(2023, 1, 22),
        date(2023, 2, 22),
    )
    assert_same_rows(
        to_series_arrays(table.read()).toArrow(),
        run_reference_sql("churn_snapshot_table", odd_dir),
    )


def test_classifier_meets_auc_and_calibration_thresholds_on_holdout_dates(
    spark, large_data_dir
):
    predictions = churn_classifier(spark, large_data_dir).toPandas()
    is_churned = predictions.lost == 1
    roc_auc = (
        predictions.probability.rank()[is_churned].mean() - (is_churned.sum() + 1) / 2
    ) / (~is_churned).sum()

    assert predictions.date.min() == date(2023, 6, 6)
    assert predictions.probability.between(0, 1).all()
    assert roc_auc > 0.7
    assert predictions.probability.mean() == pytest.approx(is_churned.mean(), abs=0.03)


def test_scoring_ranks_players_with_saved_model_and_leaves_unknown_labels_null(
    spark, data_dir
):
    predictions = churn_scoring(spark, data_dir).toArrow()
    labels = run_reference_sql("churn_labels", data_dir)
    labels = labels.filter(
        [label_date >= date(2023, 7, 1) for label_date in labels["date"].to_pylist()]
    )
    assert_same_rows(predictions.select(labels.column_names), labels)

    ranked = predictions.to_pandas().sort_values(
        ["probability", "account_id"], ascending=[False, True]
    )
    assert list(ranked.risk_rank) == list(ranked.groupby("date").cumcount() + 1)
    assert set(ranked[ranked.date == date(2023, 8, 1)].lost.isna()) == {True}
    joined = ranked.merge(
        churn_classifier(spark, data_dir).toPandas(), on=["account_id", "date"]
    )
    assert len(joined) > 100 and list(joined.probability_x) == pytest.approx(
        list(joined.probability_y), abs=1e-4
    )


def test_scoring_raises_instead_of_training_when_model_is_missing(
    spark, odd_dir, tmp_path
):
    data_paths = DataPaths(odd_dir)
    with pytest.raises(ModelNotFoundError):
        score_churn_risk(
            spark,
            data_paths.events,
            data_paths.users,
            str(tmp_path / "model"),
            str(tmp_path / "risk"),
            day(50),
        )
    assert not list(tmp_path.iterdir())


def test_classifier_handles_null_features_and_single_class(spark, tmp_path):
    rows = [
        {"account_id": "1", "date": day(day_number), "initial_channel": 0, "lost": 0}
        for day_number in (1, 2, 7, 8)
    ]
    predictions = predict_churn(
        create_df(spark, rows, SNAPSHOTS_SCHEMA), day(2), str(tmp_path / "model")
    )
    assert values(predictions, "date", "probability") == [(day(8), 0)]
    assert (
        tuple(ChurnClassifier.load(spark, str(tmp_path / "model")).features)
        == CHURN_FEATURES
    )
