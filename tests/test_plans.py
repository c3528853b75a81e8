"""Tests for the physical plan properties that jobs need to scale to large datasets."""

import re

import pytest
from pyspark.sql import functions as F

from playerworth.dates import DateRange
from playerworth.operators import cohorts, daily, matches, snapshots
from playerworth.operators.accounts import account_profiles
from playerworth.plans.churn import compute_snapshots
from playerworth.plans.scoring import score_stored_cohorts
from playerworth.queries.catalog import QUERIES
from playerworth.queries.settings import REGISTRATION_DATES, RUN_DATE, SNAPSHOT_DATES
from playerworth.schemas import EVENTS_SCHEMA, NUMERIC_FEATURES, USERS_SCHEMA
from playerworth.session import materialize
from playerworth.sources.tables import DataPaths, read_events, read_users
from tests.rows import game_time, day, create_df, make_session, make_user, values

NON_SCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "EvalPython",
)


@pytest.fixture
def plan_of(capsys, spark_conf):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled.

    The function also asserts that the plan contains no non-scalable patterns.
    """
    spark_conf("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(df) -> str:
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not [
            operator for operator in NON_SCALABLE_PLAN_PATTERNS if operator in plan
        ]
        return plan

    return explain


def _count_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("account_profiles", 1),
        ("daily_session_metrics", 1),
        ("match_durations", 1),
        ("trailing_week_activity", 2),
        ("churn_labels", 3),
        ("churn_rate_by_channel", 4),
        ("first_week_trends", 3),
        ("shuffled_folds", 0),
        ("training_matrix", 0),
        ("top_predicted_players", 1),
    ],
)
def test_queries_do_not_exceed_expected_shuffle_count(
    spark, odd_dir, plan_of, name, shuffles
):
    assert (
        _count_operators(plan_of(QUERIES[name](spark, odd_dir)), "Exchange") <= shuffles
    )


def test_event_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["first_week_ads"](spark, odd_dir))
    assert (
        "EqualTo(event_name,iaa_end)" in plan
        and "GreaterThanOrEqual(event_time," in plan
    )
    assert "detail" not in plan and "pay_amount" not in plan


def test_cohort_features_use_single_join(spark, odd_dir, plan_of):
    paths = DataPaths(odd_dir)
    events_df = read_events(spark, paths.events)
    users_df = read_users(spark, paths.users)
    plan = plan_of(
        cohorts.build_cohort_rows(events_df, users_df, REGISTRATION_DATES, RUN_DATE)
    )
    assert [
        _count_operators(plan, name)
        for name in ("SortMergeJoin", "Scan parquet", "Scan ExistingRDD")
    ] == [1, 2, 2]
    assert plan.count("GreaterThanOrEqual(event_time,") == 2 and "detail" not in plan


def test_cohort_rows_aggregate_only_first_week_of_new_accounts(spark, monkeypatch):
    captured_dfs = []
    original_aggregate_days = daily.aggregate_days
    monkeypatch.setattr(
        daily,
        "aggregate_days",
        lambda df, *args: captured_dfs.append(df) or original_aggregate_days(df, *args),
    )
    events_df = create_df(
        spark,
        [
            make_session(day_number, account_id)
            for day_number in range(1, 40)
            for account_id in "123"
        ],
        EVENTS_SCHEMA,
    )
    users_df = create_df(
        spark, [make_user("1", 10, 0), make_user("2", -50, 1)], USERS_SCHEMA
    )
    cohorts_df = cohorts.build_cohort_rows(
        events_df, users_df, DateRange(day(1), day(30)), day(300)
    )
    assert values(cohorts_df, "account_id", "online_time_day1", "online_time_day7") == [
        ("1", 10, 10)
    ]
    assert values(captured_dfs[0], "account_id", "event_time") == [
        ("1", game_time(day_number)) for day_number in range(10, 17)
    ]


def test_snapshots_add_wide_columns_only_after_last_shuffle(spark, odd_dir, plan_of):
    paths = DataPaths(odd_dir)
    plan = plan_of(compute_snapshots(spark, paths.events, paths.users, SNAPSHOT_DATES))
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE)
    assert exchanges and not any(
        "seen_values" in exchange or "history" in exchange for exchange in exchanges
    )


def test_snapshots_shuffle_daily_metrics_by_account_once(
    spark, odd_dir, plan_of, monkeypatch
):
    paths, captured_dfs = DataPaths(odd_dir), []
    monkeypatch.setattr(
        snapshots,
        "materialize",
        lambda df: captured_dfs.append(df.select("*")) or materialize(df),
    )
    daily_df = materialize(daily.daily_metrics(read_events(spark, paths.events)))
    snapshots_df = snapshots.build_behaviour_snapshots(
        daily_df, account_profiles(read_users(spark, paths.users)), SNAPSHOT_DATES
    )
    plans = "".join(map(plan_of, [*captured_dfs, snapshots_df]))
    account_shuffle_inputs = re.findall(
        r"Exchange\nInput (.*)\nArguments: hashpartitioning\(account_id", plans
    )
    assert sum("online_time" in columns for columns in account_shuffle_inputs) == 1


def test_scoring_avoids_higher_order_functions_and_prunes_unused_features(
    spark, odd_dir, plan_of
):
    scored_df, versions = score_stored_cohorts(
        spark, DataPaths(odd_dir).cohorts, odd_dir
    )
    plan = plan_of(scored_df.select("account_id", "pred"))
    scanned_features = set(re.findall(r"(\w+):double", plan)) & set(NUMERIC_FEATURES)
    assert "lambda" not in plan and len(scanned_features) < len(NUMERIC_FEATURES)
    assert scanned_features == {
        name for version in versions for name in version.model.coefficients
    } & set(NUMERIC_FEATURES)


def test_top_players_limit_is_applied_before_shuffle(spark, odd_dir, plan_of):
    assert re.search(
        r"row_number\(\), 100, Partial",
        plan_of(QUERIES["top_predicted_players"](spark, odd_dir)),
    )


def test_match_pairing_spreads_skewed_account_day_across_partitions(spark, spark_conf):
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    events_df = spark.range(86_400).selectExpr(
        "'1' AS account_id",
        "TIMESTAMP_NTZ '2023-01-01 08:00:00' + make_dt_interval(0, 0, 0, id) AS event_time",
        "IF(id = 86399, 'game_ranked_end', 'game_ranked_start') AS event_name",
    )
    partition_counts_df = (
        matches.match_durations(matches.extract_match_events(events_df))
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(row_count for _, row_count in partition_counts_df.collect()) < 86_400 / 4
    assert daily.compute_match_metrics(events_df).first().game_ranked_time == sum(
        range(86_400)
    )
