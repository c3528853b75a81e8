"""Tests for category encoding, scaling, ranking and fold assignment."""

from itertools import combinations
from math import sqrt

import pytest

from playerworth.operators import folds
from playerworth.operators.encoding import CategoryEncoders
from playerworth.queries.preparation import encoded_test_weeks, shuffled_folds
from playerworth.schemas import CATEGORY_FEATURES, DOUBLE, INT, STRING, columns
from tests.rows import create_df, values


def _create_labelled_df(spark, *category_label_pairs: tuple):
    schema = columns(
        model=INT,
        account_id=STRING,
        **dict.fromkeys(CATEGORY_FEATURES, STRING),
        label=DOUBLE
    )
    rows = [
        {
            "model": 1,
            "account_id": str(index),
            **dict.fromkeys(CATEGORY_FEATURES, category),
            "label": label,
        }
        for index, (category, label) in enumerate(category_label_pairs)
    ]
    return create_df(spark, rows, schema)


def test_reloaded_encoders_use_target_means_country_smoothing_and_prior_fallback(
    spark, tmp_path
):
    training_df = _create_labelled_df(
        spark, ("a", 10), ("a", 20), ("a", 30), ("b", 0), (None, 40)
    )
    CategoryEncoders.fit(training_df, "model").save(str(tmp_path / "encoders"))
    encoders = CategoryEncoders.load(spark, str(tmp_path / "encoders"))
    encoded_df = encoders.encode(
        _create_labelled_df(spark, ("a", 0), ("b", 0), ("0", 0), ("A", 999))
    )
    assert values(encoded_df, "account_id", "channel", "country", "unseen") == [
        ("0", 20, 20, 0),
        ("1", 0, pytest.approx(200 / 11), 0),
        ("2", 40, pytest.approx(240 / 11), 0),
        ("3", 20, 20, 3),
    ]


def test_contiguous_folds_assign_remainder_to_first_folds_even_with_fewer_rows_than_folds(
    spark,
):
    df = spark.range(26).selectExpr(
        "int(id >= 23) AS model", "string(id) AS account_id"
    )
    fold_sizes = values(
        folds.assign_contiguous_folds(df, "model").groupBy("model", "fold").count(),
        "model",
        "fold",
        "count",
    )
    assert [size for _, _, size in fold_sizes] == [
        3,
        3,
        3,
        2,
        2,
        2,
        2,
        2,
        2,
        2,
        1,
        1,
        1,
    ]


def test_shuffled_folds_are_balanced_and_independent(spark, data_dir):
    assignments = (
        shuffled_folds(spark, data_dir)
        .toPandas()
        .pivot(index="account_id", columns="repeat")["fold"]
    )
    expected = pytest.approx(len(assignments) / 10, abs=2 * sqrt(len(assignments)) + 1)
    assert list(assignments.columns) == list(range(50))
    assert all(
        (assignments[repeat] == fold).sum() == expected
        for repeat in assignments
        for fold in range(10)
    )
    assert all(
        (assignments[repeat_a] == assignments[repeat_b]).sum() == expected
        for repeat_a, repeat_b in combinations(assignments, 2)
    )


def test_fold_assignment_is_independent_of_other_rows_and_partitioning(spark):
    accounts_df = spark.range(40).selectExpr("string(id) AS account_id")
    all_assignments = folds.shuffled_folds(accounts_df, repeats=2).collect()
    subset_assignments = folds.shuffled_folds(
        accounts_df.where("account_id > '2'").repartition(3), repeats=2
    ).collect()
    assert set(subset_assignments) < set(all_assignments)
