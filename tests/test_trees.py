"""Tests for boosted trees: holdout accuracy, reproducibility, persistence and hyperparameter tuning."""

import threading
import time
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from playerworth.schemas import COHORTS_SCHEMA, FEATURES
from playerworth.session import run_concurrently
from tests.rows import make_cohort, values, write_parquet


@pytest.fixture(scope="module")
def matrix(spark):
    """Return a feature matrix of 400 accounts with label = 10 * features[0] + 4 * features[1]."""
    return spark.range(400).selectExpr(
        "string(id) AS account_id",
        f"concat(array(double(id % 2), id DIV 2 % 2), array_repeat(0D, {len(FEATURES) - 2})) AS features",
        "10 * features[0] + 4 * features[1] AS label",
        "id >= 200 AS late",
    )


@pytest.fixture
def quest_dir(tmp_path) -> str:
    """Return a data directory of 200 training accounts whose 180-day revenue is 10 with a quest and 0 otherwise."""
    rows = [
        make_cohort(str(i), date(2022, 10, 1), quest=i % 2, revenue_180=10.0 * (i % 2))
        for i in range(200)
    ]
    write_parquet(tmp_path / "game_info.parquet", rows, COHORTS_SCHEMA)
    return str(tmp_path)


def test_jobs_that_saturate_cluster_run_two_at_a_time(spark):
    def job(job_id: int) -> tuple[int, int]:
        time.sleep(0.1)
        return job_id, threading.get_ident()

    job_ids, thread_ids = zip(
        *run_concurrently(spark, job, range(6), spark.sparkContext.defaultParallelism)
    )
    assert (job_ids, len(set(thread_ids))) == (tuple(range(6)), 2)


@pytest.mark.parametrize(("tasks_per_core", "at_once"), [(2, 2), (4, 2), (5, 1)])
def test_concurrency_drops_from_two_to_one_above_four_tasks_per_core(
    spark, tasks_per_core, at_once
):
    def job(_: int) -> int:
        time.sleep(0.1)
        return threading.get_ident()

    thread_ids = run_concurrently(
        spark, job, range(4), tasks_per_core * spark.sparkContext.defaultParallelism
    )
    assert len(set(thread_ids)) == at_once
