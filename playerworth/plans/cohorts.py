"""Jobs that load and update the stored cohort table. Each makes a single commit, so it is safe to rerun."""

import logging
from datetime import date

from pyspark.sql import SparkSession

from playerworth.dates import DateRange, refresh_range
from playerworth.operators.cohorts import build_cohort_rows, get_latest_updates
from playerworth.rules import DEFAULT_RULES, GameRules
from playerworth.schemas import COHORT_UPDATES_SCHEMA
from playerworth.session import materialize
from playerworth.sources.files import fingerprint_input, publish_once
from playerworth.sources.stored_table import StoredTable
from playerworth.sources.tables import (
    open_cohort_table,
    read_cohorts,
    read_events,
    read_table,
    read_users,
)

logger = logging.getLogger(__name__)


def import_cohorts(
    spark: SparkSession, export_path: str, table_path: str
) -> StoredTable:
    """Create a stored cohort table from a Parquet export."""
    return open_cohort_table(spark, table_path).create(read_cohorts(spark, export_path))


def refresh_cohorts(
    spark: SparkSession,
    events_path: str,
    users_path: str,
    table_path: str,
    run_date: date,
    registration_range: DateRange | None = None,
    rules: GameRules = DEFAULT_RULES,
) -> int:
    """Recompute and upsert the accounts registered in `registration_range`, and return the number of rows written.

    The range defaults to accounts whose 180-day revenue window is still open on `run_date`. Pass an explicit
    range to backfill older accounts. Accounts outside the range are left unchanged.
    """
    registration_range = registration_range or refresh_range(run_date)
    events = read_events(spark, events_path)
    users = read_users(spark, users_path)
    cohorts = materialize(
        build_cohort_rows(events, users, registration_range, run_date, rules)
    )
    if row_count := cohorts.count():
        open_cohort_table(spark, table_path).upsert(cohorts)
    logger.info(
        "wrote %d rows to %s for the registrations of %s",
        row_count,
        table_path,
        registration_range,
    )
    return row_count


def merge_cohort_updates(
    spark: SparkSession, updates_path: str, table_path: str, quarantine_path: str
) -> int:
    """Upsert each account's latest update unless the stored row is newer, and return the batch's account count.

    Rows with a null account id are written to `quarantine_path`, which must be unique to this batch.
    """
    updates = read_table(spark, updates_path, COHORT_UPDATES_SCHEMA)
    fingerprint = fingerprint_input(spark, updates_path)
    publish_once(
        spark,
        quarantine_path,
        fingerprint,
        updates.filter("account_id IS NULL").write.parquet,
    )
    table = open_cohort_table(spark, table_path)
    latest_updates = materialize(get_latest_updates(updates))
    if account_count := latest_updates.count():
        table.upsert(latest_updates, table.newest_wins("update_id"))
    logger.info(
        "merged %d accounts from %s into %s", account_count, updates_path, table_path
    )
    return account_count
