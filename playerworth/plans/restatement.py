"""Keep the event tracker in sync when cohort rows are overwritten."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerworth.functions.columns import array_of
from playerworth.models.linear import MODEL_VERSION
from playerworth.operators.cohorts import get_latest_updates
from playerworth.operators.forecasts import score_cohorts
from playerworth.operators.scoring import (
    MAX_PAYLOAD_RECORDS,
    add_event_metadata,
    diff_events,
    build_payloads,
)
from playerworth.plans.cohorts import merge_cohort_updates
from playerworth.schemas import COHORT_UPDATES_SCHEMA, NUMERIC_FEATURES
from playerworth.session import materialize
from playerworth.sources.files import fingerprint_input, publish_once
from playerworth.sources.model_registry import ModelRegistry
from playerworth.sources.reports import write_csv
from playerworth.sources.scoring_files import write_payloads
from playerworth.sources.tables import open_cohort_table, read_table


def restate_predictions(
    spark: SparkSession,
    updates_path: str,
    table_path: str,
    registry_path: str,
    output_path: str,
    max_records: int = MAX_PAYLOAD_RECORDS,
) -> DataFrame:
    """Upsert cohort updates and publish only the new or changed predictions.

    `output_path/changes` contains the tracker's `payloads`, the event ids made `stale` by a corrected date, a
    `quarantine` of accounts with infinite feature values, and all `actions`, which are also returned. Only the
    updated accounts are scored.

    The old predictions can only be computed from the pre-merge table, so that directory is published atomically
    before the merge. A rerun or restart detects it and only completes the merge.
    """

    def write_changes(changes_path: str) -> None:
        table = open_cohort_table(spark, table_path)
        registry = ModelRegistry(spark, registry_path)
        updates = materialize(
            get_latest_updates(read_table(spark, updates_path, COHORT_UPDATES_SCHEMA))
        )
        stored_rows = materialize(table.read().join(updates, "account_id", "left_semi"))
        merged_rows = materialize(table.newest_wins("update_id")(stored_rows, updates))
        invalid_rows = merged_rows.filter(
            F.arrays_overlap(array_of(NUMERIC_FEATURES), F.lit([-math.inf, math.inf]))
        )
        invalid_rows.write.parquet(f"{changes_path}/quarantine")

        versions = registry.monthly_versions()
        encoders = registry.encoders(versions)
        event_dfs = (
            add_event_metadata(score_cohorts(df, versions, encoders))
            for df in (stored_rows, merged_rows)
        )
        actions = diff_events(*event_dfs)
        actions.join(invalid_rows, "account_id", "left_anti").select(
            *actions.columns
        ).write.parquet(f"{changes_path}/actions")

        actions = spark.read.parquet(f"{changes_path}/actions")
        write_csv(
            actions.filter("action = 'stale'").select("event_id"),
            f"{changes_path}/stale",
        )
        upserts = actions.filter("action != 'stale'")
        payloads = build_payloads(
            upserts, [MODEL_VERSION], "event_id", datetime.now(UTC), max_records
        )
        write_payloads(payloads, f"{changes_path}/payloads")

    publish_once(
        spark,
        f"{output_path}/changes",
        fingerprint_input(spark, updates_path),
        write_changes,
    )
    merge_cohort_updates(
        spark, updates_path, table_path, f"{output_path}/without_account"
    )
    return spark.read.parquet(f"{output_path}/changes/actions")
