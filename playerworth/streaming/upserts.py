"""Streaming upserts that keep the latest version of each row, regardless of arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playerworth.operators import scoring
from playerworth.operators.cohorts import get_latest_updates
from playerworth.operators.merging import keep_last
from playerworth.schemas import (
    COHORT_UPDATES_SCHEMA,
    DATE,
    DOUBLE,
    LONG,
    SCORING_LINES_SCHEMA,
    STRING,
    columns,
)
from playerworth.session import materialize
from playerworth.sources.model_registry import ModelRegistry
from playerworth.sources.scoring_files import (
    is_line_table,
    add_line_numbers,
    add_file_metadata,
)
from playerworth.sources.stored_table import TableLayout, PartitionPeriod, StoredTable
from playerworth.sources.tables import open_cohort_table
from playerworth.streaming.base import (
    Feed,
    TableStream,
    append_batch,
    quarantine_batch,
    start_foreach_batch_stream,
)

PREDICTIONS_LAYOUT = TableLayout(
    columns(
        event_id=STRING,
        account_id=STRING,
        ts_replace=LONG,
        pred=DOUBLE,
        file_id=LONG,
        line_no=LONG,
        register_date_utc8=DATE,
    ),
    ("event_id",),
    "register_date_utc8",
    PartitionPeriod.MONTH,
    fold=partial(keep_last, keys=["event_id"], order=["file_id", "line_no"]),
)
_FILE_IDS_PER_BATCH = 10**9


def start_cohort_updates(
    spark: SparkSession, feed: Feed, output_dir: str
) -> TableStream:
    """Start a stream that upserts cohort updates into the new or existing table at `output_dir/table`."""
    table = open_cohort_table(spark, f"{output_dir}/table")

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        append_batch(table, batch_id, get_latest_updates(updates_df))

    return start_foreach_batch_stream(
        feed.rows(spark, COHORT_UPDATES_SCHEMA), feed, output_dir, table, process_batch
    )


def start_scoring(
    spark: SparkSession, feed: Feed, registry_path: str, output_dir: str
) -> TableStream:
    """Start a scoring stream that keeps the latest prediction per event ID, ordered by file and line number.

    The source is either a line table, ordered by `file_id`, or a directory of CSV files, ordered by batch
    and then by file name. A CSV file with an invalid header is quarantined in full. The production model
    is loaded once at startup.
    """
    table = StoredTable(spark, f"{output_dir}/table", PREDICTIONS_LAYOUT)
    model = ModelRegistry(spark, registry_path).production().model

    def score_batch(validated_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(validated_df)
        quarantine_batch(scoring.get_rejected_lines(validated_df), output_dir, batch_id)
        predictions_df = scoring.build_prediction_events(
            scoring.get_accepted_lines(validated_df), model
        )
        append_batch(table, batch_id, PREDICTIONS_LAYOUT.fold(predictions_df))

    def score_lines(lines_df: DataFrame, batch_id: int) -> None:
        score_batch(scoring.validate_lines(lines_df), batch_id)

    def score_files(text_df: DataFrame, batch_id: int) -> None:
        lines_df = add_line_numbers(
            text_df, first_file_id=batch_id * _FILE_IDS_PER_BATCH + 1
        )
        score_batch(scoring.validate_lines(lines_df, trusted="has_header"), batch_id)

    if is_line_table(feed.path):
        return start_foreach_batch_stream(
            feed.rows(spark, SCORING_LINES_SCHEMA), feed, output_dir, table, score_lines
        )
    return start_foreach_batch_stream(
        add_file_metadata(feed.text(spark)), feed, output_dir, table, score_files
    )
