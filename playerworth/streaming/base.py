"""Shared utilities for streaming jobs.

Events can arrive arbitrarily late, so no watermark could expire a key and Spark's state store would grow
into a second copy of the result. The stored table serves as the state instead: each micro-batch is reduced
to one row per key and appended, and rows with the same key are merged on read. Write cost therefore scales
with the batch rather than the table. The batch ID is committed atomically with the data, so replaying a
batch after a restart is a no-op.

Each job writes under one output directory: `table`, `checkpoint`, and optionally `state` and `quarantine`.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playerworth.sources.arrivals import (
    MAX_BATCH_BYTES,
    read_parquet_stream,
    read_text_stream,
)
from playerworth.sources.files import HadoopFileSystem, publish_once
from playerworth.sources.stored_table import StoredTable


@dataclass(frozen=True)
class Feed:
    """File source and trigger settings for a streaming job.

    Attributes:
        path: Landing directory or a single file.
        every: Trigger interval, such as "15 minutes". If unset, the job processes all available files
            and stops, which suits scheduled runs.
        batch_bytes: Approximate input size of each micro-batch, in bytes.
    """

    path: str
    every: str | None = None
    batch_bytes: int = MAX_BATCH_BYTES

    def rows(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read incoming Parquet files as a stream with the given schema."""
        return read_parquet_stream(spark, self.path, schema, self.batch_bytes)

    def text(self, spark: SparkSession) -> DataFrame:
        """Read incoming text files as a stream of lines."""
        return read_text_stream(spark, self.path, self.batch_bytes)


@dataclass(frozen=True)
class TableStream:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: StoredTable

    def wait(self) -> None:
        """Block until the query terminates, raising if it failed."""
        self.query.awaitTermination()

    def result(self) -> DataFrame:
        """Block until the query terminates, then read the target table."""
        self.wait()
        return self.table.read()


def start_foreach_batch_stream(
    df: DataFrame,
    feed: Feed,
    output_dir: str,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
) -> TableStream:
    """Start a query that calls `process_batch` on each micro-batch of `df`, resuming from the checkpoint."""
    checkpoint = f"{output_dir}/checkpoint"
    if is_batch_applied(table, 0) and not HadoopFileSystem(
        table.spark, output_dir
    ).exists(checkpoint):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so it is unknown which files {table.path} reflects"
        )
    trigger = {"processingTime": feed.every} if feed.every else {"availableNow": True}
    writer = df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return TableStream(writer.trigger(**trigger).start(), table)


def is_batch_applied(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch has already been committed to the table."""
    return table.progress.get("batch", -1) >= batch_id


def upsert_batch(table: StoredTable, batch_id: int, updates_df: DataFrame) -> None:
    """Upsert a batch exactly once. This rewrites partitions, so use it only for tables that stay small."""
    if not is_batch_applied(table, batch_id):
        table.upsert(updates_df, progress={"batch": batch_id})


def append_batch(table: StoredTable, batch_id: int, df: DataFrame) -> None:
    """Append a batch exactly once."""
    if not is_batch_applied(table, batch_id):
        table.append(df, progress={"batch": batch_id})


def quarantine_batch(df: DataFrame, output_dir: str, batch_id: int) -> None:
    """Write a batch's invalid rows to the quarantine directory exactly once."""
    publish_once(
        df.sparkSession,
        f"{output_dir}/quarantine/batch={batch_id}",
        f"batch {batch_id}",
        df.write.parquet,
    )
