"""Helpers for running Python functions over Arrow batches with bounded memory usage."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable], schema: StructType | str
) -> DataFrame:
    """Apply `work` with `mapInArrow`, limiting batch size in bytes so that wide rows are safe to process.

    Each batch is held twice off-heap, and Spark's default allows tens of megabytes, so the limit is set to
    `BATCH_BYTES` unless the session already configures one. Python workers are reused across tasks, so unused
    memory is returned to the OS at the end of each task.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)

    def process_partition(batches: Batches) -> Batches:
        yield from work(batches)
        _release_unused_memory()

    return rows.mapInArrow(process_partition, schema)


def _release_unused_memory() -> None:
    """Return freed memory to the OS. Arrow and libc each retain freed memory that the other cannot reuse."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
