"""Spark session setup and the shared directory for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
# Above this many concurrent jobs, Spark's scheduler is the bottleneck regardless of cluster size.
MAX_CONCURRENT_JOBS = 128
# Jobs with more tasks per core run sequentially: their idle time is negligible and they need the memory.
MAX_PAIRED_TASKS_PER_CORE = 4

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams and jobs with many steps would otherwise evict and recompile their own generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_materialized: WeakSet[DataFrame] = WeakSet()


def build_session(
    app_name: str = "playerworth", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master, memory and shared directory come from the cluster config."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in `spark.checkpoint.dir`.

    Only a local session without that setting falls back to a temporary folder. On a cluster such a
    folder would vanish with its machine, so there the missing setting is an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or checkpoint_dir
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="playerworth-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory once, so downstream reads tolerate executor loss."""
    if df not in _materialized:
        get_shared_dir(df.sparkSession)
        df = df.checkpoint()
        _materialized.add(df)
    return df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Arrow makes it a local relation that needs no tasks."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    tasks_per_job: int = 1,
) -> list[Result]:
    """Run one independent Spark action per item concurrently and return the results in input order.

    Small jobs are mostly idle, so the thread pool is sized from `tasks_per_job` to give each core two tasks.
    With higher concurrency, jobs would only evict each other's cached data. Jobs that saturate the cluster
    still run in pairs, so that one makes progress while the other is between stages.
    """
    cores = spark.sparkContext.defaultParallelism
    n_jobs = (
        max(2, math.ceil(2 * cores / tasks_per_job))
        if tasks_per_job <= MAX_PAIRED_TASKS_PER_CORE * cores
        else 1
    )
    pool = ThreadPoolExecutor(min(n_jobs, MAX_CONCURRENT_JOBS))
    try:
        # Each call gets its own copy of the caller's local properties, since Spark mutates them during execution.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
