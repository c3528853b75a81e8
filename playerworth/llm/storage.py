"""Helpers for tables and files on storage shared by all executors."""

import os

import pyarrow.fs
from pyspark.sql import DataFrame

from playerworth.session import new_scratch_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row can be several megabytes, so the Parquet writer must check its buffer size starting from the first row.
_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `df` to a new Parquet directory and return a DataFrame that reads it back.

    This truncates the lineage, so the upstream shuffle files are no longer needed and are cleaned up immediately.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(
            path, partitionBy=list(partition_by) or None
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def write_scratch_table(df: DataFrame, purpose: str) -> DataFrame:
    """`write_table` to a fresh folder under `spark.checkpoint.dir`."""
    return write_table(df, new_scratch_dir(df.sparkSession, purpose))


def resolve_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a mounted directory or any URI that Arrow supports, such as HDFS or S3."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip(
            "/"
        )
    if "://" not in path:
        return pyarrow.fs.LocalFileSystem(), os.path.abspath(path)
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
