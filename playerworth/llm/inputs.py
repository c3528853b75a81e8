"""Readers for the corpus tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerworth.sources.files import HadoopFileSystem

_ROW_GROUP_BYTES = 128 << 20


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table. A file that fits in one row group is repartitioned to avoid using only one core."""
    path = f"{data_dir}/documents.parquet"
    fs = HadoopFileSystem(spark, path)
    documents = spark.read.parquet(path)
    if fs.is_file(path) and fs.size(path) <= _ROW_GROUP_BYTES:
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def in_hash_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
