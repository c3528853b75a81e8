"""Streaming sources that recursively read new files from a directory, oldest first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from playerworth.functions.columns import strip_column_prefix
from playerworth.schemas import resolve_stored_schema
from playerworth.sources.files import HadoopFileSystem

# Process a backlog in micro-batches of about this size to limit the work lost on interruption.
MAX_BATCH_BYTES = 256 * 1024**3


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read Parquet files as a stream, validating any existing files against the expected schema."""
    fs = HadoopFileSystem(spark, path)
    if fs.names(path):
        existing_df = spark.read.option("recursiveFileLookup", "true").parquet(path)
        schema = resolve_stored_schema(existing_df.schema, schema, path)
    return strip_column_prefix(
        _create_stream_reader(spark, batch_bytes)
        .schema(schema)
        .parquet(_resolve_stream_path(fs, path))
    )


def read_text_stream(
    spark: SparkSession, path: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read text files as a stream with one row per line."""
    return _create_stream_reader(spark, batch_bytes).text(
        _resolve_stream_path(HadoopFileSystem(spark, path), path)
    )


def _create_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest one, which would skip a copied backlog.
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )


def _resolve_stream_path(fs: HadoopFileSystem, path: str) -> str:
    """Convert a single-file path to a glob, since the file source only accepts directories and globs."""
    parent_dir, separator, name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{name}}}" if fs.is_file(path) else path
