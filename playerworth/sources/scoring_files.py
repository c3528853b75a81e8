"""Readers and writers for the scorer's CSV input files and JSON output payloads."""

from pyspark.sql import DataFrame, SparkSession

from playerworth.functions.features import expand_features
from playerworth.operators.joins import broadcast_if_small
from playerworth.operators.ranking import number_rows
from playerworth.schemas import SCORING_FILE_SCHEMA, SCORING_LINES_SCHEMA, SchemaError
from playerworth.sources.files import HadoopFileSystem
from playerworth.sources.reports import CSV_OPTIONS, write_csv
from playerworth.sources.tables import read_table

HEADER = ",".join(SCORING_FILE_SCHEMA.names)


def write_scoring_files(df: DataFrame, path: str) -> None:
    """Write accounts and their `features` to a new directory as UTF-8 CSV files with the 79 `HEADER` columns."""
    write_csv(
        expand_features(df.select("account_id", "register_date_utc8", "features")), path
    )


def read_scoring_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_scoring_files`, failing on a header mismatch or a malformed line."""
    strict_options = {
        **CSV_OPTIONS,
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "multiLine": "true",
    }
    # The CSV reader parses empty strings as null. Exported IDs are never null, so restore the empty string.
    return (
        spark.read.schema(SCORING_FILE_SCHEMA)
        .options(**strict_options)
        .csv(path)
        .fillna({"account_id": ""})
    )


def is_line_table(path: str) -> bool:
    """Return whether `path` is a Parquet table of `file_id`, `line_no` and `line_text` rather than CSV files."""
    return path.rstrip("/").endswith(".parquet")


def read_delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read input files as numbered lines, so that errors can be reported per line.

    `path` is either a Parquet line table or UTF-8 CSV files, which must begin with `HEADER`.
    """
    if is_line_table(path):
        return read_table(spark, path, SCORING_LINES_SCHEMA)
    lines = add_line_numbers(add_file_metadata(spark.read.text(path)))
    if (
        invalid_headers := lines.filter("line_no = 1 AND NOT has_header")
        .select("file")
        .take(1)
    ):
        raise SchemaError(
            f"{invalid_headers[0].file} does not begin with the header of a scoring file"
        )
    return lines.select(*SCORING_LINES_SCHEMA.names)


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each row from Spark's text source."""
    return text_df.selectExpr(
        "value AS line_text",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
    )


def add_line_numbers(text_df: DataFrame, first_file_id: int = 1) -> DataFrame:
    """Add `file_id` (in path order), a 1-based `line_no` and per-file `has_header` to `add_file_metadata` output."""
    indexed_df = text_df.selectExpr("*", "monotonically_increasing_id() AS read_order")
    lines = number_rows(
        indexed_df, ["file"], ["split_start", "read_order"]
    ).withColumnRenamed("position", "line_no")
    files = number_rows(
        lines.filter("line_no = 1").select("file", "line_text"), [], ["file"]
    ).selectExpr(
        "file",
        f"position - 1 + {first_file_id} AS file_id",
        f"line_text = '{HEADER}' AS has_header",
    )
    return lines.join(broadcast_if_small(files), "file").select(
        *SCORING_LINES_SCHEMA.names, "file", "has_header"
    )


def write_payloads(payloads: DataFrame, path: str) -> None:
    """Write each `payload` as a separate JSON file in a new directory."""
    payloads.select("payload").write.option("maxRecordsPerFile", 1).text(path)
    fs = HadoopFileSystem(payloads.sparkSession, path)
    for name in fs.names(path):
        # Spark writes one empty file for an empty DataFrame; skip it so it is not mistaken for a JSON document.
        if fs.size(f"{path}/{name}"):
            fs.move(f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.json")
