"""Writers for human-readable, spreadsheet-compatible CSV output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playerworth.session import create_local_df

MAX_REPORT_ROWS = 100_000

# Use standard quoting and preserve whitespace: an account ID with a trailing space is a distinct account.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame of any size to a new directory of CSV files, each with a header."""
    df.write.options(**CSV_OPTIONS).csv(path)


def materialize_report(report: DataFrame, order: Sequence[str]) -> DataFrame:
    """Collect a small report (one row per week, model or feature) into a sorted local DataFrame."""
    rows = report.orderBy(*order).take(MAX_REPORT_ROWS + 1)
    if len(rows) > MAX_REPORT_ROWS:
        raise ValueError(
            f"a result of over {MAX_REPORT_ROWS} rows is no report; store it with write_csv"
        )
    return create_local_df(report.sparkSession, rows, report.schema)


def write_report(report: DataFrame, path: str, order: Sequence[str]) -> DataFrame:
    """Write a report as a single sorted CSV file in a new directory and return the rows written."""
    materialized_df = materialize_report(report, order)
    write_csv(materialized_df.coalesce(1), path)
    return materialized_df
