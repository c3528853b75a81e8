"""Loaders for the input tables shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from playerworth.sources.tables import DataPaths, read_cohorts, read_events, read_users


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event log."""
    return read_events(spark, DataPaths(data_dir).events)


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account export."""
    return read_users(spark, DataPaths(data_dir).users)


def load_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cohort table."""
    return read_cohorts(spark, DataPaths(data_dir).cohorts)
