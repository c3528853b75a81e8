"""Conversions between the wide and array representations of the 77 features.

Tables and files store one column per feature. Jobs pack them into an array right after the scan: the generated
code for 77 separate columns exceeds the JVM's JIT compilation limit and runs about five times slower.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerworth.functions.columns import array_of
from playerworth.schemas import CATEGORY_FEATURES, FEATURES, NUMERIC_FEATURES


def pack_numeric_features(df: DataFrame) -> DataFrame:
    """Replace the 74 numeric feature columns with a `numeric_features` array at the same position."""
    columns = df.columns
    first_index = columns.index(NUMERIC_FEATURES[0])
    trailing_cols = [
        name for name in columns[first_index:] if name not in NUMERIC_FEATURES
    ]
    return df.select(
        *columns[:first_index],
        array_of(NUMERIC_FEATURES).alias("numeric_features"),
        *trailing_cols,
    )


def assemble_features(df: DataFrame) -> DataFrame:
    """Replace the encoded categorical columns and `numeric_features` with `features`, the model input array."""
    assembled = F.concat(array_of(CATEGORY_FEATURES), "numeric_features")
    return df.withColumn("features", assembled).drop(
        *CATEGORY_FEATURES, "numeric_features"
    )


def expand_features(df: DataFrame) -> DataFrame:
    """Replace the `features` array with one column per feature."""
    other_cols = [name for name in df.columns if name != "features"]
    return df.selectExpr(
        *other_cols,
        *(f"get(features, {index}) AS {name}" for index, name in enumerate(FEATURES)),
    )
