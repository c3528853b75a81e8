"""Join helpers that choose a strategy from the measured lookup size. The strategy never affects the result."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerworth.llm.storage import write_scratch_table

MAX_BROADCAST_BYTES = 32 << 20
SALT_BUCKETS = 16

_ROW_OVERHEAD_BYTES = 48


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str, salt_by: Column | None = None
) -> DataFrame:
    """Perform a null-safe join on `key`, broadcasting the lookup only if it is small enough.

    For skewed keys, pass a `salt_by` column that distinguishes rows sharing a key. A large lookup is then replicated
    `SALT_BUCKETS` times to spread those rows over that many tasks. Adaptive query execution handles any remaining skew.
    """
    lookup_key, salt_col = (
        unique_column_name(df, name) for name in ("lookup_key", "lookup_salt")
    )
    lookup = write_scratch_table(lookup.withColumnRenamed(key, lookup_key), "lookup")
    estimated_bytes = (
        lookup.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    conditions = [F.col(key).eqNullSafe(F.col(lookup_key))]
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        lookup = F.broadcast(lookup)
    elif salt_by is None:
        lookup = lookup.hint("merge")
    else:
        lookup = lookup.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
        ).hint("merge")
        conditions.append(
            F.pmod(F.hash(salt_by), F.lit(SALT_BUCKETS)) == F.col(salt_col)
        )
    return df.join(lookup, reduce(and_, conditions), how).drop(lookup_key, salt_col)


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `documents` whose `doc_id` is not in `rejected`, preserving all columns."""
    return join_lookup(documents, rejected.select("doc_id"), "doc_id", "left_anti")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
