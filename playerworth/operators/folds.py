"""Assign accounts to cross-validation folds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerworth.operators.ranking import number_rows

NUM_FOLDS = 10
NUM_REPEATS = 50
SEED = 42

# Errors are reported on a split that was not used to tune the regularization penalty.
_EVALUATION_REPEAT = -1

# A fold's first row: (account ID, 1-based row number within that account).
FoldStart = tuple[str | None, int]


def evaluation_fold(num_folds: int = NUM_FOLDS, seed: int = SEED) -> Column:
    """Return an account's fold in the random split used for evaluation."""
    return F.expr(_hashed_fold_sql(_EVALUATION_REPEAT, num_folds, seed))


def repeated_folds(
    repeats: int = NUM_REPEATS, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> Column:
    """Return an array of an account's folds, one per independent random split."""
    return F.expr(
        f"transform(sequence(0, {repeats - 1}), repeat -> {_hashed_fold_sql('repeat', num_folds, seed)})"
    )


def shuffled_folds(
    accounts: DataFrame,
    repeats: int = NUM_REPEATS,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per account and `repeat`, with the account's `fold` in that split."""
    account_repeats = accounts.selectExpr(
        "account_id", f"explode(sequence(0, {repeats - 1})) AS repeat"
    )
    return account_repeats.withColumn(
        "fold", F.expr(_hashed_fold_sql("repeat", num_folds, seed))
    )


def assign_contiguous_folds(
    df: DataFrame, group_col: str, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add each row's `position` within its group, ordered by account ID, and its contiguous `fold`.

    Fold sizes differ by at most one row, with the larger folds first.
    """
    base_size = f"(group_rows DIV {num_folds})"
    remainder = f"(group_rows % {num_folds})"
    fold = (
        f"int(IF(position <= {remainder} * ({base_size} + 1),"
        f" (position - 1) DIV ({base_size} + 1), (position - 1 - {remainder}) DIV {base_size}))"
    )
    return (
        number_rows(df, [group_col], ["account_id"])
        .withColumn("fold", F.expr(fold))
        .drop("group_rows")
    )


def find_contiguous_fold_starts(
    df: DataFrame, group_col: str, num_folds: int = NUM_FOLDS
) -> dict[int, list[FoldStart]]:
    """Collect the start of each non-empty contiguous fold by a low-cardinality `group_col`. Only IDs are sorted."""
    numbered = assign_contiguous_folds(
        df.select(group_col, "account_id"), group_col, num_folds
    )
    first_rows = (
        numbered.groupBy(group_col, "fold")
        .agg(F.expr("min(struct(position, account_id)) AS start"))
        .drop("fold")
    )
    occurrence_counts = (
        numbered.join(F.broadcast(first_rows), group_col)
        .filter("account_id <=> start.account_id AND position <= start.position")
        .groupBy(group_col, "start")
        .count()
    )
    fold_starts: dict[int, list[FoldStart]] = {}
    for key, start, occurrence in sorted(occurrence_counts.collect()):
        fold_starts.setdefault(key, []).append((start.account_id, occurrence))
    return fold_starts


def fold_from_starts(fold_starts: Sequence[FoldStart]) -> Column:
    """Return each row's fold given its group's fold starts. Input partitioned by account needs no shuffle."""
    occurrence = F.row_number().over(
        Window.partitionBy("account_id").orderBy("account_id")
    )
    sort_key = F.struct("account_id", occurrence.alias("copy"))
    bounds = (
        F.struct(F.lit(account_id).alias("account_id"), F.lit(row_num).alias("copy"))
        for account_id, row_num in fold_starts[1:]
    )
    return sum(((sort_key >= bound).cast("int") for bound in bounds), F.lit(0))


def _hashed_fold_sql(repeat: int | str, num_folds: int, seed: int) -> str:
    """Build SQL that hashes the account ID to a fold. It needs no shuffle and is independent of row order and cluster."""
    return f"int(pmod(xxhash64(xxhash64(account_id), {seed}, {repeat}), {num_folds}))"
