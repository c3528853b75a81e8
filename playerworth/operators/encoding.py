"""Target encoding: replace each category with the mean revenue of its accounts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerworth.functions.columns import (
    double_literal,
    to_aliased_columns,
    fill_missing_category,
)
from playerworth.functions.features import assemble_features
from playerworth.schemas import CATEGORY_FEATURES
from playerworth.session import materialize

# Pseudo-counts that shrink each category toward the overall mean. Country has many categories with few accounts.
SMOOTHING = {"channel": 0, "first_player": 0, "country": 10}
# Encodings are rounded to this many decimal places for training rows only.
TRAINING_DIGITS = 5

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
NUM_SALT_BUCKETS = 4096
_LOOKUP_BYTES_SQL = "coalesce(sum(octet_length(category) + 64), 0)"


@dataclass(frozen=True)
class CategoryEncoders:
    """Target encoders for one or more models, keyed by an integer scope column.

    Attributes:
        scope: Name of the column that identifies each row's model, such as `model_month`.
        table: Lookup table with the `encoded` value of every scope, `feature` and `category` seen in training.
        priors: Mean training label per scope, used as the fallback for unseen categories.
        size_bytes: Measured size of the lookup table. Categories are free text, so the size is unbounded.
    """

    scope: str
    table: DataFrame
    priors: Mapping[int, float]
    size_bytes: int

    @classmethod
    def fit(cls, train_df: DataFrame, scope_col: str) -> CategoryEncoders:
        """Fit the encoders for all scopes and features in one pass over rows with a `label` column."""
        stack_args = ", ".join(
            f"'{feature}', {fill_missing_category(feature)}"
            for feature in CATEGORY_FEATURES
        )
        unpivot_sql = (
            f"stack({len(CATEGORY_FEATURES)}, {stack_args}) AS (feature, category)"
        )
        totals_df = materialize(
            train_df.selectExpr(scope_col, "label", unpivot_sql)
            .groupBy(scope_col, "feature", "category")
            .agg(*to_aliased_columns({"accounts": "count(*)", "revenue": "sum(label)"}))
        )
        agg_cols = to_aliased_columns(
            {"prior": "sum(revenue) / sum(accounts)", "bytes": _LOOKUP_BYTES_SQL}
        )
        scope_stats = totals_df.groupBy(scope_col).agg(*agg_cols).collect()
        priors = {row[scope_col]: row.prior for row in scope_stats}

        weights = ", ".join(
            f"'{feature}', {weight}" for feature, weight in SMOOTHING.items()
        )
        weight = f"map({weights})[feature]"
        encoded_sql = (
            f"(revenue + {weight} * prior_mean) / (accounts + {weight}) AS encoded"
        )
        lookup_df = totals_df.withColumn(
            "prior_mean", _prior_for_scope(scope_col, priors)
        ).selectExpr(
            scope_col, "feature", "category", "accounts", encoded_sql, "prior_mean"
        )
        return cls(scope_col, lookup_df, priors, sum(row.bytes for row in scope_stats))

    @classmethod
    def from_table(
        cls, lookup_df: DataFrame, scope_col: str, priors: Mapping[int, float]
    ) -> CategoryEncoders:
        """Create encoders from an existing lookup table."""
        return cls(
            scope_col,
            lookup_df,
            priors,
            lookup_df.selectExpr(_LOOKUP_BYTES_SQL).first()[0],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryEncoders:
        """Load encoders written by `save`."""
        lookup_df = spark.read.parquet(path)
        scope_col = lookup_df.columns[0]
        scope_stats = (
            lookup_df.groupBy(scope_col, "prior_mean")
            .agg(F.expr(f"{_LOOKUP_BYTES_SQL} AS bytes"))
            .collect()
        )
        priors = {row[scope_col]: row.prior_mean for row in scope_stats}
        return cls(scope_col, lookup_df, priors, sum(row.bytes for row in scope_stats))

    def save(self, path: str) -> None:
        """Write the fitted encoders to a new Parquet directory."""
        self.table.write.parquet(path)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace categories with their encodings for each row's scope, and add an `unseen` category count.

        Unseen categories fall back to the scope's prior, or null if the scope had no training rows.
        """
        filled_df = df.withColumns(
            {
                feature: F.expr(fill_missing_category(feature))
                for feature in CATEGORY_FEATURES
            }
        )
        join_fn = (
            self._join_broadcast
            if self.size_bytes <= MAX_BROADCAST_BYTES
            else self._join_salted
        )
        joined_df = join_fn(filled_df).withColumn(
            "scope_prior", _prior_for_scope(self.scope, self.priors)
        )
        select_exprs = [
            (
                f"coalesce({name}_encoded, scope_prior) AS {name}"
                if name in CATEGORY_FEATURES
                else name
            )
            for name in df.columns
        ]
        unseen_count_sql = " + ".join(
            f"int({feature}_encoded IS NULL)" for feature in CATEGORY_FEATURES
        )
        return joined_df.selectExpr(*select_exprs, f"{unseen_count_sql} AS unseen")

    def matrix(self, df: DataFrame) -> DataFrame:
        """Encode rows for inference and assemble the `features` array."""
        return assemble_features(self.encode(df).drop("unseen"))

    def training_matrix(self, df: DataFrame) -> DataFrame:
        """Encode rows for training, using rounded encodings, and assemble the `features` array."""
        rounded_df = self.table.withColumn(
            "encoded", F.expr(f"bround(encoded, {TRAINING_DIGITS})")
        )
        return replace(self, table=rounded_df).matrix(df)

    def _lookup(self, feature: str) -> DataFrame:
        lookup_df = self.table.filter(f"feature = '{feature}'")
        return lookup_df.selectExpr(
            self.scope, f"category AS {feature}", f"encoded AS {feature}_encoded"
        )

    def _join_broadcast(self, df: DataFrame) -> DataFrame:
        for feature in CATEGORY_FEATURES:
            df = df.join(
                F.broadcast(self._lookup(feature)), [self.scope, feature], "left"
            )
        return df

    def _join_salted(self, df: DataFrame) -> DataFrame:
        """Salt the join keys to mitigate skew, replicating each lookup row only to the salt buckets that use it."""
        salted_df = joined_df = df.withColumn(
            "salt", F.expr(f"pmod(xxhash64(account_id), {NUM_SALT_BUCKETS})")
        )
        for feature in CATEGORY_FEATURES:
            join_keys = [self.scope, feature]
            salted_lookup_df = (
                salted_df.select(*join_keys, "salt")
                .distinct()
                .join(self._lookup(feature).hint("merge"), join_keys)
            )
            joined_df = joined_df.join(
                salted_lookup_df.hint("merge"), [*join_keys, "salt"], "left"
            )
        return joined_df


def _prior_for_scope(scope_col: str, priors: Mapping[int, float]) -> Column:
    cases = " ".join(
        f"WHEN {value} THEN {double_literal(prior)}" for value, prior in priors.items()
    )
    return F.expr(f"CASE {scope_col} {cases} END" if priors else "double(NULL)")
