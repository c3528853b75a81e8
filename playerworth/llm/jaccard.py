"""An exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Identical sets are deduplicated to one representative, and sets with too many unshared shingles to match are pruned.
2. The remaining sets are partitioned into families by a MinHash of their typical shingles. Sets similar enough to their
   family's most typical set form its core. The core and non-core parts are split into groups of bounded size.
3. Each group is stored as its token union. A sparse matrix from rare tokens to parts identifies the groups that can
   overlap enough to match, so common passages never generate candidate pairs.
4. A query's overlap with a group's union is an upper bound on its overlap with every member. Members are compared
   exactly only when that bound meets the threshold.

Partitioning affects only the cost, never the result. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from playerworth.llm.components import connected_components
from playerworth.llm.joins import join_lookup, unique_column_name
from playerworth.llm.shards import shard_count
from playerworth.llm.shingles import count_unshared_shingles, profile_shingle_sets
from playerworth.llm.storage import write_scratch_table
from playerworth.llm.tasks import map_batches
from playerworth.llm.texts import text_rows
from playerworth.llm.token_groups import (
    GROUP_STRUCT_TYPE,
    TokenGroup,
    find_similarity_edges,
    spanning_edges,
)

# Tokens that occur in at most this many sets are treated as equally rare.
_RARE_THRESHOLD = 4
_SET_KEY_COLUMNS = ["n_shingles", "set_hash"]


@dataclass(frozen=True)
class JoinSettings:
    """Two documents match if `100 * intersection >= min_percent * union`. The group limits only bound memory usage."""

    shingle_words: int = 5
    min_percent: int = 80
    group_members: int = 128
    group_tokens: int = 50_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent from 1 to 100"
            )


def near_duplicate_components(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the connected component) for each row.

    Members of a core are already connected, so they are never compared with each other, regardless of the core's size.

    Text is split on ASCII whitespace, with A to Z lowercased, and is never truncated. A text shorter than a shingle
    forms a single shingle. Null or blank texts match nothing. Rows with a null id also match nothing and get a null
    component. The threshold is inclusive. Duplicate rows are treated as copies and are all retained. Other columns are
    ignored, and empty input returns no rows.
    """
    join = _SimilarityJoin(documents, settings)
    labels = connected_components(join.links(spanning=True).drop("similarity"))
    set_roots = join.members.join(labels, "node", "left").select(
        *_SET_KEY_COLUMNS, F.coalesce("component_id", "node").alias("root")
    )
    classes = write_scratch_table(
        join.classes.join(set_roots, _SET_KEY_COLUMNS, "left"), "components"
    )
    component_id = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("root", "representative", "doc_id")
    )
    return join.profiles.join(classes, _SET_KEY_COLUMNS, "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id")
    )


def deduplicate_documents(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each component. Rows with a null id are all kept."""
    doc_id = F.col("doc_id")
    drop_flag_col = unique_column_name(documents, "goes")
    duplicate_ids = (
        near_duplicate_components(documents, settings)
        .groupBy("doc_id")
        .agg(
            F.every(doc_id != F.col("component_id")).alias(drop_flag_col),
            F.count("*").alias("rows"),
        )
        .where(doc_id.isNotNull() & (F.col(drop_flag_col) | (F.col("rows") > 1)))
    )
    flagged = join_lookup(documents, duplicate_ids.drop("rows"), "doc_id", "left")
    deduplicated = flagged.where(~F.col(drop_flag_col)).dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        flagged.where(F.col(drop_flag_col).isNull())
        .union(deduplicated)
        .drop(drop_flag_col)
    )


def find_similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from each row to its set's representative.

    A representative is the smallest id with a given set. The first DataFrame holds pairs of representatives, with
    `left_id` < `right_id`, and their `similarity`. The second holds each row's `doc_id` and `representative`, which is
    null for rows with no words. Edge cases are handled as in `near_duplicate_components`.
    """
    join = _SimilarityJoin(documents, settings)
    return join.links(spanning=False), join.profiles.join(
        join.classes, _SET_KEY_COLUMNS, "left"
    ).select("doc_id", "representative")


class _SimilarityJoin:
    """Materialized stages of a similarity join: per-row `profiles`, `classes` of identical sets, and group `members`."""

    def __init__(self, documents: DataFrame, settings: JoinSettings):
        self._settings = settings
        texts = text_rows(documents)
        self.profiles = write_scratch_table(
            profile_shingle_sets(texts, settings.shingle_words), "profiles"
        )
        valid_profiles = self.profiles.where(
            (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        )
        self.classes = write_scratch_table(
            valid_profiles.groupBy(*_SET_KEY_COLUMNS).agg(
                F.min("doc_id").alias("representative")
            ),
            "classes",
        )
        self._sets = self._with_cores(
            self._with_families(self._contenders(texts, valid_profiles))
        )
        self._parts = self._sized_parts()
        self.members = self._members_of(self._parts)

    def _members_of(self, parts: DataFrame) -> DataFrame:
        """Return the sets in `parts` with their graph `node`. Each core is one node, identified by its smallest id."""
        node = F.when(F.col("part.core"), F.col("first_id")).otherwise(F.col("doc_id"))
        return self._sets.join(parts, "part").withColumn("node", node)

    def _contenders(self, texts: DataFrame, valid_profiles: DataFrame) -> DataFrame:
        """Return the token sets of representatives with enough shared shingles to be match candidates."""
        shingle_words = self._settings.shingle_words
        num_shards = shard_count(
            texts.sparkSession, valid_profiles.agg(F.sum("n_shingles")).first()[0] or 0
        )
        num_shared = F.col("n_all") - F.coalesce("n_private", F.lit(0))
        candidates = (
            valid_profiles.groupBy("doc_id")
            .agg(
                F.sum("n_shingles").alias("n_all"),
                F.min("n_shingles").alias("n_shingles"),
            )
            .join(
                count_unshared_shingles(texts, shingle_words, num_shards),
                "doc_id",
                "left",
            )
            .where(100 * num_shared >= self._settings.min_percent * F.col("n_shingles"))
            .join(self.classes, F.col("doc_id") == F.col("representative"), "left_semi")
        )
        candidate_texts = join_lookup(
            texts, candidates.select("doc_id"), "doc_id", "left_semi"
        )
        sets = (
            profile_shingle_sets(candidate_texts, shingle_words, with_tokens=True)
            .where(F.col("n_shingles") > 0)
            .groupBy(*_SET_KEY_COLUMNS)
        )
        return write_scratch_table(
            sets.agg(
                F.min("doc_id").alias("doc_id"), F.first("tokens").alias("tokens")
            ),
            "sets",
        )

    def _with_families(self, sets: DataFrame) -> DataFrame:
        """Add each set's `family`, its fraction of `typical` tokens, and its `prefix` of rarest tokens for prefix filtering."""
        min_percent = self._settings.min_percent
        tokens = sets.select("set_hash", F.posexplode("tokens").alias("place", "token"))
        token_counts = (
            tokens.groupBy("token").count().where(F.col("count") > _RARE_THRESHOLD)
        )
        common_tokens = (
            tokens.join(
                write_scratch_table(token_counts, "common-tokens").hint("merge"),
                "token",
            )
            .groupBy("set_hash")
            .agg(F.collect_list(F.struct("place", "count")).alias("common"))
        )

        def compute_features(
            set_tokens: np.ndarray, common_counts: pa.StructArray | None
        ) -> dict:
            counts = np.ones(len(set_tokens), np.int64)
            if common_counts is not None:
                counts[common_counts.field("place").to_numpy()] = common_counts.field(
                    "count"
                ).to_numpy()
            rarest_first = np.argsort(counts, kind="stable")
            typical_tokens = set_tokens[
                2 * counts >= counts[rarest_first[len(set_tokens) // 2]]
            ]
            prefix = set_tokens[
                rarest_first[: len(set_tokens) * (100 - min_percent) // 100 + 1]
            ]
            return {
                "family": typical_tokens[0],
                "typical": len(typical_tokens) / len(set_tokens),
                "prefix": prefix,
            }

        feature_schema = pa.schema(
            {
                "family": pa.int64(),
                "typical": pa.float64(),
                "prefix": pa.list_(pa.int64()),
            }
        )

        def add_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = zip(batch["tokens"], batch["common"], strict=True)
                features = [
                    compute_features(set_tokens.values.to_numpy(), common_counts.values)
                    for set_tokens, common_counts in rows
                ]
                columns = [
                    *batch.columns[:-1],
                    *pa.RecordBatch.from_pylist(features, feature_schema).columns,
                ]
                yield pa.record_batch(
                    columns, [*batch.schema.names[:-1], *feature_schema.names]
                )

        joined = sets.join(common_tokens, "set_hash", "left").select(
            *sets.columns, "common"
        )
        schema = StructType([*sets.schema, *from_arrow_schema(feature_schema)])
        return write_scratch_table(
            map_batches(joined, add_features, schema), "families"
        )

    def _with_cores(self, sets: DataFrame) -> DataFrame:
        """Replace `family` with `part`, a struct of the family and whether the set belongs to its core."""
        rank_key = F.struct("typical", "n_shingles", "set_hash")
        leaders = write_scratch_table(
            sets.groupBy("family").agg(F.max_by("tokens", rank_key).alias("leader")),
            "leaders",
        )
        overlap = F.size(F.array_intersect("tokens", "leader")).cast("long")
        min_percent = self._settings.min_percent
        is_core = (100 + min_percent) * overlap >= min_percent * (
            F.col("n_shingles") + F.size("leader")
        )
        assigned_sets = sets.join(leaders, "family").withColumn(
            "part", F.struct("family", is_core.alias("core"))
        )
        return write_scratch_table(
            assigned_sets.drop("family", "typical", "leader"), "parts"
        )

    def _sized_parts(self) -> DataFrame:
        """Return each part's number of `sets`, smallest id (`first_id`), and number of `groups` to split it into."""
        settings = self._settings
        load_factor = F.greatest(
            F.count("*") / settings.group_members,
            F.sum("n_shingles") / settings.group_tokens,
        )
        aggregations = (
            F.count("*").alias("sets"),
            F.min("doc_id").alias("first_id"),
            F.ceil(load_factor).alias("groups"),
        )
        return write_scratch_table(
            self._sets.groupBy("part").agg(*aggregations), "part-sizes"
        )

    def _meeting_parts(self, spanning: bool) -> DataFrame:
        """Return the candidate pairs of parts (`asker` <= `part`) that may contain a match.

        Uses prefix filtering: under a global token order, two matching sets share a token in the larger set's prefix
        and the leading portion of the smaller set's prefix, since the smaller set must share 2t / (1 + t) of its tokens.
        """
        min_percent = self._settings.min_percent
        size = F.col("n_shingles")
        in_index_prefix = F.col("place").cast("long") * (100 + min_percent) <= size * (
            100 - min_percent
        )
        matrix = write_scratch_table(
            self._sets.select(
                "part", size, F.posexplode("prefix").alias("place", "token")
            )
            .groupBy("token", "part")
            .agg(
                F.min(size).alias("least"),
                F.max(size).alias("most"),
                F.bool_or(in_index_prefix).alias("in_front"),
            ),
            "token-group-matrix",
        )
        small_part = F.col("small.part")
        large_part = F.col("large.part")
        length_filter = (F.col("small.least") <= F.col("large.most")) & (
            min_percent * F.col("large.least") <= 100 * F.col("small.most")
        )
        cross_part_pairs = (
            matrix.where("in_front")
            .alias("small")
            .join(matrix.alias("large"), "token")
            .where(length_filter & (small_part != large_part))
            .select(
                F.least(small_part, large_part).alias("asker"),
                F.greatest(small_part, large_part).alias("part"),
            )
            .distinct()
        )
        self_pairs = self._parts.where(
            (F.col("sets") > 1) & ~(F.col("part.core") & spanning)
        ).select("part", "part")
        return write_scratch_table(cross_part_pairs.union(self_pairs), "meetings")

    def _groups(self, part_pairs: DataFrame, id_column: str) -> DataFrame:
        """Build one token `group` per (`part`, `number`) for the parts that appear in a candidate pair."""
        candidate_parts = part_pairs.select(
            F.explode(F.array("asker", "part")).alias("part")
        )
        grouped_sets = (
            self._members_of(
                write_scratch_table(
                    self._parts.join(candidate_parts, "part", "left_semi"),
                    "meeting-parts",
                )
            )
            .withColumn("number", F.pmod("set_hash", "groups"))
            # Repartition to avoid skew: Spark would reuse the join's partitioning and put all of a large part in one task.
            .repartition("part", "number")
            .groupBy("part", "number")
            .agg(
                F.collect_list(F.struct(F.col(id_column).alias("id"), "tokens")).alias(
                    "sets"
                )
            )
        )

        def build_token_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                set_lists = (row.values for row in batch["sets"])
                groups = [
                    vars(
                        TokenGroup.of(sets.field("id").to_numpy(), sets.field("tokens"))
                    )
                    for sets in set_lists
                ]
                yield batch.set_column(2, "group", pa.array(groups, GROUP_STRUCT_TYPE))

        schema = StructType(
            [
                *grouped_sets.schema[:2],
                *from_arrow_schema(pa.schema({"group": GROUP_STRUCT_TYPE})),
            ]
        )
        return write_scratch_table(
            map_batches(grouped_sets, build_token_groups, schema), "groups"
        )

    def links(self, spanning: bool) -> DataFrame:
        """Return all similarity edges or, if `spanning`, just enough to connect the cores and the non-core sets."""
        min_percent = self._settings.min_percent
        part_pairs = self._meeting_parts(spanning)
        groups = self._groups(part_pairs, "node" if spanning else "doc_id")
        query_key = F.struct("asker", "asker_number")
        target_key = F.struct("part", "number")
        query_groups = groups.toDF("asker", "asker_number", "queries")
        # Pair the group keys before joining the payloads, so that payloads are shuffled by group rather than by part.
        group_pairs = (
            part_pairs.join(query_groups.drop("queries"), "asker")
            .join(groups.drop("group"), "part")
            .where(query_key <= target_key)
            .join(query_groups, ["asker", "asker_number"])
            .join(groups, ["part", "number"])
            .select("queries", "group", (query_key == target_key).alias("same"))
        )

        def compare_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for queries, group, is_same_group in zip(*batch.columns, strict=True):
                    left, right, similarity = find_similarity_edges(
                        TokenGroup.read(queries), TokenGroup.read(group), min_percent
                    )
                    if spanning:
                        left, right = spanning_edges(left, right)
                        similarity = np.full(len(left), np.nan)
                    keep_mask = left < right if is_same_group.as_py() else left != right
                    columns = [
                        np.minimum(left, right)[keep_mask],
                        np.maximum(left, right)[keep_mask],
                        similarity[keep_mask],
                    ]
                    yield pa.record_batch(
                        columns, ["left_id", "right_id", "similarity"]
                    )

        return map_batches(
            group_pairs,
            compare_groups,
            "left_id long, right_id long, similarity double",
        )
