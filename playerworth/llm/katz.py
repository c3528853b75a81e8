"""A Katz backoff language model, trained on a full corpus, stored in sharded tables, and evaluated per token.

    P(word | context) = discounted count(context, word) / total(context)    if that n-gram was seen
                      = weight(context) * P(word | shorter context)          otherwise

Low counts use Good-Turing discounting. A context's backoff weight redistributes exactly the discounted mass to words
never seen after it, so every context's probabilities sum to 1. The discounted unigram mass goes to the unknown word.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerworth.llm.arrays import (
    distinct,
    hash_records,
    sizes_to_offsets,
    segment_sums,
)
from playerworth.llm.ngram_tables import START, NgramTable, token_blocks, word_ids
from playerworth.llm.shards import (
    SHARD_BLOCK_SCHEMA,
    RECORDS_PER_SHARD,
    add_up,
    as_records,
    build_document_blocks,
    sum_by_document,
    pack_records,
    build_shard_blocks,
    map_shards,
    reduce_chunks,
    restore_null_ids,
    shard_count,
)
from playerworth.llm.storage import write_scratch_table, write_table
from playerworth.llm.tasks import map_batches
from playerworth.llm.texts import text_rows
from playerworth.sources.files import HadoopFileSystem

# Log probabilities are summed in fixed point, as multiples of this unit, so the result is independent of summation order.
_LOG_UNIT = 2.0**-32


@dataclass(frozen=True)
class KatzSettings:
    """The n-gram order and the highest count to discount. The two size settings never affect scores."""

    order: int = 2
    discount_limit: int = 5
    tokens_per_shard: int = RECORDS_PER_SHARD
    # Maximum number of most frequent words to broadcast, at 16 bytes each.
    frequent_words: int = 1_000_000


@dataclass(frozen=True)
class KatzModel:
    """A trained model's location, n-gram tables (unigrams first), and training corpus statistics."""

    folder: str
    train_tokens: int
    distinct_tokens: int
    frequent_from: int
    tables: list[NgramTable]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "KatzModel":
        """Load the model saved in `model_dir` by a completed `train_katz` run."""
        metadata = HadoopFileSystem(spark, model_dir).read_json(
            f"{model_dir}/model.json"
        )
        return cls(
            **{
                **metadata,
                "tables": [NgramTable(**table) for table in metadata["tables"]],
            }
        )

    def words(self, spark: SparkSession) -> DataFrame:
        """Read the vocabulary: the hash (`word`) and `count` of each distinct training token."""
        return spark.read.schema("word long, count long").parquet(
            f"{self.folder}/words"
        )

    def frequent_words(self, spark: SparkSession) -> Broadcast:
        """Broadcast the hashes and counts of the frequent words, sorted by descending count."""
        word_counts = (
            self.words(spark).where(F.col("count") >= self.frequent_from).toArrow()
        )
        word_counts = word_counts.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        return spark.sparkContext.broadcast(
            (
                word_counts["word"].to_numpy().view(np.uint64),
                word_counts["count"].to_numpy(),
            )
        )


def train_katz(
    documents: DataFrame, model_dir: str, settings: KatzSettings = KatzSettings()
) -> KatzModel:
    """Train a model on every n-gram of the full texts and save it to a new directory on shared storage.

    A null text is treated as empty and contributes only an end token. Duplicate rows are counted each time. With empty
    input, every token maps to the unknown word, which then has probability 1.
    """
    if settings.order < 1:
        raise ValueError("the order must be at least 1")
    spark = documents.sparkSession
    texts = text_rows(documents)
    model = _count_words(
        texts,
        HadoopFileSystem(spark, model_dir).qualified(model_dir),
        settings.frequent_words,
    )
    frequent_words = model.frequent_words(spark)
    num_shards = shard_count(spark, model.train_tokens, settings.tokens_per_shard)
    lower_table, hot_keys = None, []
    for order in range(1, settings.order + 1):
        start_keys = hash_records(np.full((order - 1, 1), START, np.uint64)).tolist()
        table = NgramTable(
            f"{model.folder}/order={order}",
            order,
            num_shards,
            busy=start_keys + hot_keys,
        )
        count_blocks = (
            _emit_ngram_counts(texts, frequent_words, table)
            if lower_table
            else _emit_unigram_counts(model.words(spark), frequent_words, table)
        )
        table, hot_keys = _store_counts(count_blocks, table, settings)
        lower_table = _store_context_weights(spark, table, lower_table)
        model.tables.append(lower_table)
    frequent_words.destroy()
    HadoopFileSystem(spark, model_dir).write_json(
        f"{model_dir}/model.json", asdict(model)
    )
    return model


def score_documents(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Return one row per `doc_id` with its `score` (the log10 probability of the full text) and `perplexity`.

    `n_tokens` includes the end token, and `n_known` counts in-vocabulary tokens. `base_score` is a baseline: the log10
    probability under a unigram model with add-one smoothing.

    A null or empty text is a single end token, and every score is finite. Rows with the same id, including null, are
    scored as parts of one document. Other columns are ignored, and empty input returns no rows.
    """
    texts = text_rows(documents)
    frequent_words = model.frequent_words(documents.sparkSession)
    top_table = model.tables[-1]

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = pd.Index(frequent_words.value[0])
        for tokens in token_blocks(batches):
            ngrams = tokens.ngrams(top_table.order, ranks)
            requests = as_records(np.repeat(tokens.doc_ids, tokens.sizes), *ngrams)
            yield build_shard_blocks(
                top_table.shard_of(ngrams), requests, top_table.shards
            )

    totals = sum_by_document(
        _emit_log_probabilities(
            map_batches(texts, emit_requests, SHARD_BLOCK_SCHEMA), model.tables
        ),
        top_table.shards,
    )
    scores = totals.select(
        F.col("doc_id").alias("scored_id"),
        (F.col("total") * -_LOG_UNIT + 0.0).alias("score"),
    )
    return (
        _compute_unigram_stats(texts, model, frequent_words)
        .join(scores, F.col("doc_id").eqNullSafe(F.col("scored_id")))
        .withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens")))
        .drop("scored_id")
    )


def good_turing(counts_of_counts: Sequence[int]) -> list[float]:
    """Return the Katz-discounted values of counts 0 to k, given the number of n-grams seen 1 to k + 1 times.

    If sparse or duplicated data yields no estimate strictly between 0 and the raw count, fall back to subtracting 0.5.
    """
    num_types = [0, *counts_of_counts]
    discount_limit = len(counts_of_counts) - 1
    discounted_counts = [0.0]
    for count in range(1, discount_limit + 1):
        discounted = 0.0
        if num_types[count] and num_types[1] > (
            cutoff_mass := (discount_limit + 1) * num_types[discount_limit + 1]
        ):
            estimate = (count + 1) * num_types[count + 1] / num_types[count]
            discounted = (estimate * num_types[1] - count * cutoff_mass) / (
                num_types[1] - cutoff_mass
            )
        discounted_counts.append(discounted if 0 < discounted < count else count - 0.5)
    return discounted_counts


def _count_words(
    texts: DataFrame, model_dir: str, max_frequent_words: int
) -> KatzModel:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in token_blocks(batches):
            yield pa.record_batch(
                {
                    "word": tokens.hashes.view(np.int64),
                    "count": np.bincount(tokens.codes),
                }
            )

    counts = (
        map_batches(texts, count_tokens, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    # Safe to collect: a corpus of N tokens has fewer than sqrt(2 N) distinct counts.
    histogram = (
        write_table(counts, f"{model_dir}/words")
        .groupBy("count")
        .agg(F.count("*"))
        .collect()
    )
    num_tokens = 0
    vocab_size = 0
    min_frequent_count = 2**63 - 1
    for count_tokens, num_types in sorted(histogram, reverse=True):
        num_tokens = num_tokens + count_tokens * num_types
        vocab_size = vocab_size + num_types
        min_frequent_count = (
            count_tokens if vocab_size <= max_frequent_words else min_frequent_count
        )
    return KatzModel(model_dir, num_tokens, vocab_size, min_frequent_count, tables=[])


def _emit_unigram_counts(
    word_counts: DataFrame, frequent_words: Broadcast, table: NgramTable
) -> DataFrame:
    """Emit shard blocks of unigram counts, reusing the word counts to avoid rescanning the corpus."""

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = pd.Index(frequent_words.value[0])
        for batch in batches:
            counts = as_records(
                word_ids(batch["word"].to_numpy().view(np.uint64), ranks),
                batch["count"].to_numpy(),
            )
            yield build_shard_blocks(table.shard_of(counts[:-1]), counts, table.shards)

    return map_batches(word_counts, emit_counts, SHARD_BLOCK_SCHEMA)


def _emit_ngram_counts(
    texts: DataFrame, frequent_words: Broadcast, table: NgramTable
) -> DataFrame:
    """Emit shard blocks of n-gram counts, pre-aggregated within each block of texts."""

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = pd.Index(frequent_words.value[0])
        for tokens in token_blocks(batches):
            counts = _sort_by_first_word(
                add_up(
                    as_records(
                        *tokens.ngrams(table.order, ranks), np.ones_like(tokens.codes)
                    )
                )
            )
            yield build_shard_blocks(table.shard_of(counts[:-1]), counts, table.shards)

    return map_batches(texts, emit_counts, SHARD_BLOCK_SCHEMA)


def _store_counts(
    count_blocks: DataFrame, table: NgramTable, settings: KatzSettings
) -> tuple[NgramTable, list[int]]:
    """Merge and write the counts. Return the table with its discounts, and the hot context keys for the next order."""

    def merge_counts(
        shard: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        counts = _sort_by_first_word(reduce_chunks(chunks, add_up))
        num_types = [
            np.count_nonzero(counts[-1] == count)
            for count in range(1, settings.discount_limit + 2)
        ]
        hot_keys = hash_records(
            counts[:-1, counts[-1] > settings.tokens_per_shard // 8]
        ).view(np.int64)
        yield pa.record_batch(
            {
                "records": [pack_records(counts)],
                "types": [num_types],
                "heavy": [hot_keys],
                "shard": [shard],
            }
        )

    schema = "records binary, types array<long>, heavy array<long>, shard long"
    merged = map_shards(count_blocks, table.shards, merge_counts, schema)
    type_totals = [
        F.coalesce(F.sum(F.col("types")[i]), F.lit(0))
        for i in range(settings.discount_limit + 1)
    ]
    stored = write_table(merged, f"{table.folder}/counts", "shard")
    counts_of_counts, hot_keys = stored.agg(
        F.array(*type_totals), F.flatten(F.collect_list("heavy"))
    ).first()
    return replace(table, discounted_counts=good_turing(counts_of_counts)), sorted(
        key % 2**64 for key in hot_keys
    )


def _sort_by_first_word(counts: np.ndarray) -> np.ndarray:
    """Sort records by their first word so they pack more compactly."""
    return counts.take(np.argsort(counts[0]), axis=1)


def _store_context_weights(
    spark: SparkSession, table: NgramTable, lower_table: NgramTable | None
) -> NgramTable:
    """Write each context's total and backoff weight, and return the table updated with the values for its hot contexts."""

    def compute_weights(
        shard: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        counts = table.counts(shard)
        suffixes, suffix_ids = distinct(hash_records(counts[1:-1]))
        lower_probabilities = np.zeros(len(suffixes))
        for indices, lower_counts, lower_totals in chunks if lower_table else ():
            lower_probabilities[indices.astype(np.int64)] = (
                lower_table.discounted(lower_counts) / lower_totals
            )
        context_keys = hash_records(counts[:-2])
        positions, indices = distinct(context_keys)
        terms = (
            counts[-1],
            counts[-1] - table.discounted(counts[-1]),
            lower_probabilities[suffix_ids],
        )
        sums = np.stack(
            [np.bincount(indices, term.astype(np.float64)) for term in terms]
        )
        is_hot = table.is_busy(context_keys[positions])
        totals, weights = _compute_backoff_weights(*sums[:, ~is_hot])
        columns = {
            "records": [pack_records(as_records(totals, weights.view(np.uint64)))]
        }
        columns |= {"busy": [context_keys[positions][is_hot].view(np.int64)]}
        columns |= {
            name: [values[is_hot].astype(np.float64)]
            for name, values in zip(sum_columns, sums, strict=True)
        }
        yield pa.record_batch({**columns, "shard": [shard]})

    sum_columns = ("total", "freed", "covered")
    schema = f"records binary, busy array<long>, {', '.join(f'{name} array<double>' for name in sum_columns)}, shard long"
    context_stats = map_shards(
        _emit_suffix_counts(spark, table, lower_table),
        table.shards,
        compute_weights,
        schema,
    )
    partial_sums = write_table(
        context_stats, f"{table.folder}/contexts", "shard"
    ).select(F.inline(F.arrays_zip("busy", *sum_columns)))
    hot_key_sums = {
        key % 2**64: sums
        for key, *sums in partial_sums.groupBy("busy").sum(*sum_columns).collect()
    }
    totals, weights = _compute_backoff_weights(
        *np.array([hot_key_sums.get(key, [0.0] * 3) for key in table.busy]).T
    )
    return replace(
        table,
        busy_totals=totals.astype(np.int64).tolist(),
        busy_weights=weights.tolist(),
    )


def _compute_backoff_weights(
    totals: np.ndarray, discount_mass: np.ndarray, seen_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return totals and backoff weights, given the counts removed by discounting and the seen words' lower-order mass.

    A context with no discounted counts gets one pseudocount, to reserve probability mass for unseen words.
    """
    pseudocount = discount_mass == 0
    return totals + pseudocount, (discount_mass + pseudocount) / (
        totals + pseudocount
    ) / (1 - seen_mass)


def _emit_suffix_counts(
    spark: SparkSession, table: NgramTable, lower_table: NgramTable | None
) -> DataFrame:
    """Emit shard blocks with the lower-order count and context total of each shard's distinct n-gram suffixes."""
    shards = spark.range(table.shards, numPartitions=table.shards).select(
        F.col("id").cast("int").alias("shard")
    )
    if lower_table is None:
        return shards.withColumn(
            "records", F.lit(pack_records(np.empty((3, 0), np.uint64)))
        )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["shard"].to_pylist()
        ):
            suffixes = table.counts(shard)[1:-1]
            suffixes = suffixes.take(distinct(hash_records(suffixes))[0], axis=1)
            suffix_ids = np.arange(suffixes.shape[1])
            requests = as_records(
                np.full_like(suffix_ids, shard), suffix_ids, *suffixes
            )
            yield build_shard_blocks(
                lower_table.shard_of(suffixes), requests, lower_table.shards
            )

    def look_up_suffixes(
        shard: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        table_shard = lower_table.open(shard)
        for requests in chunks:
            counts, totals, _ = table_shard.look_up(requests[2:])
            yield build_shard_blocks(
                requests[0], as_records(requests[1], counts, totals), table.shards
            )

    return map_shards(
        map_batches(shards, emit_requests, SHARD_BLOCK_SCHEMA),
        lower_table.shards,
        look_up_suffixes,
        SHARD_BLOCK_SCHEMA,
        divisible=True,
    )


def _emit_log_probabilities(
    request_blocks: DataFrame, tables: list[NgramTable]
) -> DataFrame:
    """Emit document blocks with the log probabilities of the requested n-grams, using one recursion level per table.

    An unseen n-gram contributes its context's backoff weight, then drops its first word and backs off to the next table.
    """
    *lower_tables, table = tables

    def score_ngrams(
        shard: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        table_shard = table.open(shard)
        for requests in chunks:
            doc_ids, ngrams = requests[0], requests[1:]
            counts, totals, weights = table_shard.look_up(ngrams)
            factors = np.where(counts > 0, table.discounted(counts) / totals, weights)
            score_blocks = build_document_blocks(
                doc_ids,
                np.rint(np.log10(factors) / -_LOG_UNIT).astype(np.int64),
                table.shards,
            )
            yield score_blocks.append_column(
                "settled", pa.repeat(True, len(score_blocks))
            )
            if lower_tables:
                unseen = np.delete(requests[:, counts == 0], 1, axis=0)
                backoff_blocks = build_shard_blocks(
                    lower_tables[-1].shard_of(unseen[1:]),
                    unseen,
                    lower_tables[-1].shards,
                )
                yield backoff_blocks.append_column(
                    "settled", pa.repeat(False, len(backoff_blocks))
                )

    results = map_shards(
        request_blocks,
        table.shards,
        score_ngrams,
        f"{SHARD_BLOCK_SCHEMA}, settled boolean",
        divisible=True,
    )
    results = write_scratch_table(results, "log-probabilities")
    score_blocks, backoff_blocks = (
        results.where(F.col("settled") == is_scored).drop("settled")
        for is_scored in (True, False)
    )
    return (
        score_blocks.union(_emit_log_probabilities(backoff_blocks, lower_tables))
        if lower_tables
        else score_blocks
    )


def _compute_unigram_stats(
    texts: DataFrame, model: KatzModel, frequent_words: Broadcast
) -> DataFrame:
    """Compute `n_tokens`, `n_known` and `base_score`. Frequent words are summed map-side; only rare words need a join."""

    def sum_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ranks = pd.Index(frequent_words.value[0])
        log_counts = np.append(np.log10(frequent_words.value[1] + 1), 0)
        for tokens in token_blocks(batches):
            token_ranks = ranks.get_indexer(tokens.hashes)[tokens.codes]
            offsets = sizes_to_offsets(tokens.sizes)
            rare_words = tokens.hashes[tokens.codes[token_ranks < 0]].view(np.int64)
            rare_words = pa.ListArray.from_arrays(
                sizes_to_offsets(token_ranks < 0)[offsets], rare_words
            )
            columns = [
                tokens.doc_ids.view(np.int64),
                tokens.sizes,
                segment_sums(log_counts[token_ranks], offsets),
                rare_words,
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "logs", "others"])

    frequent_sums = map_batches(
        texts,
        sum_frequent_words,
        "doc_id long, n_tokens long, logs double, others array<long>",
    )
    frequent_sums = write_scratch_table(restore_null_ids(frequent_sums), "unigram-sums")
    rare_counts = frequent_sums.select(
        "doc_id", F.explode("others").alias("word")
    ).join(model.words(texts.sparkSession), "word")
    partial_sums = frequent_sums.select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.size("others")).alias("n_known"),
        "logs",
    ).union(
        rare_counts.select("doc_id", F.lit(0), F.lit(1), F.log10(F.col("count") + 1))
    )
    base_score = F.sum("logs") - F.sum("n_tokens") * math.log10(
        model.train_tokens + model.distinct_tokens + 1
    )
    sums = [F.sum(name).alias(name) for name in ("n_tokens", "n_known")]
    return partial_sums.groupBy("doc_id").agg(*sums, base_score.alias("base_score"))
