"""Represent documents as sets of word shingles, each hashed to a 64-bit token."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playerworth.llm.arrays import (
    distinct,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)
from playerworth.llm.shards import (
    SHARD_BLOCK_SCHEMA,
    as_records,
    document_ids,
    build_document_blocks,
    sum_by_document,
    build_shard_blocks,
    map_shards,
    reduce_chunks,
)
from playerworth.llm.tasks import map_batches
from playerworth.llm.texts import split_words, text_blocks

_BLOCK_BYTES = 2 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSets:
    """The sorted distinct tokens of each text in a batch, concatenated into one flat array."""

    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build each text's shingle set. A text with fewer than `shingle_size` words has one shingle, or none if blank."""
        words = split_words(texts)
        # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
        padded_offsets = sizes_to_offsets(words.sizes + shingle_size - 1)
        padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.sizes)] = words.hashes()
        rolling_hashes = padded[:-shingle_size].copy()
        for shift in range(1, shingle_size):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += padded[shift : shift - shingle_size]
        counts = np.maximum(words.sizes - shingle_size + 1, words.sizes > 0)
        tokens = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)]).view(
            np.int64
        )
        offsets = sizes_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            tokens[start:stop].sort()
        is_first = np.ones(len(tokens) + 1, bool)
        is_first[1:-1] = tokens[1:] != tokens[:-1]
        is_first[offsets] = True
        return cls(
            tokens[is_first[:-1]], segment_sums(is_first[:-1].astype(np.int64), offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return one hash per shingle set. Identical sets have the same hash."""
        return segment_sums(self.tokens, sizes_to_offsets(self.sizes))


def profile_shingle_sets(
    texts: DataFrame, shingle_size: int, with_tokens: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `set_hash` for each row, plus its sorted `tokens` if `with_tokens` is true."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, _BLOCK_BYTES):
            shingle_sets = ShingleSets.of(block["text"], shingle_size)
            columns = {
                "doc_id": block["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "set_hash": shingle_sets.hashes(),
            }
            if with_tokens:
                columns["tokens"] = pa.ListArray.from_arrays(
                    sizes_to_offsets(shingle_sets.sizes), shingle_sets.tokens
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, n_shingles long, set_hash long" + (
        ", tokens array<long>" if with_tokens else ""
    )
    return map_batches(texts, profile_batches, schema)


def count_unshared_shingles(
    texts: DataFrame, shingle_size: int, shards: int
) -> DataFrame:
    """Return `doc_id` and `n_private`, a lower bound on the number of shingles unique to that row, omitting zero counts.

    Shingles are deduplicated within each block before the shuffle, so frequent ones do not skew their shard.
    Only a token's low 32 bits are shuffled; the high bits select the shard. Hash collisions can only lower the bound.
    """

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, _BLOCK_BYTES):
            shingle_sets = ShingleSets.of(block["text"], shingle_size)
            doc_ids = np.repeat(document_ids(block), shingle_sets.sizes)
            records = _deduplicate_tokens(
                as_records(shingle_sets.tokens, doc_ids, np.zeros(len(doc_ids), bool))
            )
            shard_ids = (records[0] >> np.uint64(32)).astype(np.uint32) % np.uint32(
                shards
            )
            records[0] &= np.uint64(0xFFFFFFFF)
            yield build_shard_blocks(shard_ids, records, shards)

    def count_unshared(
        _: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        _, doc_ids, is_shared = reduce_chunks(chunks, _deduplicate_tokens)
        unshared_doc_ids = doc_ids[is_shared == 0]
        yield build_document_blocks(
            unshared_doc_ids, np.ones_like(unshared_doc_ids), shards
        )

    counts_df = map_shards(
        map_batches(texts, partition_shingles, SHARD_BLOCK_SCHEMA),
        shards,
        count_unshared,
        SHARD_BLOCK_SCHEMA,
    )
    return sum_by_document(counts_df, shards).withColumnRenamed("total", "n_private")


def _deduplicate_tokens(records: np.ndarray) -> np.ndarray:
    """Deduplicate (token, doc_id, is_shared) records by token, flagging tokens that occur more than once as shared."""
    unique_indices, group_ids = distinct(records[0])
    deduplicated = records.take(unique_indices, axis=1)
    deduplicated[2] |= np.bincount(group_ids) > 1
    return deduplicated
