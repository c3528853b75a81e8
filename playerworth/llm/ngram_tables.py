"""Persisted n-gram tables for a backoff language model, and the word ids used as their keys."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq

from playerworth.llm.arrays import hash_records, sizes_to_offsets, concat_ranges
from playerworth.llm.shards import document_ids, unpack_records
from playerworth.llm.storage import resolve_file_system
from playerworth.llm.texts import hash_strings, split_words, text_blocks

START = 0


@dataclass(frozen=True)
class Tokens:
    """A block of documents, dictionary-encoded as indices into the word `hashes`. An empty word terminates each text."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray
    codes: np.ndarray

    def ngrams(self, order: int, frequent_hashes: pd.Index) -> np.ndarray:
        """Return the n-gram of `word_ids` ending at each token, left-padded with `START`."""
        ids = word_ids(self.hashes, frequent_hashes)
        padded_offsets = sizes_to_offsets(self.sizes + order - 1)
        starts = concat_ranges(padded_offsets[:-1], self.sizes)
        padded = np.full(padded_offsets[-1], START, np.uint64)
        padded[starts + order - 1] = ids[self.codes]
        return np.stack([padded[shift:][starts] for shift in range(order)])


def word_ids(hashes: np.ndarray, frequent_hashes: pd.Index) -> np.ndarray:
    """Map word hashes to ids. Frequent words use their rank, which packs into 1-2 bytes; others use their hash."""
    ranks = frequent_hashes.get_indexer(hashes)
    return np.where(
        ranks >= 0, (ranks + 1).astype(np.uint64), hashes | np.uint64(1 << 63)
    )


def token_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Tokens]:
    """Tokenize texts on ASCII whitespace, lowercasing ASCII letters only."""
    for block in text_blocks(batches):
        words = split_words(block["text"])
        hashes = hash_strings(
            pa.concat_arrays([words.vocabulary, pa.array([b""], pa.large_binary())])
        )
        codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
        yield Tokens(document_ids(block), words.sizes + 1, hashes, codes)


@dataclass(frozen=True)
class NgramTable:
    """The n-grams of one order, stored as the Parquet datasets `counts` and `contexts`, partitioned by shard.

    N-grams are sharded by context and co-located with that context's total count and backoff weight. Contexts listed
    in `busy` are hot keys: their n-grams are spread across all shards, and their totals and weights are stored on this
    object. A context is hot if it would fill a large fraction of a shard, so there are only a few per shard.
    """

    folder: str
    order: int
    shards: int
    busy: list[int]
    busy_totals: list[int] = field(default_factory=list)
    busy_weights: list[float] = field(default_factory=list)
    # Discounted values indexed by raw count (0, 1, 2, ...). Higher counts are not discounted.
    discounted_counts: list[float] = field(default_factory=list)

    def is_busy(self, context_hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the context hashes that are hot keys."""
        return pd.Index(np.array(self.busy, np.uint64)).get_indexer(context_hashes) >= 0

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the id of the shard that stores each n-gram, if it was seen in training."""
        keys = hash_records(ngrams[:-1])
        is_hot_key = self.is_busy(keys)
        keys[is_hot_key] = hash_records(ngrams[:, is_hot_key])
        return (keys >> np.uint64(32)).astype(np.uint32) % np.uint32(self.shards)

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        """Apply Good-Turing discounting to `counts`."""
        lookup_table = np.array(self.discounted_counts)
        return np.where(
            counts < len(lookup_table),
            lookup_table.take(counts.astype(np.int64), mode="clip"),
            counts,
        )

    def counts(self, shard_id: int) -> np.ndarray:
        """Read a shard's (n-gram, count) records."""
        return self._read("counts", shard_id, self.order + 1)

    def open(self, shard_id: int) -> "OpenShard":
        """Load a shard for lookups. Any task can load any shard, so lookups on a hot shard can be split across tasks."""
        counts = self.counts(shard_id)
        context_hashes = pd.unique(hash_records(counts[:-2]))
        totals, weights = self._read("contexts", shard_id, 2)
        # The last element of each array is the default for unseen keys, for which `get_indexer` returns -1.
        return OpenShard(
            pd.Index(hash_records(counts[:-1])),
            np.append(counts[-1].astype(np.int64), 0),
            pd.Index(
                np.concatenate(
                    [
                        context_hashes[~self.is_busy(context_hashes)],
                        np.array(self.busy, np.uint64),
                    ]
                )
            ),
            np.append(totals.astype(np.int64), [*self.busy_totals, 1]),
            np.append(weights.view(np.float64), [*self.busy_weights, 1.0]),
        )

    def _read(self, dataset: str, shard_id: int, num_fields: int) -> np.ndarray:
        fs, root = resolve_file_system(f"{self.folder}/{dataset}")
        if fs.get_file_info(root).type != pyarrow.fs.FileType.Directory:
            raise FileNotFoundError(f"{root} cannot be reached from this task")
        records = np.empty((num_fields, 0), np.uint64)
        for file in fs.get_file_info(
            pyarrow.fs.FileSelector(f"{root}/shard={shard_id}", allow_not_found=True)
        ):
            if file.base_name.startswith("part-"):
                with fs.open_input_file(file.path) as stream:
                    records = unpack_records(
                        pq.ParquetFile(stream)
                        .read(["records"], use_threads=False)[0][0]
                        .as_py()
                    )
        return records


@dataclass(frozen=True)
class OpenShard:
    """One shard of an `NgramTable`, loaded into memory."""

    ngrams: pd.Index
    counts: np.ndarray
    contexts: pd.Index
    totals: np.ndarray
    weights: np.ndarray

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's count, context total and backoff weight. Unseen contexts have weight 1."""
        context_idx = self.contexts.get_indexer(hash_records(ngrams[:-1]))
        return (
            self.counts[self.ngrams.get_indexer(hash_records(ngrams))],
            self.totals[context_idx],
            self.weights[context_idx],
        )
