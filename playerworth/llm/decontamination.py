"""Benchmark decontamination with a positional inverted index of the training documents.

The index is partitioned by document. Each segment covers a few megabytes of text and stores a sorted posting list
of positions for each term. This keeps posting lists short even for the most frequent words, and no postings are
shuffled when building or searching the index. A stored index can be reused across benchmarks.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. They are compared as strings.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerworth.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    chunk_slices,
    concat_ranges,
)
from playerworth.llm.shards import as_records, pack_records, unpack_records
from playerworth.llm.storage import write_table
from playerworth.llm.tasks import map_batches
from playerworth.llm.texts import (
    NOT_ALPHANUMERIC,
    binary_array,
    raw_bytes,
    split_words,
    text_blocks,
    text_rows,
)

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 2 << 20

_SEGMENT_SCHEMA = "doc_ids array<long>, n_words array<long>, terms binary, term_sizes binary, postings binary"
_MATCH_SCHEMA = "doc_id long, item_id string, start long, stop long"
_CANDIDATE_BATCH_SIZE = 500_000


def build_index(documents: DataFrame, path: str) -> DataFrame:
    """Index `documents`, write the index as plain Parquet to the new directory `path`, and return it.

    Every row is indexed without truncation; a null text has no words. Other columns are ignored.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = split_words(block["text"], NOT_ALPHANUMERIC)
            terms, term_offsets = raw_bytes(words.vocabulary)
            postings = np.sort(
                words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.array(
                        [block["doc_id"].to_pylist()], pa.list_(pa.int64())
                    ),
                    "n_words": [words.sizes],
                    "terms": [terms],
                    "term_sizes": [
                        pack_records(
                            as_records(np.diff(term_offsets), np.bincount(words.codes))
                        )
                    ],
                    "postings": [pack_records(as_records(postings & 0xFFFFFFFF))],
                }
            )

    return write_table(
        map_batches(text_rows(documents), build_segments, _SEGMENT_SCHEMA), path
    )


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `item_id` (as a string), `start` and `stop` for each match of an item's window in a document.

    A window is `window_size` consecutive words of a benchmark item, or the whole item if it is shorter. With `slop` 0
    it must match as an exact phrase; otherwise its words must occur in order, with at most `slop` intervening words
    in total. A match spans the zero-based word positions [`start`, `stop`).

    Items without words match nothing, and items are deduplicated. The benchmark is searched in blocks of about
    `block_bytes`, and each task holds only one block in memory.
    """
    if window_size < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    num_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
        ),
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    matches = (
        _search_index(index, items.filter(block_id == i).toArrow(), window_size, slop)
        for i in range(num_blocks)
    )
    return reduce(DataFrame.unionByName, matches).distinct()


def summarize_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (matched word count), sorted `item_ids` and `contaminated` per indexed row.

    A word matched by several items counts once. Items with a null id count towards `n_hit` but are not listed. Rows
    with the same `doc_id`, including null, share their matches. With no matches, no document is contaminated.
    """
    preceding = (
        Window.partitionBy("doc_id")
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_word_count = F.greatest(
        F.col("stop") - F.greatest("start", F.max("stop").over(preceding)), F.lit(0)
    )
    hits = (
        matches.withColumn("fresh", new_word_count)
        .groupBy(F.col("doc_id").alias("hit_id"))
        .agg(
            F.sum("fresh").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    doc_lengths = index.select(F.inline(F.arrays_zip("doc_ids", "n_words"))).toDF(
        "doc_id", "n_words"
    )
    return doc_lengths.join(
        hits.hint("merge"), F.col("doc_id").eqNullSafe(F.col("hit_id")), "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


class _Segment:
    """One row of the index. Word positions are numbered consecutively across its documents."""

    def __init__(self, row: dict):
        term_lengths, frequencies = unpack_records(row["term_sizes"]).astype(np.int64)
        self.doc_ids = pa.array(row["doc_ids"], pa.int64())
        self.doc_offsets = sizes_to_offsets(row["n_words"])
        self.terms = binary_array(row["terms"], sizes_to_offsets(term_lengths))
        self._frequencies = frequencies
        self._list_starts = sizes_to_offsets(frequencies)
        # Pack term id and position into one sorted array so a binary search can probe many posting lists at once.
        postings = sizes_to_segment_ids(frequencies) << 32 | unpack_records(
            row["postings"]
        )[0].astype(np.int64)
        self._postings = np.append(postings, np.iinfo(np.int64).max)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each position."""
        return np.searchsorted(self.doc_offsets, positions, side="right") - 1

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as (phrase ids, starts, stops). Each row of `phrases` is a sequence of term ids."""
        frequencies = self._frequencies[phrases]
        frequency_order = np.argsort(frequencies, axis=1, kind="stable")
        min_frequencies = frequencies.min(axis=1)
        for chunk in chunk_slices(min_frequencies * (slop + 1), _CANDIDATE_BATCH_SIZE):
            phrase_ids = np.arange(chunk.start, chunk.stop)
            sizes = min_frequencies[chunk]
            rarest_offsets = frequency_order[chunk, 0]
            positions = (
                self._postings[
                    concat_ranges(
                        self._list_starts[phrases[phrase_ids, rarest_offsets]], sizes
                    )
                ]
                & 0xFFFFFFFF
            )
            starts = (
                (positions - np.repeat(rarest_offsets, sizes))[:, None]
                - np.arange(slop + 1)
            ).ravel()
            phrase_ids = np.repeat(phrase_ids, sizes * (slop + 1))[starts >= 0]
            starts = starts[starts >= 0]
            for rank in range(1, phrases.shape[1]):
                offsets = frequency_order[phrase_ids, rank]
                expected = starts + offsets
                within_slop = (
                    self._next_position(phrases[phrase_ids, offsets], expected)
                    <= expected + slop
                )
                phrase_ids = phrase_ids[within_slop]
                starts = starts[within_slop]
            yield self._in_order(phrases, phrase_ids, starts, slop)

    def _in_order(
        self, phrases: np.ndarray, phrase_ids: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the candidates whose words occur in order, within `slop`, in a single document."""
        is_match = self._next_position(phrases[phrase_ids, 0], starts) == starts
        stops = starts + 1
        for offset in range(1, phrases.shape[1]):
            stops = (
                np.minimum(
                    self._next_position(phrases[phrase_ids, offset], stops),
                    self.doc_offsets[-1],
                )
                + 1
            )
        is_match &= (stops - starts <= phrases.shape[1] + slop) & (
            stops <= self.doc_offsets[self.document_at(starts) + 1]
        )
        return phrase_ids[is_match], starts[is_match], stops[is_match]

    def _next_position(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past the segment's end if none."""
        return self._postings[
            np.searchsorted(self._postings, term_ids << 32 | positions)
        ] - (term_ids << 32)


def _search_index(
    index: DataFrame, items: pa.Table, window_size: int, slop: int
) -> DataFrame:
    broadcast_items = index.sparkSession.sparkContext.broadcast(items.to_pydict())

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = pa.array(broadcast_items.value["item_id"], pa.string())
        words = split_words(
            pa.array(broadcast_items.value["text"], pa.string()), NOT_ALPHANUMERIC
        )
        widths = np.minimum(words.sizes, window_size)
        counts = np.where(widths > 0, words.sizes - widths + 1, 0)
        window_items = sizes_to_segment_ids(counts)
        window_starts = concat_ranges(words.offsets[:-1], counts)
        window_widths = widths[window_items]
        for segment in (
            _Segment(row.as_py())
            for batch in batches
            for row in batch.to_struct_array()
        ):
            term_ids = (
                pc.index_in(words.vocabulary, segment.terms)
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)[words.codes]
            )
            missing_cumsum = sizes_to_offsets(term_ids < 0)
            is_candidate = (
                missing_cumsum[window_starts + window_widths]
                == missing_cumsum[window_starts]
            )
            for width in np.unique(window_widths[is_candidate]):
                window_indices = np.flatnonzero(is_candidate & (window_widths == width))
                phrases = term_ids[
                    window_starts[window_indices, None] + np.arange(width)
                ]
                for phrase_ids, starts, stops in segment.occurrences(phrases, slop):
                    doc_indices = segment.document_at(starts)
                    doc_starts = segment.doc_offsets[doc_indices]
                    matched_item_ids = item_ids.take(
                        window_items[window_indices[phrase_ids]]
                    )
                    columns = [
                        segment.doc_ids.take(doc_indices),
                        matched_item_ids,
                        starts - doc_starts,
                        stops - doc_starts,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "item_id", "start", "stop"]
                    )

    return map_batches(index, search_segments, _MATCH_SCHEMA)
