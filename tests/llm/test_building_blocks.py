"""Test the array, text, shard and join helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from playerworth.llm import joins, shards
from playerworth.llm.arrays import chunk_slices, segment_sums
from playerworth.llm.shards import pack_records, build_shard_blocks, unpack_records
from playerworth.llm.texts import (
    NOT_ALPHANUMERIC,
    WHITESPACE,
    hash_strings,
    split_words,
)
from tests.llm.corpora import create_df, tokenize_lowercase, get_executed_plan

WORD_PATTERNS = {
    WHITESPACE: r"[^\x20\x09-\x0D]+",
    NOT_ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None)
@given(st.lists(st.text("aB 1\n\t_.é\x00 😀")), st.sampled_from(list(WORD_PATTERNS)))
def test_split_words_matches_regex(texts, separators):
    words = split_words(pa.array(["cut off", *texts]).slice(1), separators)
    decoded_words = [
        word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
    ]
    actual = [
        decoded_words[start:stop]
        for start, stop in zip(words.offsets, words.offsets[1:], strict=False)
    ]
    assert actual == [
        tokenize_lowercase(text, WORD_PATTERNS[separators]) for text in texts
    ]


def test_similar_strings_have_distinct_hashes():
    strings = [
        "",
        "\0",
        "\0\0",
        "ab",
        "ba",
        "a" * 2000,
        "a" * 2001,
        *map(str, range(100_000)),
    ]
    assert len(set(hash_strings(pa.array(strings)).tolist())) == len(strings)


@settings(deadline=None)
@given(arrays(np.uint64, st.tuples(st.integers(1, 3), st.integers(0, 40))))
def test_pack_and_unpack_records_round_trip(records):
    records[:, :1] = 0xFFFFFFFF
    assert np.array_equal(unpack_records(pack_records(records)), records)


def test_shard_blocks_preserve_record_order():
    blocks = build_shard_blocks(
        np.array([200, 1, 200, 1]), np.array([[9, 8, 7, 6]], np.uint64), 201
    ).to_pylist()
    assert [
        (row["shard"], unpack_records(row["records"]).tolist()) for row in blocks
    ] == [(1, [[8, 6]]), (200, [[9, 7]])]


def test_multi_stage_shuffle_routes_records_to_correct_shard(spark, monkeypatch):
    monkeypatch.setattr(shards, "FAN_OUT", 3)
    doc_ids = np.arange(3_000, dtype=np.uint64) % 1_000
    blocks = shards.build_document_blocks(doc_ids, doc_ids, shards=80)
    assert len(blocks) == 3
    totals_df = shards.sum_by_document(
        spark.createDataFrame(pa.Table.from_batches([blocks, blocks])), shards=80
    )
    assert sorted(totals_df.collect()) == [
        (doc_id, 6 * doc_id) for doc_id in range(1_000)
    ]


def test_hot_key_is_reduced_incrementally(monkeypatch):
    monkeypatch.setattr(shards, "RECORDS_PER_SHARD", 5)
    batch_sizes = []

    def spy_reducer(records: np.ndarray) -> np.ndarray:
        batch_sizes.append(records.shape[1])
        return shards.add_up(records)

    assert shards.reduce_chunks(
        [np.array([[7], [1]], np.uint64)] * 100, spy_reducer
    ).tolist() == [[7], [100]]
    assert max(batch_sizes) == 11


def test_chunks_cover_input_and_empty_segments_sum_to_zero():
    assert [
        (chunk.start, chunk.stop)
        for chunk in chunk_slices(np.array([4, 4, 30, 0, 1]), 10)
    ] == [(0, 3), (3, 5)]
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


@pytest.mark.parametrize(
    ("limit", "strategy"), [(1 << 20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_lookup_returns_same_rows_for_each_join_strategy(
    spark, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    df = create_df(
        spark,
        [(1, "a", 0), (2, "a", 0), (3, None, 0), (4, "z", 0)],
        "id int, key string, lookup_key int",
    )
    lookup_df = create_df(spark, [("a", 10), (None, 20)], "key string, value int")
    joined_df = joins.join_lookup(df, lookup_df, "key", "left", salt_by=F.col("id"))
    assert strategy in get_executed_plan(joined_df)
    assert sorted(joined_df.collect()) == [
        (1, "a", 0, 10),
        (2, "a", 0, 10),
        (3, None, 0, 20),
        (4, "z", 0, None),
    ]
