"""Test the DuckDB BPE encoder against tiktoken and verify the round trip back to bytes."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playerworth.llm import queries
from playerworth.llm.bpe import Codec, Vocabulary, decode_token_ids, encode_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    get_executed_plan,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="module")
def codec(vocabulary):
    with Codec(vocabulary) as bpe_codec:
        yield bpe_codec


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return tiktoken_encoder(vocabulary)


def tiktoken_encoder(vocabulary: Vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None, max_examples=30)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x7FF)) | st.text("ab '\nst1　\x1f漢😀"),
        max_size=8,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_long_words_and_texts_without_truncation(codec, expected_ids):
    rng = random.Random(1)
    texts = [
        "x" + "a" * 20_001,
        " " * 5_000 + "end",
        "=" * 3_000 + "-" * 1_111,
        "漢字" * 2_000,
        "".join(rng.choices("etaoinshr", k=20_000)),
        "".join(rng.choices("0123456789", k=3_000)),
        "many short words, <|endoftext|> " * 30_000,
    ]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_merges_leftmost_pair_on_rank_tie():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"aab": 257}
    with Codec(Vocabulary(ranks)) as small_codec:
        assert small_codec.encode(pa.array(["aaab", "aaaab"])).to_pylist() == [
            [256, 97, 98],
            [256, 257],
        ]


def test_rejects_unknown_ids_and_incomplete_vocabularies(codec):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[1, 99_999]], pa.list_(pa.int32())))
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


@pytest.mark.parametrize("token", [None, -1])
def test_rejects_null_and_negative_ids(codec, token):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[token]], pa.list_(pa.int32())))


def test_null_and_empty_lists_decode_to_empty_bytes(codec, expected_ids):
    id_lists = pa.array(
        [[0], None, expected_ids("one"), [], expected_ids(" two")], pa.list_(pa.int32())
    )
    assert codec.decode(id_lists[1:]).to_pylist() == [b"", b"one", b"", b" two"]


def test_edge_case_rows_round_trip_without_shuffle(spark, vocabulary, expected_ids):
    extra_rows = [(None, "no id"), (3, "one")]
    encoded_df = encode_documents(
        create_documents_df(spark, EDGE_CASE_TEXTS, extra_rows).coalesce(2), vocabulary
    )
    assert "Exchange" not in get_executed_plan(encoded_df)
    rows = encoded_df.withColumn(
        "decoded", decode_token_ids(F.col("token_ids"), vocabulary)
    ).collect()
    expected = [
        (id_, expected_ids(text), (text or "").encode())
        for id_, text in [*enumerate(EDGE_CASE_TEXTS), *extra_rows]
    ]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert encode_documents(create_documents_df(spark, []), vocabulary).count() == 0


def test_query_returns_checksums_for_every_document(spark, data_root, expected_ids):
    actual = collect_by_id(queries.bpe_round_trip(spark, str(data_root / "sf0.001")))
    documents = spark.read.parquet(
        str(data_root / "sf0.001/documents.parquet")
    ).collect()
    assert len(actual) == len(documents)
    for document in documents:
        ids = expected_ids(document.text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), document.text.encode())
        assert actual[document.doc_id][1:] == (
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )
