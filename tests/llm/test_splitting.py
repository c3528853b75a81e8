"""Test the vectorized text splitter against the regex it implements."""

import sys
from itertools import pairwise, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from playerworth.llm.splitting import SPLIT_PATTERN, split_texts


def tokenize_texts(texts: list, pattern: str = SPLIT_PATTERN) -> list[list[str]]:
    words = split_texts(pa.array(texts, pa.binary()), pattern)
    decoded_words = (
        words.vocabulary.cast(pa.string())
        .to_numpy(zero_copy_only=False)[words.codes]
        .tolist()
    )
    return [
        decoded_words[start:stop] for start, stop in pairwise(words.offsets.tolist())
    ]


def test_short_text_splits_match_regex_regardless_of_adjacent_texts():
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("'sl1! \n　", repeat=size)
    ]
    assert tokenize_texts(texts) == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text("'''strevmldS  \t\n\x1c\x85\xa0é́漢²7.😀\0"), max_size=6))
def test_mixed_text_splits_match_regex(texts):
    assert tokenize_texts(texts) == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


@pytest.mark.parametrize(
    ("pattern", "member"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_character_classes_match_tiktoken(pattern, member):
    characters = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if not 0xD800 <= codepoint <= 0xDFFF
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    token_counts = split_texts(
        pa.array([member + character for character in characters])
    ).sizes
    class_members = "".join(
        character
        for character, count in zip(characters, token_counts.tolist(), strict=True)
        if count == 1
    )
    assert (
        class_members == bytes(encoding.encode_ordinary("".join(characters))).decode()
    )


def test_handles_null_empty_and_invalid_utf8_texts():
    # The last text is deliberately malformed: it ends with the first byte of a multi-byte UTF-8 character.
    assert tokenize_texts([None, "", "we've", b"a \xe6"]) == [
        [],
        [],
        ["we", "'ve"],
        ["a", " �"],
    ]
    assert tokenize_texts([]) == tokenize_texts([], r"\d") == []


def test_splits_with_custom_pattern():
    assert tokenize_texts(["12345 é", None, "?"], r"\d{1,3}|\p{L}+") == [
        ["123", "45", "é"],
        [],
        [],
    ]
