"""Pre-tokenization for byte-level BPE: split texts into words that are encoded independently."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from playerworth.llm.arrays import sizes_to_offsets
from playerworth.llm.texts import Words, binary_array, raw_bytes

# The pre-tokenization regex of the public 50k byte-level vocabularies, and the contraction suffixes it splits off.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _WHITE_SPACE = range(4)


def split_texts(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> Words:
    """Return the matches of `pattern` in each text, as UTF-8. Invalid bytes are decoded as the replacement character.

    `SPLIT_PATTERN` uses a vectorized implementation based on Arrow's Unicode tables. Other patterns fall back to `regex`.
    """
    data, offsets = raw_bytes(texts)
    strings = [
        data[start:stop].decode(errors="replace")
        for start, stop in pairwise(offsets.tolist())
    ]
    if pattern == SPLIT_PATTERN:
        matches = _split_default_pattern(strings)
    else:
        matches = pa.array(
            [regex.findall(pattern, text) for text in strings],
            pa.large_list(pa.large_binary()),
        )
    words = matches.flatten().dictionary_encode()
    return Words(words.dictionary, words.indices.to_numpy(), matches.offsets.to_numpy())


def _split_default_pattern(strings: list[str]) -> pa.LargeListArray:
    joined = "".join(strings)
    text_offsets = sizes_to_offsets([len(text) for text in strings])
    match_boundaries = _find_match_boundaries(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_offsets
    )
    data = joined.encode()
    is_char_start = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
    words = binary_array(data, np.flatnonzero(is_char_start)[match_boundaries])
    return pa.LargeListArray.from_arrays(
        np.searchsorted(match_boundaries, text_offsets), words
    )


def _find_match_boundaries(
    code_points: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the code point offsets of `SPLIT_PATTERN` match boundaries in texts concatenated at `text_offsets`."""
    char_classes = _classify_code_points(code_points)
    is_whitespace = char_classes == _WHITE_SPACE
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    # A word is a run of one character class. The last character of a whitespace run is split off and,
    # if it is a space, becomes the prefix of the next word.
    is_match_boundary = is_text_boundary.copy()
    is_match_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_match_boundary[:-2] |= (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )

    apostrophes = np.flatnonzero(is_match_boundary[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        match_starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            match_starts = match_starts[~is_text_boundary[match_starts + offset]]
            match_starts = match_starts[
                code_points[match_starts + offset] == ord(letter)
            ]
        (
            is_match_boundary[match_starts + 1],
            is_match_boundary[match_starts + 1 + len(suffix)],
        ) = (False, True)
    return np.flatnonzero(is_match_boundary)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's character class in the split pattern, looking up each distinct code point only once."""
    counts = np.bincount(code_points)
    characters = [chr(code_point) for code_point in np.flatnonzero(counts)]
    char_array = pa.array(characters, pa.string())
    class_masks = {
        _LETTER: pc.utf8_is_alpha(char_array).to_numpy(zero_copy_only=False),
        _NUMBER: pc.utf8_is_numeric(char_array).to_numpy(zero_copy_only=False),
        # Exclude the four ASCII separator control characters, which Arrow treats as whitespace but Unicode does not.
        _WHITE_SPACE: pc.utf8_is_space(
            pc.utf8_trim(char_array, "\x1c\x1d\x1e\x1f")
        ).to_numpy(zero_copy_only=False),
    }
    lookup_table = np.empty(len(counts), np.uint8)
    lookup_table[counts > 0] = np.select(
        list(class_masks.values()), list(class_masks), _OTHER
    )
    return lookup_table[code_points]
