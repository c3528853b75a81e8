"""Vectorized text batching, hashing and tokenization over Arrow arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerworth.llm.arrays import (
    mix64,
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
    segment_sums,
)
from playerworth.llm.tasks import BATCH_BYTES

# Word separator byte sets. Neither splits a non-ASCII character.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWER_CASE = bytes(range(256)).lower()


def text_rows(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of about `block_bytes` of text to bound task memory."""
    for batch in batches:
        for row_slice in chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            yield batch[row_slice]


def raw_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets into that buffer."""
    if not len(values):
        return b"", np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and offsets. Inverse of `raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string from the sum of its (position, byte) hashes."""
    data, offsets = raw_bytes(values)
    position_byte_keys = concat_ranges(0, np.diff(offsets)) << 8 | np.frombuffer(
        data, np.uint8
    )
    return mix64(segment_sums(mix64(position_byte_keys.view(np.uint64)), offsets))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Text `i` is `vocabulary` at `codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in text order."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Tokenize texts by lowercasing ASCII letters and splitting on runs of `separators`."""
    data, offsets = raw_bytes(texts)
    is_word_byte = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    words = binary_array(
        data.translate(_LOWER_CASE, separators), sizes_to_offsets(ends - starts + 1)
    ).dictionary_encode()
    return Words(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )
