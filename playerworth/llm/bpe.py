"""Byte-level BPE encoding and decoding, implemented as DuckDB queries inside each Spark partition.

Each text is pre-tokenized into words by a regex. Distinct words missing from the task's cache are exploded into one
row per byte, and a recursive query merges each word's leftmost lowest-rank pair until no pair matches the merge table.
Decoding joins token ids to their bytes and concatenates them in order. Neither operation requires a shuffle.
"""

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerworth.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    chunk_slices,
    concat_ranges,
)
from playerworth.llm.splitting import SPLIT_PATTERN, split_texts
from playerworth.llm.storage import resolve_file_system
from playerworth.llm.tasks import map_batches
from playerworth.llm.texts import binary_array, raw_bytes, text_blocks, text_rows

RANKS_FILE = "byte_bpe_50k.tiktoken"

_BLOCK_BYTES = 1 << 20
_ROWS_PER_QUERY = 200_000
_WORD_CACHE_SIZE = 400_000
_LONG_WORD_BYTES = 128
_BOUNDARY_TOKENS = 3
_TOKEN_ID_DTYPE = np.dtype("<i4")

# Each row is a token covering bytes [start, stop) of its word. A merge keeps the pair's right row, since it already
# holds the next token. Rank and position are packed into one integer that sorts by rank first.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state(word, start, stop, token, next_token, settled) AS (
    SELECT word, start, start + 1, token, next_token, false FROM word_bytes
    UNION ALL
    SELECT word,
           CASE WHEN start = pair_middle THEN pair_start ELSE start END,
           stop,
           CASE WHEN start = pair_middle THEN merged ELSE token END,
           CASE WHEN stop = pair_start THEN merged ELSE next_token END,
           merged IS NULL
    FROM state
    LEFT JOIN (
        SELECT word, (best >> 40)::INTEGER AS merged, ((best >> 12) & 268435455)::INTEGER AS pair_start,
               pair_start + (best & 4095)::INTEGER AS pair_middle
        FROM (
            SELECT word, min(merged::BIGINT * (1::BIGINT << 40) + start::BIGINT * 4096 + (stop - start)) AS best
            FROM state JOIN merges ON token = left_token AND next_token = right_token
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT settled AND start IS DISTINCT FROM pair_start
)
SELECT word, token FROM state WHERE settled ORDER BY word, start
"""

# DuckDB aggregates strings but not bytes, and a token can end mid-character, so the bytes are hex-encoded.
DECODE_TOKENS_SQL = """
SELECT unhex(string_agg(hex_bytes, '' ORDER BY place)) AS bytes, count(*) AS known
FROM placed_tokens JOIN vocabulary USING (token)
"""


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if max(self.ranks.values()) >= 1 << 23 or max(map(len, self.ranks)) >= 1 << 12:
            raise ValueError("ranks must stay below 2**23 and tokens below 4096 bytes")

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Defaults to `RANKS_FILE` in `$TOKENIZER_DIR`."""
        fs, file_path = resolve_file_system(
            path or f"{os.environ['TOKENIZER_DIR']}/{RANKS_FILE}"
        )
        with fs.open_input_stream(file_path) as stream:
            lines = [line.split() for line in stream.read().splitlines() if line]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


class Codec:
    """A per-task BPE codec with a word cache and an in-memory DuckDB holding the vocabulary and merge table."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = ranks = vocabulary.ranks
        self._pattern = vocabulary.pattern
        self._token_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], _TOKEN_ID_DTYPE
        )
        self._known: dict[bytes, bytes] = {}
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        tokens = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "hex_bytes": [t.hex() for t in ranks],
            }
        )
        self._database.from_arrow(tokens).create("vocabulary")
        self._database.execute("""
            CREATE TABLE merges AS
            SELECT head.token AS left_token, tail.token AS right_token, whole.token AS merged
            FROM (SELECT *, unnest(range(2, length(hex_bytes), 2)) AS cut FROM vocabulary) whole
            JOIN vocabulary head ON head.hex_bytes = left(whole.hex_bytes, cut)
            JOIN vocabulary tail ON tail.hex_bytes = substr(whole.hex_bytes, cut + 1)
            """)

    def __enter__(self) -> "Codec":
        return self

    def __exit__(self, *_: object) -> None:
        self._database.close()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Invalid UTF-8 is treated as the replacement character."""
        words = split_texts(texts, self._pattern)
        unique_words = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        self._learn([word for word in unique_words if word not in self._known])
        encoded = pa.array(
            [self._known[word] for word in unique_words], pa.large_binary()
        )
        ids, word_offsets = raw_bytes(encoded.take(words.codes))
        offsets = pa.array(
            word_offsets[words.offsets] // _TOKEN_ID_DTYPE.itemsize, pa.int32()
        )
        return pa.ListArray.from_arrays(offsets, np.frombuffer(ids, _TOKEN_ID_DTYPE))

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes (empty for a null list). Raise `ValueError` on an unknown or null id."""
        tokens, decoded_chunks = token_ids.flatten(), []
        for start in range(0, len(tokens), _ROWS_PER_QUERY):
            chunk = tokens.slice(start, _ROWS_PER_QUERY)
            indexed_tokens = pa.table(
                {"place": np.arange(len(chunk), dtype=_TOKEN_ID_DTYPE), "token": chunk}
            )
            (result,) = self._query(
                DECODE_TOKENS_SQL, "placed_tokens", indexed_tokens
            ).to_pylist()
            if result["known"] < len(chunk):
                raise ValueError("a token id is not in the vocabulary")
            decoded_chunks.append(result["bytes"])
        token_offsets = sizes_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        byte_offsets = sizes_to_offsets(self._token_sizes[tokens.to_numpy()])[
            token_offsets
        ]
        return binary_array(b"".join(decoded_chunks), byte_offsets).cast(pa.binary())

    def _learn(self, words: Iterable[bytes]) -> None:
        short_words = []
        # A query iterates until its longest word is fully merged, so batch words of similar length together.
        for word in sorted(words, key=len):
            if word in self._ranks:
                self._known[word] = self._ranks[word].to_bytes(
                    _TOKEN_ID_DTYPE.itemsize, "little"
                )
            elif len(word) > _LONG_WORD_BYTES:
                self._known[word] = self._contract_long(word)
            else:
                short_words.append(word)
        self._known.update(zip(short_words, self._contract(short_words), strict=True))

    def _contract(self, words: list[bytes]) -> Iterator[bytes]:
        """Apply BPE merges and yield each word's token ids as packed integers."""
        word_sizes = np.array([len(word) for word in words], np.int64)
        for chunk in chunk_slices(word_sizes, _ROWS_PER_QUERY):
            sizes = word_sizes[chunk]
            tokens = self._byte_tokens[np.frombuffer(b"".join(words[chunk]), np.uint8)]
            next_tokens = np.roll(tokens, -1)
            next_tokens[np.cumsum(sizes) - 1] = -1
            positions = {
                "word": sizes_to_segment_ids(sizes).astype(_TOKEN_ID_DTYPE),
                "start": concat_ranges(0, sizes).astype(_TOKEN_ID_DTYPE),
            }
            rows = pa.table({**positions, "token": tokens, "next_token": next_tokens})
            merged = self._query(MERGE_PAIRS_SQL, "word_bytes", rows)
            ids = merged["token"].to_numpy().astype(_TOKEN_ID_DTYPE).tobytes()
            offsets = (
                sizes_to_offsets(np.bincount(merged["word"].to_numpy()))
                * _TOKEN_ID_DTYPE.itemsize
            )
            yield from (ids[start:stop] for start, stop in pairwise(offsets.tolist()))

    def _contract_long(self, word: bytes) -> bytes:
        """Encode a very long word in overlapping chunks, since one merge per iteration takes quadratic time.

        A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is, so two encoded
        chunks can be spliced at a shared token. Each chunk therefore overlaps the last few tokens of the encoded
        prefix, and the overlap grows whenever the chunk's first token does not match.
        """
        cache: dict[bytes, list[int]] = {}

        def encode_chunks(chunks: list[bytes]) -> list[list[int]]:
            uncached = list(set(chunks).difference(cache))
            cache.update(
                zip(
                    uncached,
                    (
                        np.frombuffer(ids, _TOKEN_ID_DTYPE).tolist()
                        for ids in self._contract(uncached)
                    ),
                    strict=True,
                )
            )
            return [cache[chunk] for chunk in chunks]

        def get_chunk(start: int, overlap_tokens: list[int]) -> bytes:
            return word[
                start
                - sum(self._token_sizes[token] for token in overlap_tokens) : start
                + _LONG_WORD_BYTES
            ]

        # Warm the cache by predicting overlaps from the non-overlapping chunks, so two queries cover nearly all chunks.
        starts = range(0, len(word), _LONG_WORD_BYTES)
        chunk_tokens = encode_chunks([get_chunk(start, []) for start in starts])
        encode_chunks(
            [
                get_chunk(start, prev[-_BOUNDARY_TOKENS:])
                for start, prev in zip(starts[1:], chunk_tokens, strict=False)
            ]
        )

        word_tokens = list(chunk_tokens[0])
        for start in starts[1:]:
            overlap = _BOUNDARY_TOKENS
            while True:
                (tokens,) = encode_chunks([get_chunk(start, word_tokens[-overlap:])])
                if overlap >= len(word_tokens) or tokens[0] == word_tokens[-overlap]:
                    break
                overlap *= 2
            word_tokens[-overlap:] = tokens
        return np.array(word_tokens, _TOKEN_ID_DTYPE).tobytes()

    def _query(self, statement: str, view_name: str, rows: pa.Table) -> pa.Table:
        self._database.register(view_name, rows)
        return self._database.sql(statement).to_arrow_table()


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, checksums: bool = False
) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row of `documents`, without special tokens.

    If `checksums` is set, the ids are also decoded for round-trip validation. `ids_sha256` hashes the ids as
    little-endian 32-bit integers. `decoded_sha256` hashes the decoded bytes, so it equals the hash of the input text
    if the round trip is lossless.

    Null and empty texts produce no tokens, and texts and words are never truncated. Among pairs of equal rank, the
    leftmost is merged first. Null ids and duplicate rows are preserved, and other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with Codec(vocabulary) as codec:
            for block in text_blocks(batches, _BLOCK_BYTES):
                ids = codec.encode(block["text"])
                columns = {"doc_id": block["doc_id"], "token_ids": ids}
                if checksums:
                    columns["ids_sha256"] = _sha256(
                        ids.values.to_numpy().astype(_TOKEN_ID_DTYPE),
                        ids.offsets.to_numpy(),
                    )
                    columns["decoded_sha256"] = _sha256(*raw_bytes(codec.decode(ids)))
                yield pa.record_batch(columns)

    schema = "doc_id long, token_ids array<int>" + (
        ", ids_sha256 string, decoded_sha256 string" if checksums else ""
    )
    return map_batches(text_rows(documents), encode, schema)


def _sha256(values: bytes | np.ndarray, offsets: np.ndarray) -> list[str]:
    return [
        hashlib.sha256(values[start:stop]).hexdigest()
        for start, stop in pairwise(offsets.tolist())
    ]


def decode_token_ids(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode arrays of token ids to bytes. A null array yields empty bytes, and an unknown id raises an error."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with Codec(vocabulary) as codec:
            yield from map(codec.decode, batches)

    return decode(token_ids)
