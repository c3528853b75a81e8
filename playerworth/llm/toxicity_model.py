"""The toxicity network: its inputs, its windows, and how window scores become a document's score.

Each word enters as an embedding of the word, an embedding of its character trigrams, and two numbers that say how
strongly the word and its stems were tied to toxic documents in training. A bidirectional GRU with attention pooling
scores every window; windows overlap by half. A document's logit adds up its strongest windows, so a toxic passage is
not diluted by any amount of harmless text around it.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from playerworth.llm.arrays import mix, offsets_of, owners_of, ranges, run_sums
from playerworth.llm.gru import Weights, run_network, sigmoid
from playerworth.llm.texts import NOT_ALPHANUMERIC, raw_bytes, split_words

WINDOW_WORDS = 24
STRONGEST_WINDOWS = 8
WORD_BUCKETS = 1 << 16
TRIGRAM_BUCKETS = 1 << 14
EMBEDDING = 8
# A word's inputs are its embedding, that of its trigrams, its evidence, and that of its best stem.
FEATURES = 2 * EMBEDDING + 2
WORD_FEATURES = [*range(EMBEDDING), 2 * EMBEDDING]

_STRIDE = WINDOW_WORDS // 2
_WINDOWS_AT_ONCE = 512


@dataclass(frozen=True)
class Spellings:
    """Distinct words by their bytes: for each byte the trigram around it, and the stem that ends with it."""

    hashes: np.ndarray
    offsets: np.ndarray
    trigrams: np.ndarray
    stems: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "Spellings":
        """The spellings of non-empty words."""
        data, offsets = raw_bytes(vocabulary)
        sizes = np.diff(offsets)
        letters = np.frombuffer(data, np.uint8).astype(np.uint32)
        before = np.roll(letters, 1)
        after = np.roll(letters, -1)
        before[offsets[:-1]], after[offsets[1:] - 1] = 0, 0
        trigrams = (
            (before << 16 | letters << 8 | after)
            * np.uint32(0x9E3779B1)
            // ((1 << 32) // TRIGRAM_BUCKETS)
        )
        terms = mix((ranges(0, sizes) << 8 | letters).view(np.uint64))
        stems = np.cumsum(terms)
        stems -= np.repeat((stems - terms)[offsets[:-1]], sizes)
        return cls(mix(stems[offsets[1:] - 1]), offsets, trigrams, stems)

    def buckets(self, words: np.ndarray) -> np.ndarray:
        """The rows of these words in the word embedding."""
        return (self.hashes[words] % np.uint64(WORD_BUCKETS)).astype(np.int64)

    def bytes_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of these words' bytes, and each word's size."""
        sizes = self.offsets[words + 1] - self.offsets[words]
        return ranges(self.offsets[words], sizes), sizes


@dataclass(frozen=True)
class Windows:
    """Windows over the words of several texts, such that every word lies in exactly two."""

    texts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def over(cls, offsets: np.ndarray) -> "Windows":
        """The windows of the texts with these word offsets. A text without words has none."""
        sizes = np.diff(offsets)
        counts = -(-sizes // _STRIDE) + (sizes > 0)
        texts = owners_of(counts)
        middles = offsets[texts] + ranges(0, counts) * _STRIDE
        starts, stops = np.clip(
            [middles - _STRIDE, middles + _STRIDE], offsets[texts], offsets[texts + 1]
        )
        return cls(texts, starts, stops)

    def positions(self, chosen: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """The word at each step of the chosen windows, and whether the window reaches that far."""
        positions = self.starts[chosen] + np.arange(WINDOW_WORDS)[:, None]
        return (
            np.minimum(positions, self.stops[chosen] - 1),
            positions < self.stops[chosen],
        )

    def logits(
        self, network: Weights, inputs_at: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """The network's logit for every window, given the inputs at any word positions."""
        logits = np.empty(len(self.texts), np.float32)
        for start in range(0, len(logits), _WINDOWS_AT_ONCE):
            chosen = slice(start, start + _WINDOWS_AT_ONCE)
            positions, present = self.positions(chosen)
            logits[chosen], _ = run_network(network, inputs_at(positions), present)
        return logits

    def strongest(self, logits: np.ndarray) -> np.ndarray:
        """The windows with the highest logits in each text, text by text. Of equal ones the earlier counts."""
        order = np.lexsort((-logits, self.texts))
        return order[ranges(0, np.bincount(self.texts)) < STRONGEST_WINDOWS]


@dataclass(frozen=True)
class ToxicityModel:
    """The trained weights. `evidence` maps the hashes of telling words and stems to a strength from 0 to 1."""

    network: Weights
    word_embedding: np.ndarray
    trigram_embedding: np.ndarray
    evidence: pd.Series

    def embed(self, spellings: Spellings, words: np.ndarray) -> np.ndarray:
        """For each of these words, its own embedding and the mean of its trigrams'."""
        positions, sizes = spellings.bytes_of(words)
        spelled = run_sums(
            self.trigram_embedding.take(spellings.trigrams[positions], axis=0),
            offsets_of(sizes),
        )
        return np.hstack(
            [
                self.word_embedding[spellings.buckets(words)],
                spelled / sizes[:, None].astype(np.float32),
            ]
        )

    def document_logits(
        self, window_logits: np.ndarray, texts: np.ndarray, count: int
    ) -> np.ndarray:
        """Each window adds a non-negative amount to the logit of its text."""
        return self.network["document_bias"] + np.bincount(
            texts, np.logaddexp(0, window_logits), count
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        spellings = Spellings.of(words.vocabulary)
        windows = Windows.over(words.offsets)
        strengths = np.append(self.evidence.to_numpy(), np.float32(0))
        by_word = strengths[self.evidence.index.get_indexer(spellings.hashes)]
        stems = strengths[self.evidence.index.get_indexer(spellings.stems)]
        by_stem = np.maximum.reduceat(stems, spellings.offsets[:-1])
        features = np.column_stack(
            [self.embed(spellings, np.arange(len(by_word))), by_word, by_stem]
        )
        logits = windows.logits(
            self.network,
            lambda positions: features.take(words.codes[positions], axis=0),
        )
        chosen = windows.strongest(logits)
        return sigmoid(
            self.document_logits(logits[chosen], windows.texts[chosen], len(texts))
        )
