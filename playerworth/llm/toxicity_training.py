"""Fitting the toxicity network to a bounded sample of labelled texts.

Labels belong to documents, not windows. So training alternates: find each document's strongest windows under the
current weights, then take gradient steps through just those.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from playerworth.llm.arrays import mix, offsets_of, owners_of, ranges
from playerworth.llm.gru import Adam, initial_weights, run_network, sigmoid
from playerworth.llm.shingles import ShingleSets
from playerworth.llm.texts import NOT_ALPHANUMERIC, Words, split_words
from playerworth.llm.toxicity_model import (
    EMBEDDING,
    FEATURES,
    TRIGRAM_BUCKETS,
    WORD_BUCKETS,
    WORD_FEATURES,
    Spellings,
    ToxicityModel,
    Windows,
)

_COPY_HASHES = 6
# An occurrence of a telling word is this much as likely to lie in a clean document as that of any other word.
_CLEAN_USE = 0.1
# The log Bayes factor from which a word starts to count as evidence, and how much more makes it nearly certain.
_EVIDENCE_FROM, _EVIDENCE_SCALE = 3.0, 8.0


@dataclass(frozen=True)
class TrainingSettings:
    """The bounds of the training sample, the size of the network, and the schedule."""

    max_documents_per_label: int = 3_000
    max_bytes_per_label: int = 6 << 20
    hidden: int = 12
    rounds: int = 3
    steps_per_round: int = 80
    clean_per_step: int = 24
    toxic_per_step: int = 8
    learning_rate: float = 0.02
    embedding_rate: float = 0.05
    word_dropout: float = 0.3
    seed: int = 0


def fit_network(
    texts: pa.Array, labels: np.ndarray, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train on texts with labels 0 and 1. The same sample and settings give the same model.

    Unless both labels occur on texts with words, every text gets the same score: the smoothed share of label 1.
    """
    rng = np.random.default_rng(settings.seed)
    originals = _originals(texts)
    words = split_words(texts.take(originals), NOT_ALPHANUMERIC)
    toxic = labels[originals].astype(bool)
    network = initial_weights(FEATURES, settings.hidden, rng)
    network["document_bias"] = np.log(
        [(toxic.sum() + 1) / ((~toxic).sum() + 1)], dtype=np.float32
    )
    embeddings = [
        np.zeros((buckets, EMBEDDING), np.float32)
        for buckets in (WORD_BUCKETS, TRIGRAM_BUCKETS)
    ]
    classes = [
        np.flatnonzero((toxic == label) & (words.sizes > 0)) for label in (False, True)
    ]
    if not all(map(len, classes)):
        network["output_bias"][:] = -np.inf
        return ToxicityModel(
            network, *embeddings, pd.Series([], np.empty(0, np.uint64), np.float32)
        )

    spellings = Spellings.of(words.vocabulary)
    windows = Windows.over(words.offsets)
    evidence, own_evidence = _evidence(words, spellings, toxic)
    model = ToxicityModel(network, *embeddings, evidence)
    trainer = _Trainer(model, words.codes, spellings, own_evidence, settings, rng)
    network["output_bias"][:] = -2
    shares = (settings.clean_per_step, settings.toxic_per_step)
    total_steps = settings.rounds * settings.steps_per_round
    for step in range(total_steps):
        if step % settings.steps_per_round == 0:
            strongest = windows.strongest(
                trainer.window_logits(windows)
                if step
                else trainer.window_evidence(windows)
            )
            offsets = offsets_of(
                np.bincount(windows.texts[strongest], minlength=len(toxic))
            )
        batch = np.concatenate(
            [
                rng.choice(members, share)
                for members, share in zip(classes, shares, strict=True)
            ]
        )
        counts = np.diff(offsets)[batch]
        positions, present = windows.positions(
            strongest[ranges(offsets[batch], counts)]
        )
        trainer.step(
            positions,
            present,
            owners_of(counts),
            toxic[batch],
            pace=1 - step / total_steps,
        )
    # The steps saw the labels in a fixed ratio, and the scores are to hold for the ratio in the sample.
    network["document_bias"] += np.log(
        len(classes[1]) / len(classes[0]) * shares[0] / shares[1]
    )
    return model


class _Trainer:
    """Gradient steps on a model, over a sample whose words have the given codes and evidence."""

    def __init__(
        self,
        model: ToxicityModel,
        codes: np.ndarray,
        spellings: Spellings,
        evidence: np.ndarray,
        settings: TrainingSettings,
        rng: np.random.Generator,
    ):
        self._model = model
        self._codes = codes
        self._spellings = spellings
        self._evidence = evidence
        self._settings, self._rng = settings, rng
        self._optimiser = Adam(model.network)

    def window_evidence(self, windows: Windows) -> np.ndarray:
        """The sum of the evidence in each window, which ranks them until the network can."""
        running = np.append(0, np.cumsum(self._evidence.sum(axis=1), dtype=np.float64))
        return running[windows.stops] - running[windows.starts]

    def window_logits(self, windows: Windows) -> np.ndarray:
        """The current network's logit for each window."""
        every_word = np.arange(len(self._spellings.hashes))
        embedded = np.vstack(
            [
                self._model.embed(self._spellings, words)
                for words in np.array_split(every_word, 8)
            ]
        )
        return windows.logits(
            self._model.network,
            lambda at: np.concatenate(
                [embedded[self._codes[at]], self._evidence[at]], axis=2
            ),
        )

    def step(
        self,
        positions: np.ndarray,
        present: np.ndarray,
        texts: np.ndarray,
        toxic: np.ndarray,
        pace: float,
    ) -> None:
        """Lower the cross-entropy of a few documents, given their strongest windows."""
        model, settings = self._model, self._settings
        words, numbers = np.unique(self._codes[positions], return_inverse=True)
        # Some words pose as never seen, so that the network also learns to judge a word by its characters alone.
        scale = np.ones((*positions.shape, FEATURES), np.float32)
        scale[..., WORD_FEATURES] = (
            self._rng.random((*positions.shape, 1)) >= settings.word_dropout
        )
        inputs = scale * np.concatenate(
            [model.embed(self._spellings, words)[numbers], self._evidence[positions]], 2
        )
        logits, backward = run_network(model.network, inputs, present)
        errors = (
            sigmoid(model.document_logits(logits, texts, len(toxic))) - toxic
        ) / len(toxic)
        gradients, at_inputs = backward(
            (errors[texts] * sigmoid(logits)).astype(np.float32)
        )
        self._optimiser.step(
            {**gradients, "document_bias": errors.sum(keepdims=True)},
            settings.learning_rate * pace,
        )

        # Embeddings follow the plain gradient, so that a word seen once barely moves.
        columns = (at_inputs * scale)[..., : 2 * EMBEDDING].reshape(-1, 2 * EMBEDDING).T
        moves = (
            settings.embedding_rate
            * pace
            * np.column_stack([np.bincount(numbers.ravel(), own) for own in columns])
        )
        spelled, sizes = self._spellings.bytes_of(words)
        _subtract_rows(
            model.word_embedding, self._spellings.buckets(words), moves[:, :EMBEDDING]
        )
        trigram_moves = np.repeat(moves[:, EMBEDDING:] / sizes[:, None], sizes, axis=0)
        _subtract_rows(
            model.trigram_embedding, self._spellings.trigrams[spelled], trigram_moves
        )


def _subtract_rows(table: np.ndarray, rows: np.ndarray, amounts: np.ndarray) -> None:
    for column, own in zip(table.T, amounts.T, strict=True):
        np.subtract.at(column, rows, own.astype(table.dtype))


def _originals(texts: pa.Array) -> np.ndarray:
    """The texts that share less than half of their MinHashes with earlier ones. Copies would vouch for each other."""
    sets = ShingleSets.of(texts, 5)
    filled = np.flatnonzero(sets.sizes)
    starts = offsets_of(sets.sizes)[filled]
    tokens = sets.tokens.view(np.uint64)
    minima = (
        np.minimum.reduceat(mix(tokens + np.uint64(seed)), starts)
        for seed in range(_COPY_HASHES)
    )
    return filled[
        2 * sum(pd.Index(own).duplicated().astype(int) for own in minima) < _COPY_HASHES
    ]


def _evidence(
    words: Words, spellings: Spellings, toxic: np.ndarray
) -> tuple[pd.Series, np.ndarray]:
    """The strength of every telling word and stem, and for each word of the sample its own and its best stem's.

    The strength grows with the Bayes factor of "mostly found in toxic documents" against "found anywhere alike". For
    the sample itself each document is left out of the counts, so the network learns how far to trust it on new texts.
    """
    keys, hashes = pd.factorize(np.concatenate([spellings.hashes, spellings.stems]))
    word_keys, stem_keys = np.split(keys.astype(np.int32), [len(spellings.hashes)])
    chance = words.sizes[toxic].sum() / words.sizes.sum()
    factors = np.log(
        np.where(toxic, (1 - _CLEAN_USE * (1 - chance)) / chance, _CLEAN_USE)
    )
    spans = [slice(start, stop) for start, stop in pairwise(words.offsets)]

    def strength(log_factors: np.ndarray) -> np.ndarray:
        return np.tanh(
            np.maximum(log_factors - _EVIDENCE_FROM, 0) / _EVIDENCE_SCALE
        ).astype(np.float32)

    log_factors = np.zeros(len(hashes))
    for span, factor in zip(spans, factors, strict=True):
        own = np.unique(words.codes[span])
        # An index that repeats is still added to once, so a document counts once for each stem.
        log_factors[
            np.concatenate([word_keys[own], stem_keys[spellings.bytes_of(own)[0]]])
        ] += factor
    left_out = np.empty((len(words.codes), 2), np.float32)
    for span, factor in zip(spans, factors, strict=True):
        own, numbers = np.unique(words.codes[span], return_inverse=True)
        positions, sizes = spellings.bytes_of(own)
        best_stems = np.maximum.reduceat(
            log_factors[stem_keys[positions]], offsets_of(sizes)[:-1]
        )
        left_out[span] = strength(
            np.column_stack([log_factors[word_keys[own]], best_stems]) - factor
        )[numbers]
    telling = log_factors > _EVIDENCE_FROM
    return pd.Series(strength(log_factors[telling]), hashes[telling]), left_out
