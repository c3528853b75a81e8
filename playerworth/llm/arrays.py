"""NumPy helpers for ragged arrays and 64-bit fingerprints."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment id, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + size - 1`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split the items into consecutive slices whose total size, excluding the last item, is within `limit`."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` along the first axis; empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def hash_records(fields: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each record of a `(fields, records)` array."""
    hashes = np.zeros(fields.shape[1], np.uint64)
    for field in fields:
        hashes = mix64(hashes ^ field)
    return hashes


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, ordered by first appearance, and each key's code in that order."""
    codes, unique_keys = pd.factorize(keys)
    indices = np.empty(len(unique_keys), np.int64)
    indices[codes] = np.arange(len(keys))
    return indices, codes
