"""Groups of shingle sets encoded against their token union, and Jaccard similarity search between groups."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playerworth.llm.arrays import sizes_to_segment_ids
from playerworth.llm.shards import as_records, pack_records, unpack_records

GROUP_STRUCT_TYPE = pa.struct(
    {
        "ids": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
        "union": pa.list_(pa.int64()),
        "places": pa.binary(),
    }
)


@dataclass(frozen=True)
class TokenGroup:
    """Token sets stored as member ids, set sizes, a sorted token union and packed indices into it (`places`)."""

    ids: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    places: bytes

    @classmethod
    def of(cls, ids: np.ndarray, token_lists: pa.ListArray) -> "TokenGroup":
        """Build a group from member ids and their token sets."""
        union, token_indices = np.unique(
            token_lists.flatten().to_numpy(), return_inverse=True
        )
        return cls(
            ids,
            token_lists.value_lengths().to_numpy().astype(np.int64),
            union,
            pack_records(as_records(token_indices)),
        )

    @classmethod
    def read(cls, struct: pa.StructScalar) -> "TokenGroup":
        """Deserialize a group from a `GROUP_STRUCT_TYPE` value."""
        return cls(
            *(struct[name].values.to_numpy() for name in ("ids", "sizes", "union")),
            struct["places"].as_py()
        )

    def open(self, tokens: np.ndarray) -> np.ndarray:
        """Decode the group into a boolean member-by-token matrix. `tokens` must be a sorted subset of the union."""
        columns = np.full(len(self.union), len(tokens))
        columns[np.searchsorted(self.union, tokens)] = np.arange(len(tokens))
        matrix = np.zeros((len(self.ids), len(tokens) + 1), bool)
        matrix[
            sizes_to_segment_ids(self.sizes),
            columns[unpack_records(self.places)[0].astype(np.int64)],
        ] = True
        return matrix[:, :-1]


class SimilarityEdges(NamedTuple):
    """Pairs of ids with their Jaccard similarity."""

    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


def find_similarity_edges(
    queries: TokenGroup, group: TokenGroup, min_percent: int
) -> SimilarityEdges:
    """Return all (query, group member) pairs with a Jaccard similarity of at least `min_percent` percent.

    A query's overlap with the group's union is an upper bound on its overlap with any member. Queries that miss the
    threshold even with that overlap and the smallest possible member are pruned. The group is decoded only if
    candidates remain.
    """
    shared_tokens = np.intersect1d(queries.union, group.union, assume_unique=True)
    query_matrix = queries.open(shared_tokens)
    max_overlaps = query_matrix.sum(axis=1)
    candidates = np.flatnonzero(
        100 * max_overlaps
        >= min_percent
        * (queries.sizes + np.maximum(group.sizes.min() - max_overlaps, 0))
    )
    if not len(candidates):
        return SimilarityEdges(candidates, candidates, np.empty(0))
    overlaps = query_matrix[candidates].astype(np.float64) @ group.open(
        shared_tokens
    ).T.astype(np.float64)
    union_sizes = queries.sizes[candidates, None] + group.sizes - overlaps
    rows, columns = np.nonzero(100 * overlaps >= min_percent * union_sizes)
    return SimilarityEdges(
        queries.ids[candidates[rows]],
        group.ids[columns],
        overlaps[rows, columns] / union_sizes[rows, columns],
    )


def spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to at most one per id, linking each id to the smallest id in its connected component."""
    ids, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    labels = np.arange(len(ids))
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        np.minimum.at(labels, endpoints.ravel(), labels[endpoints[::-1].ravel()])
        labels = labels[labels]
    is_non_root = ids[labels] != ids
    return ids[labels][is_non_root], ids[is_non_root]
