"""Test the token-group similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playerworth.llm import queries
from playerworth.llm.components import connected_components
from playerworth.llm.jaccard import (
    JoinSettings,
    deduplicate_documents,
    near_duplicate_components,
    find_similar_pairs,
)
from playerworth.llm.token_groups import TokenGroup, find_similarity_edges
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    tokenize_lowercase,
    random_words,
)


def shingle_set(text: str | None, width: int) -> frozenset:
    words = tokenize_lowercase(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def reference_similar_pairs(
    sets: dict[int, frozenset], min_percent: int
) -> dict[tuple[int, int], float]:
    overlaps = (
        (pair, len(sets[pair[0]] & sets[pair[1]]))
        for pair in combinations(sorted(sets), 2)
    )
    candidates = (
        (pair, overlap, len(sets[pair[0]]) + len(sets[pair[1]]) - overlap)
        for pair, overlap in overlaps
        if overlap
    )
    return {
        pair: overlap / union
        for pair, overlap, union in candidates
        if 100 * overlap >= min_percent * union
    }


def reference_components(texts, width: int = 5, min_percent: int = 80) -> list[tuple]:
    sets = {doc_id: shingle_set(text, width) for doc_id, text in enumerate(texts)}
    labels = list(sets)
    for left, right in reference_similar_pairs(sets, min_percent):
        min_label, max_label = sorted((labels[left], labels[right]))
        labels = [min_label if label == max_label else label for label in labels]
    return [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets]


@pytest.fixture(scope="module")
def texts() -> list:
    """Build a large near-duplicate cluster, a long chain, texts dominated by one passage, and pairs at the threshold."""
    rng = random.Random(8)
    base = random_words(rng, 120)
    chain = random_words(rng, 300)
    passage = random_words(rng, 50)
    numbers = [str(number) for number in range(104)]
    long_document = random_words(rng, 200_000)
    word_lists = [base] * 5 + [chain[start : start + 100] for start in range(0, 200, 9)]
    word_lists += [passage + random_words(rng, rng.randrange(25)) for _ in range(40)]
    word_lists += [
        numbers,
        numbers[:84],
        numbers[21:],
        long_document,
        long_document[9_000:],
    ]
    for _ in range(200):
        edit_positions = rng.sample(range(120), rng.randint(1, 4))
        word_lists.append(
            [
                f"edit{rng.randrange(3)}" if pos in edit_positions else word
                for pos, word in enumerate(base)
            ]
        )
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\twords",
        *map(" ".join, word_lists),
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "settings",
    [JoinSettings(group_members=7), JoinSettings(shingle_words=2, min_percent=93)],
)
def test_components_match_reference(spark, texts, settings):
    actual = near_duplicate_components(
        create_documents_df(spark, texts), settings
    ).collect()
    assert sorted(actual) == reference_components(
        texts, settings.shingle_words, settings.min_percent
    )


def test_edges_between_distinct_sets_are_complete_and_unique(spark, texts):
    edges_df, membership_df = find_similar_pairs(
        create_documents_df(spark, texts), JoinSettings(group_members=7)
    )
    sets = [shingle_set(text, 5) for text in texts]
    representatives = [sets.index(shingles) if shingles else None for shingles in sets]
    assert sorted(membership_df.collect()) == list(enumerate(representatives))
    expected = reference_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in representatives if doc_id is not None}, 80
    )
    assert len(expected) > 1_000
    assert sorted(edges_df.collect()) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_group_with_low_union_overlap_is_pruned_without_decoding():
    probe_group = TokenGroup.of(np.array([1]), pa.array([list(range(10))]))
    corrupt_group = TokenGroup(
        np.array([2, 3]), np.array([10, 10]), np.arange(3, 30), places=b""
    )
    assert len(find_similarity_edges(probe_group, corrupt_group, 80).left) == 0


def test_deduplication_keeps_one_row_per_group_with_null_ids_and_duplicate_rows(spark):
    documents_df = create_documents_df(
        spark,
        ["a b", "A  b", None, None],
        [(0, "a b"), (None, "a b"), (None, "a b"), (2, None)],
    )
    deduplicated_df = deduplicate_documents(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        0,
        2,
        3,
        None,
        None,
    ]


def test_rows_with_duplicate_ids_are_assigned_components_by_text(spark):
    actual = near_duplicate_components(
        create_documents_df(spark, ["a b", "c d"], [(1, "a b"), (1, None)])
    ).collect()
    assert sorted(actual) == [(0, 1, 0), (1, 0, 1), (1, 1, 0), (1, 1, 1)]


def test_long_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(9).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((1_000, leaf) for leaf in range(500, 900)),
        (77, 77),
    ]
    actual = connected_components(create_df(spark, edges, "a long, b long")).collect()
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(501, 900), 1_000], 500
    )
    assert sorted(actual) == list(expected.items())


def test_query_assigns_component_to_every_document(spark, data_root):
    corpus_dir = str(data_root / "sf0.001")
    documents = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    assert sorted(
        queries.near_duplicates(spark, corpus_dir).collect()
    ) == reference_components([row.text for row in documents])
