"""Test index searches against a brute-force search of every window at every position."""

import hashlib
import random
from collections import defaultdict

import pytest

from playerworth.llm import queries
from playerworth.llm.decontamination import (
    build_index,
    summarize_contamination,
    find_matches,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_df,
    tokenize_lowercase,
    random_words,
)

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id long, text string"


def reference_matches(documents, items, window: int, slop: int) -> set[tuple]:
    phrases_by_first_word = defaultdict(set)
    for item_id, text in items:
        words = tokenize_lowercase(text, WORD)
        for start in range(max(len(words) - window + 1, bool(words))):
            phrases_by_first_word[words[start]].add(
                (
                    None if item_id is None else str(item_id),
                    *words[start : start + window],
                )
            )
    matches = set()
    for doc_id, text in documents:
        words = tokenize_lowercase(text, WORD)
        for start, word in enumerate(words):
            for item_id, *phrase in phrases_by_first_word[word]:
                candidates = iter(
                    enumerate(words[start : start + len(phrase) + slop], start + 1)
                )
                stops = [
                    next(
                        (stop for stop, candidate in candidates if candidate == term),
                        None,
                    )
                    for term in phrase
                ]
                if stops[-1]:
                    matches.add((doc_id, item_id, start, stops[-1]))
    return matches


@pytest.mark.parametrize(
    ("window", "slop", "block_bytes"), [(6, 0, 1 << 20), (5, 2, 1 << 20), (1, 1, 150)]
)
def test_phrase_and_proximity_searches_match_reference(
    spark, tmp_path, window, slop, block_bytes
):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("aabBc", k=rng.randint(1, 40))) for _ in range(80)),
    ]
    items = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(",".join(rng.choices("abc", k=rng.randint(3, 9))) for _ in range(12)),
            ]
        )
    )
    items += [(None, "c c c"), items[-1]]
    index = build_index(create_documents_df(spark, texts), str(tmp_path / "index"))
    actual = find_matches(
        index, create_df(spark, items, ITEM_SCHEMA), window, slop, block_bytes
    ).collect()
    assert len(actual) == len(set(actual))
    assert set(map(tuple, actual)) == reference_matches(
        enumerate(texts), items, window, slop
    )


def test_overlapping_matches_count_words_once_at_end_of_long_text(spark, tmp_path):
    long_text = (
        " ".join(random_words(random.Random(7), 900_000))
        + " One, two; THREE four five!"
    )
    extra_rows = [(None, "one two three"), (1, "x three four five")]
    index = build_index(
        create_documents_df(spark, [long_text, "x three four five", None], extra_rows),
        str(tmp_path / "index"),
    )
    items_df = create_df(
        spark, [(9, "one two three"), (10, "three four five"), (None, "x")], ITEM_SCHEMA
    )
    assert sorted(
        summarize_contamination(index, find_matches(index, items_df)).collect(), key=str
    ) == [
        (0, 900_005, 5, ["10", "9"], True),
        (1, 4, 4, ["10"], True),
        (1, 4, 4, ["10"], True),
        (2, 0, 0, [], False),
        (None, 3, 3, ["9"], True),
    ]


def test_handles_empty_tables(spark, tmp_path):
    empty_index = build_index(create_documents_df(spark, []), str(tmp_path / "empty"))
    assert (
        summarize_contamination(
            empty_index,
            find_matches(empty_index, create_df(spark, [(1, "a")], ITEM_SCHEMA)),
        ).count()
        == 0
    )
    index = build_index(create_documents_df(spark, ["a"]), str(tmp_path / "index"))
    assert summarize_contamination(
        index, find_matches(index, create_df(spark, [], ITEM_SCHEMA))
    ).collect() == [(0, 1, 0, [], False)]


def test_query_reports_contamination_for_every_document(spark, data_root):
    corpus_dir = data_root / "sf0.001"
    documents = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    matches = reference_matches(
        documents,
        spark.read.parquet(f"{corpus_dir}/benchmark.parquet").collect(),
        10,
        0,
    )
    actual = collect_by_id(queries.benchmark_contamination(spark, str(corpus_dir)))
    assert matches and len(actual) == len(documents)
    for doc_id, text in documents:
        positions = {
            pos
            for match_doc_id, _, start, stop in matches
            if match_doc_id == doc_id
            for pos in range(start, stop)
        }
        item_ids = sorted(
            {
                item_id
                for match_doc_id, item_id, _, _ in matches
                if match_doc_id == doc_id
            }
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert actual[doc_id] == (
            doc_id,
            len(tokenize_lowercase(text, WORD)),
            len(positions),
            len(item_ids),
            digest,
            bool(positions),
        )
