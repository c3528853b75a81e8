"""Test the sharded Katz backoff model against an in-memory implementation of the textbook recursion."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache, cached_property

import pytest

from playerworth.llm import queries
from playerworth.llm.katz import (
    KatzModel,
    KatzSettings,
    good_turing,
    score_documents,
    train_katz,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    tokenize_lowercase,
)

END, UNKNOWN = " end", " unknown"


class ReferenceKatzModel:
    def __init__(self, texts, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for *context, word in (ngram for text in texts for ngram in self.ngrams(text)):
            for start in range(order):
                self.followers[tuple(context[start:])][word] += 1
        count_of_counts = Counter(
            (len(context), count)
            for context, counts in self.followers.items()
            for count in counts.values()
        )
        self.discounted = [
            good_turing([count_of_counts[size, count] for count in range(1, 7)])
            for size in range(order)
        ]
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    def ngrams(self, text):
        tokens = [None] * (self.order - 1) + tokenize_lowercase(text) + [END]
        return [
            tokens[start : start + self.order]
            for start in range(len(tokens) - self.order + 1)
        ]

    def seen(self, context: tuple) -> dict:
        counts = self.followers.get(context, {})
        total = sum(counts.values()) + all(count > 5 for count in counts.values())
        return {
            word: (n if n > 5 else self.discounted[len(context)][n]) / total
            for word, n in counts.items()
        }

    def weight(self, context: tuple) -> float:
        seen_probs = self.seen(context)
        return (1 - sum(seen_probs.values())) / (
            1 - sum(self.probability(context[1:], word) for word in seen_probs)
        )

    def probability(self, context: tuple, word: str) -> float:
        if word in self.seen(context):
            return self.seen(context)[word]
        return (
            self.weight(context) * self.probability(context[1:], word)
            if context
            else self.unknown
        )

    @cached_property
    def unknown(self) -> float:
        return 1 - sum(self.seen(()).values())

    def figures(self, text) -> tuple:
        ngrams = self.ngrams(text)
        unigram_counts = self.followers[()]
        denominator = unigram_counts.total() + len(unigram_counts) + 1
        return (
            len(ngrams),
            sum(unigram_counts[ngram[-1]] > 0 for ngram in ngrams),
            sum(
                math.log10((unigram_counts[ngram[-1]] + 1) / denominator)
                for ngram in ngrams
            ),
            sum(
                math.log10(self.probability(tuple(context), word))
                for *context, word in ngrams
            ),
        )


def get_metrics(row) -> tuple:
    return row.n_tokens, row.n_known, row.base_score, row.score


def generate_skewed_texts(seed: int, count: int) -> list[str]:
    """Generate synthetic texts in which one word accounts for about a third of all tokens."""
    rng = random.Random(seed)
    return [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(60)))
        for _ in range(count)
    ]


def test_discounts_match_katz_formula_and_reserve_singleton_mass():
    count_of_counts = [1000, 300, 150, 90, 60, 40]
    discounted = good_turing(count_of_counts)
    assert discounted[1] == pytest.approx((2 * 300 / 1000 - 0.24) / (1 - 0.24))
    assert sum(
        count_of_counts[count - 1] * (count - discounted[count])
        for count in range(1, 6)
    ) == pytest.approx(1000)
    assert good_turing([0, 7, 0]) == [0, 0.5, 1.5]


def test_reference_probabilities_sum_to_one_per_context():
    model = ReferenceKatzModel(
        [*generate_skewed_texts(1, 40), *["always the same"] * 9], 3
    )
    for context in [*list(model.followers)[:200], ("always", "the"), ("never", "seen")]:
        assert sum(
            model.probability(context, word) for word in [*model.followers[()], UNKNOWN]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "settings",
    [
        KatzSettings(order=1),
        KatzSettings(order=4, tokens_per_shard=1_000, frequent_words=20),
    ],
)
def test_reloaded_model_scores_match_reference(spark, tmp_path, settings):
    train_texts = [
        *generate_skewed_texts(1, 300),
        *EDGE_CASE_TEXTS,
        *["always the same"] * 9,
    ]
    model = train_katz(
        create_documents_df(spark, train_texts), str(tmp_path / "model"), settings
    )
    assert all(len(table.busy) > 1 for table in model.tables[1:])
    texts = [
        *train_texts[-40:],
        *generate_skewed_texts(2, 100),
        "always the w1 unheard of",
        "w1 w2 w3 " * 50_000,
    ]
    actual = collect_by_id(
        score_documents(
            create_documents_df(spark, texts),
            KatzModel.load(spark, str(tmp_path / "model")),
        )
    )
    reference = ReferenceKatzModel(train_texts, settings.order)
    for doc_id, text in enumerate(texts):
        assert get_metrics(actual[doc_id]) == pytest.approx(
            reference.figures(text), rel=1e-8
        )


def test_handles_null_ids_duplicate_rows_and_empty_tables(spark, tmp_path):
    model = train_katz(
        create_documents_df(spark, []), str(tmp_path / "model"), KatzSettings(order=2)
    )
    actual = collect_by_id(
        score_documents(
            create_documents_df(
                spark, ["a b"], [(0, "a b"), (None, None), (-(2**62), "c")]
            ),
            model,
        )
    )
    assert {doc_id: get_metrics(row) for doc_id, row in actual.items()} == {
        0: (6, 0, 0, 0),
        None: (1, 0, 0, 0),
        -(2**62): (2, 0, 0, 0),
    }
    assert score_documents(create_documents_df(spark, []), model).count() == 0


def test_query_excludes_held_out_fold_from_training(spark, data_root):
    corpus_dir = str(data_root / "sf0.001")
    texts = {
        row.doc_id: row.text
        for row in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids],
        KatzSettings().order,
    )
    actual = collect_by_id(queries.language_model_scores(spark, corpus_dir))
    for doc_id, text in texts.items():
        assert (actual[doc_id].held_out, actual[doc_id].train_tokens) == (
            doc_id in held_out_ids,
            reference.followers[()].total(),
        )
        assert get_metrics(actual[doc_id]) == pytest.approx(
            reference.figures(text), rel=1e-8
        )
