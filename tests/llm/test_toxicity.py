"""Tests for the toxicity model's gradients, sliding windows and accuracy. All insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from playerworth.llm import queries
from playerworth.llm.gru import initial_weights, forward_pass
from playerworth.llm.toxicity import score_toxicity, train_toxicity_model
from playerworth.llm.toxicity_model import Windows
from playerworth.llm.toxicity_training import TrainingSettings, fit_network
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_df,
    random_words,
)

INSULTS = ("grubface", "grubwit", "grubhead", "snorkle", "blatherer")
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_labelled_texts(seed: int, count: int) -> tuple[list[str], np.ndarray]:
    rng = random.Random(seed)
    labels = np.arange(count) % 5 == 0
    word_lists = [
        random_words(rng, rng.randint(20, 200)) + rng.choices(INSULTS, k=3 * int(toxic))
        for toxic in labels
    ]
    return [" ".join(rng.sample(words, len(words))) for words in word_lists], labels


@pytest.fixture(scope="module")
def model():
    texts, labels = generate_labelled_texts(10, 300)
    return fit_network(pa.array(texts), labels)


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    weights = {
        name: value + rng.normal(0, 0.1, value.shape)
        for name, value in initial_weights(3, 4, rng).items()
    }
    return weights, rng.normal(size=(5, 3, 3)), np.arange(5)[:, None] < [5, 2, 1]


def test_gradients_match_finite_differences(network):
    weights, inputs, mask = network
    output_gradients = np.array([1.0, -2.0, 0.5])
    weight_gradients, input_gradients = forward_pass(weights, inputs, mask)[1](
        output_gradients
    )
    for values, gradient in [
        (inputs, input_gradients),
        *((weights[name], weight_gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(forward_pass(weights, inputs, mask)[0] @ output_gradients)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_padding_does_not_change_logits(network):
    weights, inputs, mask = network
    unpadded_logits, _ = forward_pass(weights, inputs[:2, 1:2], mask[:2, 1:2])
    assert forward_pass(weights, inputs, mask)[0][1] == pytest.approx(
        unpadded_logits[0]
    )


def test_windows_cover_each_word_twice_without_crossing_text_boundaries():
    offsets = np.cumsum([0, 0, 1, 12, 13, 0, 24, 1_001])
    windows = Windows.over(offsets)
    positions, mask = windows.positions(slice(None))
    assert (np.bincount(positions[mask]) == 2).all()
    assert (
        np.searchsorted(offsets, positions, side="right") - 1 == windows.texts
    ).all()


def test_model_generalises_to_unseen_texts_and_inflections(model):
    texts, labels = generate_labelled_texts(11, 200)
    assert ((model.scores(pa.array(texts)) >= 0.7) == labels).mean() >= 0.99
    non_toxic_score, inflected_score = model.scores(
        pa.array([texts[1], f"{texts[1]} GRUBFACES, grubwitted snorkles"])
    )
    assert non_toxic_score < 0.3 and inflected_score >= 0.7


def test_scoring_handles_edge_cases_and_detects_toxicity_at_end_of_long_text(
    spark, model
):
    long_text = " ".join(random_words(random.Random(12), 400_000))
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} {' '.join(INSULTS)}"]
    rows = score_toxicity(
        create_documents_df(spark, texts, [(None, "ka lo"), (3, "one")]), model
    ).collect()
    assert len(rows) == len(texts) + 2 and all(0 <= row.score <= 1 for row in rows)
    assert [row.doc_id for row in rows if row.toxic] == [len(texts) - 1]
    assert min(rows, key=lambda row: row.score).doc_id in (0, 1, 2)
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0


def test_training_is_unaffected_by_partitioning_and_invalid_labels(spark):
    texts, labels = generate_labelled_texts(13, 60)
    settings = TrainingSettings(max_documents_per_label=20, rounds=2, steps_per_round=3)
    rows = [(doc_id, int(label)) for doc_id, label in enumerate(labels)]
    documents = create_documents_df(
        spark, texts, [(60, None), (61, "unlabelled"), (None, "no id")]
    )
    baseline = train_toxicity_model(
        documents, create_df(spark, rows, LABEL_SCHEMA), settings
    )
    invalid_rows = [(60, 1), (61, None), (None, 1), (999, 1), rows[0]]
    retrained = train_toxicity_model(
        documents.repartition(3),
        create_df(spark, rows[::-1] + invalid_rows, LABEL_SCHEMA),
        settings,
    )
    assert np.array_equal(
        baseline.scores(pa.array(texts)), retrained.scores(pa.array(texts))
    )


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(0, 0), (1, 0)], 1 / 4)])
def test_score_is_constant_when_trained_on_fewer_than_two_classes(spark, labels, score):
    trained_model = train_toxicity_model(
        create_documents_df(spark, ["a", "b"]), create_df(spark, labels, LABEL_SCHEMA)
    )
    assert trained_model.scores(pa.array(["", "any text"])) == pytest.approx(score)
    assert trained_model.scores(pa.array([""])) == pytest.approx(score)


def test_query_detects_toxic_documents_in_holdout_set(spark, data_dir):
    rows_by_id = collect_by_id(queries.toxicity_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows_by_id.values())
    labels = [
        row
        for row in spark.read.parquet(f"{data_dir}/labels.parquet").collect()
        if rows_by_id[row.doc_id].held_out
    ]
    positive_rates = [
        np.mean(
            [rows_by_id[row.doc_id].predicted for row in labels if row.toxic == label]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] <= 0.02 and positive_rates[1] >= 0.7
