"""Test the pipeline end to end on the test corpus with synthetic documents injected."""

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_id,
    create_documents_df,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def planted(tmp_path_factory, data_dir):
    """Return a data directory and a map from each injected document ID to the stage that must remove it, if any."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    }
    clean_ids = {
        row["doc_id"]
        for row in tables["labels"].to_pylist()
        if row["quality"] and not row["toxic"]
    }
    clean_texts = [
        row["text"]
        for row in tables["documents"].to_pylist()
        if row["doc_id"] in clean_ids and row["lang"] == "en"
    ]
    # Reverse the word order to get clean texts that do not duplicate the originals.
    unique_texts = [
        " ".join(reversed(text.split())) for text in clean_texts if len(text) > 2_000
    ]
    cases = [
        (unique_texts[0], None),
        (unique_texts[0], "near_duplicates"),
        (f"{unique_texts[0]} and the", "near_duplicates"),
        (f"{unique_texts[1]} you stupid worthless idiot", "toxicity"),
        (
            f"{unique_texts[2]} {tables['benchmark']['text'][0].as_py().upper()}",
            "decontamination",
        ),
        ("Этот текст написан на языке, которого нет в корпусе.", "language_id"),
        (None, "language_id"),
        ("", "language_id"),
        (" ".join([unique_texts[3]] * 300), None),
    ]
    rows = [{"doc_id": 10**6 + i, "text": text} for i, (text, _) in enumerate(cases)]
    injected = pa.Table.from_pylist(
        [*rows, rows[0], {"text": unique_texts[4]}], tables["documents"].schema
    )
    documents = pa.concat_tables([tables["documents"], injected])
    for name in CONFLICTING_COLUMN_NAMES:
        documents = documents.append_column(name, pa.repeat("clash", len(documents)))
    for name, table in {**tables, "documents": documents}.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return corpus_dir, {
        row["doc_id"]: stage for row, (_, stage) in zip(rows, cases, strict=True)
    }


def test_stages_remove_expected_documents_and_interrupted_run_resumes(
    spark, planted, tmp_path, stop_once
):
    corpus_dir, expected = planted
    with pytest.raises(stop_once("/near_duplicates", after=True)):
        corpus_pipeline.run(spark, str(corpus_dir), str(tmp_path))
    token_rows = corpus_pipeline.run(spark, str(corpus_dir), str(tmp_path)).collect()

    documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    remaining, removed_by = collect_by_id(documents_df), {}
    for name in STAGE_NAMES[:-1]:
        stage_df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_rows = collect_by_id(stage_df)
        assert stage_df.schema == documents_df.schema and all(
            remaining[doc_id] == row for doc_id, row in stage_rows.items()
        )
        assert len(stage_rows) > 0.8 * len(remaining)
        removed_by |= dict.fromkeys(remaining.keys() - stage_rows.keys(), name)
        remaining = stage_rows
    assert {doc_id: removed_by.get(doc_id) for doc_id in expected} == expected
    assert None in remaining
    assert Counter((row.doc_id, row.decoded_sha256) for row in token_rows) == Counter(
        (doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for doc_id, row in remaining.items()
    )


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_stage_handles_empty_input(spark, data_root, name):
    empty_df = create_documents_df(spark, []).withColumnRenamed("host", "source")
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, empty_df, str(data_root / "sf0.001")
        ).count()
        == 0
    )
