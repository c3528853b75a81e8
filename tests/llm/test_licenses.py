"""Test detection of license notices embedded in synthetic text."""

import random
import re

import pytest

from playerworth.llm import queries
from playerworth.llm.license_templates import LICENSE_TEMPLATES
from playerworth.llm.licenses import MIN_WINDOW_SIMILARITY, ScanSettings, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_df,
    get_executed_plan,
    random_words,
)

TEMPLATE_SCHEMA = "license string, text string"


@pytest.fixture
def templates(spark):
    return create_df(
        spark,
        [*LICENSE_TEMPLATES, LICENSE_TEMPLATES[0], (None, "a b c"), ("X", None)],
        TEMPLATE_SCHEMA,
    )


@pytest.mark.parametrize("rows_per_band", [1, 2, 3])
def test_lsh_miss_probability_is_within_limit_for_shortest_template(rows_per_band):
    settings = ScanSettings(rows_per_band=rows_per_band)
    assert (
        1 - settings.collision_probability(MIN_WINDOW_SIMILARITY)
        <= settings.max_miss_probability
    )


def test_every_template_is_best_match_at_every_offset(spark, templates):
    rng = random.Random(4)
    cases = [
        (name, text, n_before, n_after)
        for name, text in LICENSE_TEMPLATES
        for n_before in range(7)
        for n_after in (0, 9)
    ]
    texts = [
        " ".join([*random_words(rng, n_before), text, *random_words(rng, n_after)])
        for _, text, n_before, n_after in cases
    ]
    actual = collect_by_id(scan_licenses(create_documents_df(spark, texts), templates))
    for doc_id, (name, text, n_before, _) in enumerate(cases):
        assert actual[doc_id].notices == [
            (n_before, n_before + len(re.findall(r"[^\W_]+", text)), name, 1.0)
        ]


def test_handles_edited_non_contiguous_and_edge_case_texts(spark, templates):
    filler = " ".join(random_words(random.Random(5), 100_000))
    edited_notice = LICENSE_TEMPLATES[3][1].replace("binary", "compiled").upper()
    texts = [
        *EDGE_CASE_TEXTS,
        edited_notice,
        "all rights are not reserved",
        f"{filler} All rights\nreserved. {filler}",
    ]
    extra_rows = [(None, "Released under the MIT License"), (10, edited_notice)]
    scanned_df = scan_licenses(create_documents_df(spark, texts, extra_rows), templates)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(scanned_df)
    )
    rows = scanned_df.collect()
    assert len(rows) == len(texts) + len(extra_rows)
    assert {row.doc_id: row.notices for row in rows if row.licenses} == {
        10: [(0, 21, "BSD-2-Clause", 18 / 20)],
        12: [(100_000, 100_003, "LicenseRef-All-Rights-Reserved", 1.0)],
        None: [(0, 5, "MIT", 1.0)],
    }


def test_detects_all_consecutive_notices(spark, templates):
    (row,) = scan_licenses(
        create_documents_df(spark, ["All rights reserved. " * 30_000]), templates
    ).collect()
    assert [notice.start for notice in row.notices] == list(range(0, 90_000, 3))


def test_handles_empty_tables_and_rejects_short_templates(spark, templates):
    documents_df = create_documents_df(spark, ["all rights reserved"])
    assert scan_licenses(create_documents_df(spark, []), templates).count() == 0
    assert scan_licenses(
        documents_df, create_df(spark, [], TEMPLATE_SCHEMA)
    ).collect() == [(0, [], [])]
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(
            documents_df, create_df(spark, [("MIT", "MIT License")], TEMPLATE_SCHEMA)
        )


def test_query_finds_exactly_the_documents_containing_a_template(spark, data_dir):
    def normalize_text(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    actual = collect_by_id(queries.license_notices(spark, data_dir))
    for document in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        normalized = normalize_text(document.text)
        expected = {
            name
            for name, text in LICENSE_TEMPLATES
            if normalize_text(text) in normalized
        }
        assert set(actual[document.doc_id].licenses) == expected
    assert sum(bool(row.licenses) for row in actual.values()) > 10
