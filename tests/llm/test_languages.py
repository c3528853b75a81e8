"""Test each language identification signal on synthetic rows, and accuracy on held-out documents and on pages."""

import pytest

from playerworth.llm import queries
from playerworth.llm.languages import (
    document_evidence,
    identify_languages,
    page_evidence,
    train_trigram_model,
)
from tests.llm.corpora import collect_by_id, create_df, with_conflicting_columns

# Two synthetic languages with equal sample sizes that share the word "taxi".
SAMPLES = [
    ("abab baba taxi " * 2_000, "de"),
    ("cdcd dcdc taxi " * 2_000, "fr"),
    (None, "es"),
    ("zzz", None),
]
EVIDENCE_SCHEMA = "id string, text string, host string, declared string"


@pytest.fixture(scope="module")
def model(spark):
    return train_trigram_model(create_df(spark, SAMPLES, "text string, lang string"))


def test_metadata_decides_language_only_for_ambiguous_texts(spark, model):
    cases = {
        "declared": ("taxi", "alone.one", "fr", "fr"),
        "suffix": ("taxi", "shop.fr", None, "fr"),
        "host": ("taxi", "www.french.com", "xx", "fr"),
        "domain": ("taxi", "new.french.com", None, "fr"),
        "corpus": ("taxi", None, None, "de"),
        "clear": ("abab baba " * 100_000, "www.french.com", "fr", "de"),
        "other script": (
            "это совсем другой язык и другое письмо",
            "www.french.com",
            None,
            "und",
        ),
        "no letters": ("123 !?", "www.french.com", "fr", "und"),
        None: (None, None, None, "und"),
    }
    background_rows = [("crowd", "cdcd dcdc", "www.french.com", None)] * 30 + [
        ("crowd", "abab", "german.com", None)
    ] * 45
    evidence_df = create_df(
        spark,
        [*((name, *case[:3]) for name, case in cases.items()), *background_rows],
        EVIDENCE_SCHEMA,
    )
    actual = identify_languages(
        evidence_df.withColumn("logs", evidence_df.id), model, ["id"]
    ).collect()
    assert len(actual) == len(cases) + len(background_rows)
    assert {row.id: row.language for row in actual if row.id != "crowd"} == {
        key: case[3] for key, case in cases.items()
    }
    assert all(
        row.accepted == (row.language != "und") and 0 <= row.confidence <= 1
        for row in actual
    )


def test_single_row_posterior_matches_manual_calculation(spark, model):
    def predict(host, declared):
        return identify_languages(
            create_df(spark, [("a", "taxi taxi", host, declared)], EVIDENCE_SCHEMA),
            model,
            ["id"],
        ).first()

    assert predict(None, None)[1:3] == ("de", pytest.approx(0.5))
    declared_odds = 0.9 / (0.1 / 2)
    suffix_odds = 0.7 / (0.3 / 2)
    assert predict("shop.de", "fr")[1:3] == (
        "fr",
        pytest.approx(declared_odds / (declared_odds + suffix_odds)),
    )


def test_page_evidence_extracts_visible_text_host_and_declared_language(spark):
    pages = [
        (
            1,
            "http://me@Shop.DE.:80/",
            '<HTML class=a Lang="FR-ca"><script>if(a<b)"</p>"</script><!-- x -->a&amp;b',
        ),
        (
            2,
            "nonsense",
            "<html><meta http-equiv='Content-Language' content='de, en'>c<style>open",
        ),
        (3, None, None),
    ]
    rows = page_evidence(
        with_conflicting_columns(
            create_df(spark, pages, "page_id long, url string, html string")
        )
    ).collect()
    assert [((row.text or "").split(), row.host, row.declared) for row in rows] == [
        (["a", "b"], "shop.de", "fr"),
        (["c"], "", "de"),
        ([], "", None),
    ]


def test_language_is_undetermined_without_training_labels(spark):
    empty_model = train_trigram_model(create_df(spark, [], "text string, lang string"))
    row = identify_languages(
        create_df(spark, [("a", "taxi", None, None)], EVIDENCE_SCHEMA),
        empty_model,
        ["id"],
    ).first()
    assert (row.language, row.accepted) == ("und", False)


def test_accuracy_on_held_out_documents(spark, data_dir):
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out_df = documents_df.filter("doc_id >= 500")
    trained_model = train_trigram_model(documents_df.filter("doc_id < 500"))
    actual = collect_by_id(
        identify_languages(document_evidence(held_out_df), trained_model, ["doc_id"])
    )
    is_correct = [
        actual[row.doc_id].language == row.lang and actual[row.doc_id].accepted
        for row in held_out_df.collect()
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_query_covers_documents_and_pages(spark, data_root):
    corpus_dir = str(data_root / "sf0.001")
    rows = queries.identified_languages(spark, corpus_dir).collect()
    assert (
        sum(row.doc_id is not None for row in rows)
        == spark.read.parquet(f"{corpus_dir}/documents.parquet").count()
    )
    pages = spark.read.parquet(f"{corpus_dir}/pages.parquet").collect()
    expected = {page.page_id: page.url.split("/")[3] for page in pages}
    assert {
        row.page_id: row.language for row in rows if row.page_id is not None
    } == expected
