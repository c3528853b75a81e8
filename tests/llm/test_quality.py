"""Test line filters against hand-computed results, and document counts against a pure Python reference."""

import random
import re
from collections import Counter

from playerworth.llm import queries
from playerworth.llm.quality import QualityRules, clean_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    get_executed_plan,
    random_words,
)

PROSE = "The river runs past the old mill and turns east. Farmers bring grain there in autumn, and leave with flour."
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for pos in range(start, start + 8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_reference_on_edge_case_and_long_texts(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\na\n \n \na \nb#|\nb#|",
        " ".join(random_words(rng, 150_000)) + " x" * 20,
        "x" * 10**6,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randint(5, 90)))
        for _ in range(60)
    ]
    actual = collect_by_id(
        clean_documents(create_documents_df(spark, texts)).drop("clean_text")
    )
    assert [
        tuple(actual[doc_id][name] for name in COUNT_COLUMNS)
        for doc_id in range(len(texts))
    ] == [reference_counts(text) for text in texts]
    assert not actual[0].kept and actual[0].lost_share == 0


def test_each_rule_removes_matching_lines_and_preserves_prose(spark):
    noise_lines = [
        "Home | News | Shop | Help",
        "Read more »",
        "This site uses cookies.",
        "WIN!!! NOW!!! $$$",
        "a heading",
    ]
    (row,) = clean_documents(
        create_documents_df(
            spark, ["\n".join([noise_lines[0], PROSE, "", *noise_lines[1:]])]
        )
    ).collect()
    assert row.clean_text == PROSE + "\n"
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)
    assert row.lost_share == len("".join(noise_lines)) / len(
        "".join([*noise_lines, PROSE])
    )
    assert row.kept


def test_max_lost_share_threshold_is_inclusive(spark):
    texts = [f"{PROSE}\n{'#' * len(PROSE)}", f"{PROSE}\n#{'#' * len(PROSE)}"]
    actual = collect_by_id(
        clean_documents(
            create_documents_df(spark, texts), QualityRules(max_lost_share=0.5)
        )
    )
    assert (actual[0].kept, actual[1].kept, actual[1].base_failed) == (
        True,
        False,
        False,
    )


def test_handles_null_ids_duplicate_rows_and_empty_tables(spark):
    rows = (
        clean_documents(
            create_documents_df(spark, [PROSE], [(0, PROSE), (None, PROSE)])
        )
        .where("kept")
        .collect()
    )
    assert Counter(row.doc_id for row in rows) == {0: 2, None: 1}
    assert clean_documents(create_documents_df(spark, [])).count() == 0


def test_plan_has_no_shuffles_or_udfs_and_results_agree_with_labels(spark, data_dir):
    plan = get_executed_plan(
        clean_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    labeled_df = queries.document_quality(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in labeled_df.where("n_words >= 20").collect()
    )
    assert (
        confusion_matrix[1, True] > 15 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 15 * confusion_matrix[0, True]
    )
