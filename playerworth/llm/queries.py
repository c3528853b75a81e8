"""Queries that run each corpus operator with its production settings on the tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playerworth.llm.bpe import Vocabulary, encode_documents
from playerworth.llm.capture_index import merge_runs, build_sorted_runs
from playerworth.llm.decontamination import (
    build_index,
    summarize_contamination,
    find_matches,
)
from playerworth.llm.inputs import in_hash_fold, read_documents, read_input
from playerworth.llm.jaccard import near_duplicate_components
from playerworth.llm.katz import score_documents, train_katz
from playerworth.llm.languages import (
    document_evidence,
    identify_languages,
    page_evidence,
    train_trigram_model,
)
from playerworth.llm.license_templates import LICENSE_TEMPLATES
from playerworth.llm.licenses import scan_licenses
from playerworth.llm.quality import clean_documents
from playerworth.llm.toxicity import score_toxicity, train_toxicity_model
from playerworth.llm.toxicity_model import ToxicityModel
from playerworth.llm.url_filters import ALLOW, BLOCK, apply_url_rules
from playerworth.llm.warc import write_archives
from playerworth.session import create_local_df, new_scratch_dir

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# Pages have no timestamp, so their WARC records use the date the tables were exported.
CRAWL_TIME = datetime(2023, 8, 1, tzinfo=UTC)
# Holdout split for each model, as (held-out fold, number of folds).
TOXICITY_HOLDOUT = (1, 3)
LANGUAGE_MODEL_HOLDOUT = (2, 7)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels in `data_dir`, excluding the held-out fold."""
    labels = read_input(spark, data_dir, "labels").filter(
        ~in_hash_fold(*TOXICITY_HOLDOUT)
    )
    return train_toxicity_model(read_input(spark, data_dir, "documents"), labels)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with checksums of its token ids and decoded bytes."""
    encoded = encode_documents(
        read_documents(spark, data_dir), Vocabulary.load(), checksums=True
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        "decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    scores = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    held_out = in_hash_fold(*TOXICITY_HOLDOUT)
    predicted = F.col("toxic").cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count and the minimum id in its connected component of near-duplicates."""
    return near_duplicate_components(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark: the words covered and the items matched."""
    index = build_index(
        read_documents(spark, data_dir), new_scratch_dir(spark, "postings")
    )
    contamination = summarize_contamination(
        index, find_matches(index, read_input(spark, data_dir, "benchmark"))
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the URL rule that determined it."""
    rules = create_local_df(
        spark, URL_RULES, StructType.fromDDL("host string, path string, verdict string")
    )
    return apply_url_rules(read_input(spark, data_dir, "pages"), rules).drop("url")


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (`doc_id`) and page (`page_id`) with a model trained on document labels."""
    documents = read_documents(spark, data_dir)
    pages = read_input(spark, data_dir, "pages")
    evidence = document_evidence(documents).unionByName(
        page_evidence(pages), allowMissingColumns=True
    )
    return identify_languages(
        evidence, train_trigram_model(documents), keys=("doc_id", "page_id")
    )


def warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to new WARC archives, then read back each page's record and its key in the merged capture index."""
    archives = write_archives(
        read_input(spark, data_dir, "pages"), new_scratch_dir(spark, "warc"), CRAWL_TIME
    )
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return merge_runs(build_sorted_runs(archives)).select(
        *record_cols, "url_key", "timestamp"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and removed-line counts, and whether it passes the quality filters."""
    cleaned = clean_documents(read_documents(spark, data_dir)).drop("clean_text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return cleaned.select(
        *leading_cols, *(name for name in cleaned.columns if name not in leading_cols)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz backoff model trained on all but the held-out fold."""
    documents = read_documents(spark, data_dir)
    held_out = in_hash_fold(*LANGUAGE_MODEL_HOLDOUT)
    model = train_katz(documents.filter(~held_out), new_scratch_dir(spark, "katz"))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of their notices."""
    templates = create_local_df(
        spark, LICENSE_TEMPLATES, StructType.fromDDL("license string, text string")
    )
    return scan_licenses(read_documents(spark, data_dir), templates)
