"""Five-stage pipeline that converts raw documents into a tokenized training set.

Each stage takes a session, the previous stage's output, and the data directory that holds its training or reference
data. The first four stages filter rows and preserve all columns. Filtering is by `doc_id`, so rows that share an id
(including null) are kept or dropped together. Every stage accepts an empty table.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerworth.llm.bpe import Vocabulary, encode_documents
from playerworth.llm.decontamination import (
    build_index,
    summarize_contamination,
    find_matches,
)
from playerworth.llm.inputs import read_documents, read_input
from playerworth.llm.jaccard import deduplicate_documents
from playerworth.llm.joins import exclude_documents
from playerworth.llm.languages import (
    document_evidence,
    identify_languages,
    train_trigram_model,
)
from playerworth.llm.queries import toxicity_model
from playerworth.llm.storage import write_table
from playerworth.llm.toxicity import score_toxicity
from playerworth.session import build_session, new_scratch_dir
from playerworth.sources.files import fingerprint_input, publish_once


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the toxicity classifier flags as toxic."""
    return exclude_documents(
        docs, score_toxicity(docs, toxicity_model(spark, sf_dir)).filter("toxic")
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents not confidently identified as a corpus language, including those with null or empty text."""
    model = train_trigram_model(read_documents(spark, sf_dir))
    return exclude_documents(
        docs,
        identify_languages(document_evidence(docs), model, ["doc_id"]).filter(
            "NOT accepted"
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return deduplicate_documents(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    index = build_index(docs, new_scratch_dir(spark, "postings"))
    matches = find_matches(index, read_input(spark, sf_dir, "benchmark"))
    return exclude_documents(
        docs, summarize_contamination(index, matches).filter("contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and token count, with checksums of the ids and the decoded bytes."""
    encoded = encode_documents(docs, Vocabulary.load(), checksums=True)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage's output is published as Parquet under `output_dir` (default: a new shared scratch directory) and read
    back for the next. An interrupted run resumes after its last completed stage; changed inputs need a new `output_dir`.
    """
    output_dir = output_dir or new_scratch_dir(spark, "corpus")
    fingerprints = [
        fingerprint_input(spark, f"{sf_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    ]
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        publish_once(
            spark,
            f"{output_dir}/{name}",
            fingerprints,
            lambda staging_dir: write_table(stage(spark, docs, sf_dir), staging_dir),
        )
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder that gets one table per stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
