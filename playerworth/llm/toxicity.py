"""Document-level toxicity scoring with a recurrent network trained on a size-limited sample."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playerworth.llm.storage import write_scratch_table
from playerworth.llm.tasks import map_batches
from playerworth.llm.texts import text_blocks, text_rows
from playerworth.llm.toxicity_model import ToxicityModel
from playerworth.llm.toxicity_training import TrainingSettings, fit_network
from playerworth.session import create_local_df

THRESHOLD = 0.7

_BLOCK_BYTES = 2 << 20


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` from whole texts.

    Documents are sampled per label by id hash, up to the limits in `settings`. Rows with a null id, label or text
    are excluded, and duplicates count once. A document with conflicting labels is treated as toxic.
    """
    texts = text_rows(documents)
    candidates = (
        texts.groupBy("doc_id")
        .agg(F.sum(F.octet_length("text")).alias("bytes"))
        .filter(F.col("bytes") > 0)
        .join(
            labels.groupBy("doc_id").agg(
                F.max(F.col("toxic").cast("boolean")).alias("toxic")
            ),
            "doc_id",
        )
    )
    candidates = write_scratch_table(candidates, "labelled").orderBy(
        F.xxhash64("doc_id", F.lit(settings.seed)), "doc_id"
    )
    sampled_rows = []
    for label in (False, True):
        remaining_bytes = settings.max_bytes_per_label
        for doc_id, size, _ in candidates.filter(F.col("toxic") == label).head(
            settings.max_documents_per_label
        ):
            if size <= remaining_bytes:
                remaining_bytes -= size
                sampled_rows.append((doc_id, label))
    sampled_labels = create_local_df(
        documents.sparkSession,
        sampled_rows,
        StructType.fromDDL("doc_id long, toxic boolean"),
    )
    sample = texts.join(F.broadcast(sampled_labels), "doc_id").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return fit_network(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), settings
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and `toxic` (`score >= threshold`) for each row of `documents`.

    The score depends only on the text, and long texts are not truncated. Null texts and texts without words get
    the model's minimum score. Null ids and duplicate rows are preserved, and other columns are ignored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, _BLOCK_BYTES):
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "score": model.scores(block["text"])}
            )

    scores = map_batches(
        text_rows(documents), score_batches, "doc_id long, score double"
    )
    return scores.withColumn("toxic", F.col("score") >= threshold)
