"""Language identification that combines four sources of evidence using Bayes' rule.

    posterior  ~  text likelihood  x  declared language  x  domain suffix  x  host prior

The text likelihood comes from byte trigrams. The host prior is estimated from the host's other rows, with hierarchical
smoothing towards the rest of its domain, then its suffix, then the corpus. The likelihood therefore dominates for long
texts, while short or ambiguous texts rely more on the prior.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playerworth.llm.arrays import segment_sums
from playerworth.llm.expressions import let, url_host
from playerworth.llm.joins import join_lookup
from playerworth.llm.storage import write_scratch_table
from playerworth.llm.tasks import map_batches
from playerworth.llm.texts import raw_bytes, text_blocks

UNDETERMINED = "und"
MAX_LANGUAGES = 100

# Country-code top-level domains mapped to the predominant language of their sites.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "tw": "zh",
    "uk": "en",
    "us": "en",
}

_BUCKETS = 1 << 16
_BLOCK_BYTES = 1 << 20
_SMOOTHING = 0.1
# Every byte is part of three trigrams, which would otherwise count as three independent observations.
_TEMPERATURE = 3
_LETTERS = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else 0 for byte in range(256)
).lower()
_HOST_LEVELS = ("suffix", "domain", "host")

_HIDDEN_MARKUP = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?content\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities per language and trigram bucket. The last language, `UNDETERMINED`, has a uniform distribution."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class FusionSettings:
    """The weight of each source of evidence, and the minimum confidence for a prediction to be `accepted`."""

    declared_reliability: float = 0.9
    suffix_reliability: float = 0.7
    # Pseudocount: each level's prior has the weight of this many rows at the level below.
    prior_strength: float = 5.0
    min_confidence: float = 0.5
    suffix_languages: Mapping[str, str] = field(default_factory=SUFFIX_LANGUAGES.copy)


def train_trigram_model(documents: DataFrame) -> TrigramModel:
    """Train a fixed-size hashed trigram model on all rows that have both `text` and `lang`."""
    labelled = (
        documents.select("text", "lang").dropna().filter(F.col("lang") != UNDETERMINED)
    )
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().head(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * _BUCKETS, np.int64)
        for block in text_blocks(batches, _BLOCK_BYTES):
            buckets, offsets = _hash_trigrams(block["text"])
            flat_indices = (
                np.repeat(block["number"].to_numpy() * _BUCKETS, np.diff(offsets))
                + buckets
            )
            counts += np.bincount(flat_indices, minlength=len(counts))
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    language_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    partial_counts = labelled.select("text", language_index.alias("number")).transform(
        map_batches, count_trigrams, "cell long, count long"
    )
    flat_indices, totals = partial_counts.groupBy("cell").sum("count").toArrow().columns
    counts = np.full((len(languages) + 1, _BUCKETS), _SMOOTHING)
    counts.flat[flat_indices.to_numpy()] += totals.to_numpy()
    return TrigramModel(
        (*languages, UNDETERMINED), np.log(counts / counts.sum(axis=1, keepdims=True))
    )


def document_evidence(documents: DataFrame) -> DataFrame:
    """Prepare plain documents for `identify_languages`, using `source` as the host. The `lang` column is ignored."""
    return documents.select(
        "doc_id",
        "text",
        F.col("source").alias("host"),
        _extract_declared_language(F.col("text")),
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """Prepare web pages for `identify_languages` by extracting their visible text, host and declared language."""
    text = F.regexp_replace("html", _HIDDEN_MARKUP, " ")
    host = F.regexp_replace(url_host(F.col("url")), r"\A.*@|\.?(:\d*)?\z", "")
    return pages.select(
        "page_id",
        text.alias("text"),
        host.alias("host"),
        _extract_declared_language(F.col("html")),
    )


def identify_languages(
    evidence: DataFrame,
    model: TrigramModel,
    keys: Sequence[str],
    settings: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Return the `keys`, `language`, `confidence` and `accepted` for each row of `evidence` (`text`, `host`, `declared`).

    A row is accepted unless its language is `UNDETERMINED` or its posterior is below `min_confidence`. Text in a script
    not seen in training is undetermined. Null text and text without letters are also undetermined, with confidence 0.

    Texts are never truncated. Null is treated as a separate host, and null or unknown declared languages are ignored.
    Ties are broken alphabetically by language. Null keys and duplicate rows are preserved, other columns are ignored,
    and empty input returns no rows.
    """
    scored = write_scratch_table(
        _score_row_evidence(evidence, model, keys, settings), "language-evidence"
    )
    scored = _with_host_priors(scored, len(model.languages), settings.prior_strength)
    posterior = _softmax(
        F.zip_with(
            "logs", "prior", lambda log_likelihood, prior: log_likelihood + F.log(prior)
        )
    )

    def predict_language(probs: Column) -> Column:
        top_language = F.element_at(
            F.lit(list(model.languages)),
            F.array_position(probs, F.array_max(probs)).cast("int"),
        )
        language = F.when(F.col("has_letters"), top_language).otherwise(UNDETERMINED)
        confidence = F.when(F.col("has_letters"), F.array_max(probs)).otherwise(0.0)
        accepted = (language != UNDETERMINED) & (confidence >= settings.min_confidence)
        return F.struct(
            language.alias("language"),
            confidence.alias("confidence"),
            accepted.alias("accepted"),
        )

    return scored.select("key.*", F.inline(F.array(let(posterior, predict_language))))


def _score_row_evidence(
    evidence: DataFrame,
    model: TrigramModel,
    keys: Sequence[str],
    settings: FusionSettings,
) -> DataFrame:
    """Compute each row's log likelihoods (`logs`) from its text and hints, and its uniform-prior posterior (`votes`)."""

    def hint_log_odds(hint: Column, reliability: float, language: str) -> Column:
        """Return the log odds for a hint that is correct with probability `reliability` and has uniformly distributed errors."""
        odds = reliability / (1 - reliability) * max(len(model.languages) - 1, 1)
        return F.when(hint == language, math.log(odds)).otherwise(0.0)

    language_by_suffix = F.create_map(
        *(F.lit(item) for pair in settings.suffix_languages.items() for item in pair)
    )
    suffix_hint = F.try_element_at(
        language_by_suffix.cast("map<string,string>"), F.col("suffix")
    )
    log_likelihoods = [
        F.col("text_logs")[i]
        + hint_log_odds(F.col("declared"), settings.declared_reliability, language)
        + hint_log_odds(suffix_hint, settings.suffix_reliability, language)
        for i, language in enumerate(model.languages)
    ]
    return (
        _text_likelihoods(evidence, model, keys)
        .withColumns(
            {
                "suffix": F.substring_index("host", ".", -1),
                "domain": F.substring_index("host", ".", -2),
            }
        )
        .select(
            "key", "has_letters", *_HOST_LEVELS, F.array(*log_likelihoods).alias("logs")
        )
        .withColumn(
            "votes",
            F.when(F.col("has_letters"), _softmax(F.col("logs"))).otherwise(
                F.lit([0.0] * len(log_likelihoods))
            ),
        )
    )


def _with_host_priors(
    df: DataFrame, num_languages: int, prior_strength: float
) -> DataFrame:
    """Add the `prior` column. Votes are aggregated map-side, so even the largest host shuffles one row per task."""

    def sum_elementwise(column: str) -> Column:
        return F.array(
            *(
                F.coalesce(F.sum(F.col(column)[i]), F.lit(0.0))
                for i in range(num_languages)
            )
        )

    hierarchy_votes = host_votes = write_scratch_table(
        df.groupBy(*_HOST_LEVELS).agg(sum_elementwise("votes").alias("host_votes")),
        "host-votes",
    )
    for level in _HOST_LEVELS[:-1]:
        level_votes = host_votes.groupBy(level).agg(
            sum_elementwise("host_votes").alias(f"{level}_votes")
        )
        hierarchy_votes = join_lookup(
            hierarchy_votes, level_votes, level, "inner", salt_by=F.col("host")
        )
    corpus_votes = F.lit(host_votes.agg(sum_elementwise("host_votes")).first()[0])

    # To avoid double counting, each level excludes its child level's votes, and the host excludes the row's own.
    prior = F.lit([1 / num_languages] * num_languages)
    for parent_votes, child_votes in pairwise(
        [corpus_votes, *(f"{level}_votes" for level in _HOST_LEVELS), "votes"]
    ):
        sibling_votes = F.zip_with(
            parent_votes,
            child_votes,
            lambda parent, child: F.greatest(parent - child, F.lit(0.0)),
        )
        prior = _normalise(
            F.zip_with(
                sibling_votes, prior, lambda count, prob: count + prior_strength * prob
            )
        )
    joined = join_lookup(
        df,
        hierarchy_votes.drop(*_HOST_LEVELS[:-1]),
        "host",
        "inner",
        salt_by=F.col("key"),
    )
    return joined.withColumn("prior", prior)


def _extract_declared_language(markup: Column) -> Column:
    matches = (
        F.nullif(F.regexp_extract(markup, pattern, 1), F.lit(""))
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    )
    return F.when(markup.contains("<"), F.lower(F.coalesce(*matches))).alias("declared")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and each text's offset into that array."""
    data, offsets = raw_bytes(texts)
    letters = np.frombuffer(data.translate(_LETTERS), np.uint8).astype(np.uint32)
    prev_bytes, next_bytes = np.zeros((2, len(letters) + 1), np.uint32)
    prev_bytes[1:], next_bytes[:-1] = letters, letters
    prev_bytes[offsets], next_bytes[offsets] = 0, 0
    positions = np.flatnonzero(letters)
    trigrams = (prev_bytes[:-1] << 16 | letters << 8 | next_bytes[1:])[positions]
    return (trigrams * np.uint32(0x9E3779B1) >> 16).astype(np.int64), np.searchsorted(
        positions, offsets
    )


def _text_likelihoods(
    evidence: DataFrame, model: TrigramModel, keys: Sequence[str]
) -> DataFrame:
    filled_columns = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("host", "declared", "text")
    ]
    input_df = evidence.select(F.struct(*keys).alias("key"), *filled_columns)

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, _BLOCK_BYTES):
            buckets, offsets = _hash_trigrams(block["text"])
            log_likelihoods = (
                np.stack(
                    [
                        segment_sums(log_probs[buckets], offsets)
                        for log_probs in model.log_probabilities
                    ],
                    axis=1,
                )
                / _TEMPERATURE
            )
            list_array = pa.ListArray.from_arrays(
                np.arange(0, log_likelihoods.size + 1, log_likelihoods.shape[1]),
                log_likelihoods.ravel(),
            )
            scored = block.drop_columns("text").append_column("text_logs", list_array)
            yield scored.append_column("has_letters", pa.array(np.diff(offsets) > 0))

    schema = StructType(
        [
            *input_df.schema[:-1],
            *StructType.fromDDL("text_logs array<double>, has_letters boolean"),
        ]
    )
    return map_batches(input_df, score_texts, schema)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalise(weights: Column) -> Column:
    return let(
        weights,
        lambda values: let(
            _array_sum(values),
            lambda total: F.transform(values, lambda weight: weight / total),
        ),
    )


def _softmax(logits: Column) -> Column:
    return _normalise(
        let(
            logits,
            lambda values: F.transform(
                values, lambda x: F.exp(x - F.array_max(values))
            ),
        )
    )
