"""Line-level quality filtering: remove lines that fail a rule, then reject documents that lose too much text.

Implemented as a single projection of built-in functions, so there is no shuffle and no risk of skewed groups.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerworth.llm.expressions import let, positions
from playerworth.llm.texts import text_rows

# Lowercase phrases found in consent banners, footers and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
)
# Navigation menu labels, matched against the whole line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)
LINE_RULES = ("navigation", "boilerplate", "punctuation")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NON_SYMBOL_PATTERN = r"[^#*$%&|<>]+"
_NON_NOISE_PATTERN = r"[^#*$%&|<>!?=~^{}\\]+"
_MENU_SEPARATOR = r"[|»›•·]| > "
_SENTENCE_END = r"""[.!?…:。！？؟।]["'”’»)\]]*+\s*+\z"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    # A line is navigation if it has at least two separators and at most this many words per separator.
    words_per_separator: int = 4
    # Longer lines are treated as prose even if they contain a boilerplate phrase or lack terminal punctuation.
    short_line_words: int = 15
    max_noise_share: float = 0.15
    max_lost_share: float = 0.5
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, the cleaned text, quality metrics and filter flags for each row of `documents`.

    * `clean_text` omits lines that fail any of `LINE_RULES`; `n_<rule>_lines` counts them by the first rule they
      fail. `lost_share` is the fraction of all line characters that were removed.
    * `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
      `n_repeat_words` (words covered by a repeated n-gram) describe the original text. `base_failed` is true
      if that text has too few words or too many repeated words.
    * `kept` is false if `base_failed` is true or `lost_share` exceeds `max_lost_share`.

    Null text is treated as empty: all counts are 0 and the document is rejected. Texts are never truncated, and a
    value exactly at a threshold passes. Null ids and duplicate rows pass through, and other columns are ignored.
    """
    text = F.col("text")
    metrics = {
        "words": let(_extract_words(text), lambda words: _word_stats(words, rules)),
        "lines": let(
            F.transform(F.split(text, "\n"), lambda line: _classify_line(line, rules)),
            _line_stats,
        ),
        "n_symbols": F.length(F.regexp_replace(text, _NON_SYMBOL_PATTERN, "")).cast(
            "long"
        ),
    }
    # The generator blocks predicate pushdown, so a downstream filter on the flags cannot recompute the metrics.
    nested_df = text_rows(documents).select(
        "doc_id", F.inline(F.array(_struct(metrics)))
    )
    metrics_df = nested_df.select("doc_id", "words.*", "n_symbols", "lines.*")
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_filters = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_filters})


def _struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return "(?:" + ("|".join(map(re.escape, phrases)) or "(?!)") + ")"


def _classify_line(line: Column, rules: QualityRules) -> Column:
    """Return a struct with the line and the first rule it fails, if any. Blank lines always pass."""
    has_word = line.rlike(_WORD_PATTERN)
    is_short = ~line.rlike(rf"\A\s*+(?:\S++\s++){{{rules.short_line_words}}}\S")
    is_menu = let(
        F.regexp_count(line, F.lit(_MENU_SEPARATOR)),
        lambda sep_count: (sep_count >= 2)
        & (F.size(_extract_words(line)) <= rules.words_per_separator * sep_count),
    )
    is_nav_label = line.rlike(
        rf"(?iU)\A\W*+{_alternation_pattern(rules.navigation_labels)}\W*+\z"
    )
    is_noisy = F.length(F.regexp_replace(line, _NON_NOISE_PATTERN, "")) > F.greatest(
        rules.max_noise_share * F.length(line), F.lit(2)
    )
    failed_rule = (
        F.when(~has_word, None)
        .when(is_nav_label | is_menu, "navigation")
        .when(
            is_short
            & line.rlike(f"(?i){_alternation_pattern(rules.boilerplate_phrases)}"),
            "boilerplate",
        )
        .when(is_noisy | (is_short & ~line.rlike(_SENTENCE_END)), "punctuation")
    )
    return _struct({"line": line, "has_word": has_word, "broken": failed_rule})


def _line_stats(lines: Column) -> Column:
    def count_chars(line_structs: Column) -> Column:
        return F.length(F.array_join(line_structs["line"], ""))

    def count_failed_lines(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["broken"] == rule)).cast("long")

    non_blank_lines = F.filter(lines, lambda line: line["has_word"])["line"]
    removed_lines = F.filter(lines, lambda line: line["broken"].isNotNull())
    return _struct(
        {
            "n_dup_lines": (
                F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines))
            ).cast("long"),
            **{f"n_{rule}_lines": count_failed_lines(rule) for rule in LINE_RULES},
            "lost_share": count_chars(removed_lines)
            / F.greatest(count_chars(lines), F.lit(1)),
            "clean_text": F.array_join(
                F.filter(lines, lambda line: line["broken"].isNull())["line"], "\n"
            ),
        }
    )


def _word_stats(words: Column, rules: QualityRules) -> Column:
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
    }
    return _struct({name: value.cast("long") for name, value in metrics.items()})


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    For most texts, comparing n-gram hashes is enough to rule out repeats. Otherwise the n-gram strings are sorted
    so that duplicates are adjacent, which means hash collisions cannot affect the count.
    """
    starts = positions(F.size(words) - ngram_size + 1)

    def all_ngrams_distinct(word_hashes: Column) -> Column:
        ngram_hashes = F.transform(
            starts,
            lambda start: F.xxhash64(F.slice(word_hashes, start + 1, ngram_size)),
        )
        return F.size(F.array_distinct(ngram_hashes)) > F.size(words) - ngram_size

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(ngram_size)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.transform(
        starts,
        lambda start: _struct(
            {
                "text": F.concat_ws(" ", F.slice(words, start + 1, ngram_size)),
                "start": start,
            }
        ),
    )
    no_repeats = let(
        F.transform(words, lambda word: F.xxhash64(word)), all_ngrams_distinct
    )
    return F.when(no_repeats, 0).otherwise(
        let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )
