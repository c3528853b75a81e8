"""License detection: retrieve candidate templates with MinHash LSH, then verify them by exact shingle containment.

A shingle is a word bigram, and a window is four consecutive shingles. A text's windows overlap by one shingle, so any
three consecutive words fall within one window. Templates are indexed by their windows at every offset, so seven
consecutive template words always produce two identical windows, which are guaranteed to collide. A shorter template
has a Jaccard similarity of at least 0.5 with some window, and the number of bands is chosen for that case.

Only built-in functions are used. Windows are probed map-side and only the hits are shuffled. This requires an index
small enough to broadcast (a few thousand words), so templates should be license notices, not full license texts.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerworth.llm.expressions import let, positions
from playerworth.llm.joins import join_lookup
from playerworth.llm.texts import text_rows

WINDOW = 4
STRIDE = 3
MIN_TEMPLATE_SHINGLES = WINDOW - STRIDE + 1
MIN_WINDOW_SIMILARITY = MIN_TEMPLATE_SHINGLES / WINDOW

_WORD_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class ScanSettings:
    """Containment threshold and LSH parameters, including the false negative bound for the shortest template."""

    min_containment: float = 0.8
    rows_per_band: int = 2
    max_miss_probability: float = 1e-4

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands that satisfies `max_miss_probability`."""
        return math.ceil(
            math.log(self.max_miss_probability)
            / math.log1p(-(MIN_WINDOW_SIMILARITY**self.rows_per_band))
        )

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two windows with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows_per_band) ** self.bands


def scan_licenses(
    documents: DataFrame, templates: DataFrame, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Return `doc_id`, the sorted distinct `licenses`, and the matched `notices` for each row of `documents`.

    `templates` has `license` and `text` columns; matching ignores case and punctuation. Each notice holds a word span
    from `start` to `stop` (zero-based, `stop` exclusive), the `license`, and the `containment`: the fraction of the
    template's distinct shingles found in the span. Overlapping notices are resolved by highest containment, then
    longest span; ties are all kept.

    Null or empty texts have no notices, and texts are never truncated. Rows with the same id, including null, get the
    same notices. Other columns are ignored. Templates are deduplicated and those with a null field are dropped.
    A template with fewer than three words raises `ValueError`.
    """
    texts = text_rows(documents)
    templates = (
        templates.dropna(subset=["license", "text"])
        .select("license", _shingles(F.col("text")).alias("wanted"))
        .distinct()
        .withColumn("template", F.xxhash64("license", "wanted"))
    )
    if not templates.filter(F.size("wanted") < MIN_TEMPLATE_SHINGLES).isEmpty():
        raise ValueError(f"a template needs at least {MIN_TEMPLATE_SHINGLES + 1} words")

    notices = _verify_candidates(
        texts, _find_candidates(texts, templates, settings), templates, settings
    )
    doc_notices = (
        _resolve_overlaps(notices)
        .groupBy(F.col("doc_id").alias("found_in"))
        .agg(F.collect_list("notice").alias("notices"))
    )
    return (
        texts.select("doc_id")
        .join(
            doc_notices.hint("merge"),
            F.col("doc_id").eqNullSafe(F.col("found_in")),
            "left",
        )
        .select(
            "doc_id", F.coalesce(F.sort_array("notices"), F.array()).alias("notices")
        )
        .select(
            "doc_id",
            F.sort_array(F.array_distinct("notices.license")).alias("licenses"),
            "notices",
        )
    )


def _shingles(text: Column, hashed: bool = False) -> Column:
    def build_bigrams(words: Column) -> Column:
        def build_shingle(i: Column) -> Column:
            bigram = F.concat_ws(" ", words[i], words[i + 1])
            return F.xxhash64(bigram) if hashed else bigram

        return F.transform(positions(F.size(words) - 1), build_shingle)

    return let(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0), build_bigrams
    )


def _banded_windows(
    df: DataFrame,
    keep_cols: list[str],
    hashes: Column,
    stride: int,
    settings: ScanSettings,
) -> DataFrame:
    """Return one row per window and LSH band, with the window's `offset`, its shingle hashes and the `band_key`."""

    def build_windows(shingles: Column) -> Column:
        starts = positions(
            F.greatest(
                F.size(shingles) - WINDOW + stride, F.least(F.size(shingles), F.lit(1))
            ),
            stride,
        )
        return F.transform(starts, lambda start: F.slice(shingles, start + 1, WINDOW))

    window = F.col("window")
    slots = {
        f"slot_{i}": F.coalesce(F.get(window, i), window[0]) for i in range(WINDOW)
    }
    seeds = [
        F.col("band") * settings.rows_per_band + row
        for row in range(settings.rows_per_band)
    ]
    minhashes = [F.least(*(F.xxhash64(seed, slot) for slot in slots)) for seed in seeds]
    return (
        df.select(
            *keep_cols,
            F.posexplode(let(hashes, build_windows)).alias("number", "window"),
        )
        .withColumns(slots)
        .withColumn("band", F.explode(F.lit(list(range(settings.bands)))))
        .select(
            *keep_cols,
            (F.col("number") * stride).alias("offset"),
            "window",
            F.xxhash64(*minhashes).alias("band_key"),
        )
    )


def _find_candidates(
    texts: DataFrame, templates: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return candidate template start positions (`places`) for each document with a hit, at most a few per word."""
    templates_with_length = templates.withColumn("length", F.size("wanted"))
    hashes = F.transform("wanted", lambda shingle: F.xxhash64(shingle))
    index = _banded_windows(
        templates_with_length, ["template", "length"], hashes, 1, settings
    ).withColumnsRenamed({"offset": "template_offset", "window": "template_window"})
    probes = _banded_windows(
        texts, ["doc_id"], _shingles(F.col("text"), hashed=True), STRIDE, settings
    )
    # Collisions caused by a single common bigram, such as "of the", are not worth verifying.
    min_overlap = F.least(
        F.lit(MIN_TEMPLATE_SHINGLES), F.size(F.array_distinct("template_window"))
    )
    overlap = F.array_intersect("window", "template_window")
    shift = F.array_position("window", overlap[0]) - F.array_position(
        "template_window", overlap[0]
    )
    start_offset = (F.col("offset") - F.col("template_offset") + shift).cast("int")
    candidate = F.struct("template", "length", start_offset.alias("origin"))
    return (
        join_lookup(probes, index, "band_key", "inner", salt_by=F.col("doc_id"))
        .filter(F.size(overlap) >= min_overlap)
        .groupBy("doc_id")
        .agg(F.collect_set(candidate).alias("places"))
    )


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    templates: DataFrame,
    settings: ScanSettings,
) -> DataFrame:
    """Return `doc_id` and `notice` for each candidate that meets `min_containment`, comparing shingles as strings."""

    def extract_regions(shingles: Column) -> Column:
        def extract_region(candidate: Column) -> Column:
            # Pad the region, because inserted words such as a copyright holder's name shift the rest of a long notice.
            padding = (candidate["length"] / 4).cast("int")
            start = F.greatest(candidate["origin"] - padding, F.lit(0))
            region = F.slice(
                shingles,
                start + 1,
                candidate["origin"] + candidate["length"] + padding - start,
            )
            return F.struct(
                candidate["template"].alias("template"),
                start.alias("first"),
                region.alias("region"),
            )

        return F.transform("places", extract_region)

    regions = join_lookup(texts, candidates, "doc_id", "inner").select(
        "doc_id", F.inline(let(_shingles(F.col("text")), extract_regions))
    )
    containment = F.size(F.array_intersect("wanted", "region")) / F.size(
        F.array_distinct("wanted")
    )
    hit_offsets = F.transform(
        "region",
        lambda shingle, i: F.when(
            F.array_contains("wanted", shingle), F.col("first") + i
        ),
    )
    notice = F.struct(
        F.array_min(hit_offsets).alias("start"),
        (F.array_max(hit_offsets) + 2).alias("stop"),
        "license",
        containment.alias("containment"),
    )
    return (
        join_lookup(regions, templates, "template", "inner", salt_by=F.col("doc_id"))
        .filter(containment >= settings.min_containment)
        .select("doc_id", notice.alias("notice"))
    )


def _resolve_overlaps(notices: DataFrame) -> DataFrame:
    """Deduplicate notices and keep those that rank highest, by containment then length, at every word they span."""
    start = F.col("notice.start")
    stop = F.col("notice.stop")
    rank_key = F.array("notice.containment", stop - start)
    return (
        notices.withColumn("word", F.explode(F.sequence(start, stop - 1)))
        .withColumn(
            "is_best",
            rank_key == F.max(rank_key).over(Window.partitionBy("doc_id", "word")),
        )
        .groupBy("doc_id", "notice")
        .agg(F.every("is_best").alias("is_best"))
        .filter("is_best")
    )
