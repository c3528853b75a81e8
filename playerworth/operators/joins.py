"""Join optimizations: size-based broadcast hints and Bloom filter pre-filtering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerworth.session import materialize

MAX_BROADCAST_ROWS = 500_000
BLOOM_FILTER_WORDS = 1 << 20


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Count a narrow lookup table and hint a broadcast join, or a sort-merge join above `MAX_BROADCAST_ROWS`."""
    lookup = materialize(lookup)
    return (
        F.broadcast(lookup)
        if lookup.count() <= MAX_BROADCAST_ROWS
        else lookup.hint("merge")
    )


def apply_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are in `lookup`, plus some false positives, without shuffling `df`.

    Each lookup key sets one bit in `BLOOM_FILTER_WORDS` 64-bit words, which bounds the broadcast size regardless of
    key count. More keys only raise the false positive rate, so an exact join must follow once the rows are reduced.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"shiftrightunsigned({key_hash}, 6) % {BLOOM_FILTER_WORDS}")
    bit_mask = F.expr(f"shiftleft(1L, int({key_hash} & 63))")
    bloom_filter = lookup.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(bit_mask).alias("sieve_bits")
    )
    is_bit_set = (word_index == F.col("sieve_word")) & (
        bit_mask.bitwiseAND(F.col("sieve_bits")) != 0
    )
    return df.join(F.broadcast(bloom_filter), is_bit_set, "left_semi")
