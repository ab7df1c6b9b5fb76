"""A Bloom filter built from DataFrame functions, used to drop unmatched rows before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is stored as a sparse table of non-zero 64-bit words, so it stays small for few keys
# and uses at most about 100 MB of memory.
BLOOM_FILTER_WORDS = 1 << 21

# The false positive rate is 1 in 7 at this many keys, and 1 in 800 at a tenth as many.
BLOOM_FILTER_CAPACITY = 16 * BLOOM_FILTER_WORDS


def apply_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    hashed_key: Column,
    unless: Column | None = None,
) -> DataFrame:
    """Filter `probe_df` to rows whose 64-bit `hashed_key` may occur in `build_df`.

    False positives are possible. Rows matching `unless` bypass the filter.
    """
    word_index = F.pmod(F.shiftright(hashed_key, 18), F.lit(BLOOM_FILTER_WORDS))
    positions = (
        F.shiftright(hashed_key, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.expr("1L"), pos) for pos in positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = F.col("_bits").bitwiseAND(mask) == mask
    return (
        probe_df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .filter(might_contain if unless is None else might_contain | unless)
        .drop("_word", "_bits")
    )
