"""Bloom filters implemented with built-in DataFrame functions.

A filter is stored as a table of its non-zero 64-bit words. The low bits of a key's hash select a word and the high bits
select three bits within it, so building a filter is a ``bit_or`` aggregation and probing it is one broadcast join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Guaranteed upper bound on the broadcast size. A filter stays selective up to about eight keys per word; beyond that
# the false positive rate rises, but there are never false negatives.
FILTER_WORDS = 1 << 21
# This load factor gives a false positive rate of about 1%.
KEYS_PER_WORD = 4
_BIT_FIELDS = (46, 52, 58)


def build_filter(df: DataFrame, key: Column, n_words: int) -> DataFrame:
    """Build a Bloom filter of at most ``n_words`` words containing each row's 64-bit hash ``key``."""
    return _fold_bitmasks(_key_bitmasks(df, key, n_words), n_words)


def build_duplicate_filter(
    df: DataFrame, key: Column, n_rows: int, n_words: int = FILTER_WORDS
) -> DataFrame:
    """Build a filter of at most ``n_words`` words matching every duplicated 64-bit hash ``key`` and few others.

    All rows are inserted into a distributed filter that scales with ``n_rows``. The few bits set more than once are
    folded into the result. Three order-independent aggregates detect them: a bit set an even number of times appears
    in the OR of the bitmasks but not in their XOR. If these bits do not account for the total bit count, some bit was
    set at least three times, and the whole word is kept.
    """
    bitmasks = _key_bitmasks(df, key, n_words * (1 + n_rows // (2 * n_words)))
    set_bits = F.bit_or("bits")
    even_count_bits = set_bits.bitwiseXOR(F.bit_xor("bits"))
    counts_match = F.sum(F.bit_count("bits")) == F.bit_count(set_bits) + F.bit_count(
        even_count_bits
    )
    duplicates = bitmasks.groupBy("word").agg(
        F.when(counts_match, even_count_bits).otherwise(set_bits).alias("bits")
    )
    return _fold_bitmasks(duplicates.filter("bits != 0"), n_words)


def split_by_filter(
    df: DataFrame, key: Column, bloom: DataFrame, n_words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in the filter and definite non-matches, without a shuffle."""
    bits = _bitmask(key)
    condition = (bloom["word"] == F.pmod(key, F.lit(n_words))) & (
        bloom["bits"].bitwiseAND(bits) == bits
    )
    return df.join(F.broadcast(bloom), condition, "left_semi"), df.join(
        F.broadcast(bloom), condition, "left_anti"
    )


def _key_bitmasks(df: DataFrame, key: Column, n_words: int) -> DataFrame:
    return df.select(
        F.pmod(key, F.lit(n_words)).alias("word"), _bitmask(key).alias("bits")
    )


def _fold_bitmasks(bitmasks: DataFrame, n_words: int) -> DataFrame:
    return bitmasks.groupBy((F.col("word") % n_words).alias("word")).agg(
        F.bit_or("bits").alias("bits")
    )


def _bitmask(key: Column) -> Column:
    positions = (
        F.shiftrightunsigned(key, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_FIELDS
    )
    return reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions),
    )
