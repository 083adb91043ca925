"""Bloom filtering to isolate the few rows a step affects, so the rest avoid a shuffle and keep their order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bitmap has at most this many blocks of 64-bit words, capping it at 16 MiB regardless of the key count.
_BLOCKS = 1 << 16
_WORDS = 32


def _bloom_filter_position(keys: Sequence[str]) -> tuple[Column, Column, Column]:
    """Return a key's block index, word index within the block, and three-bit mask within the word."""
    key_hash = F.xxhash64(*keys)

    def hash_slice(shift: int, size: int) -> Column:
        return F.shiftright(key_hash, shift).bitwiseAND(size - 1).cast("int")

    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.expr("1L"), hash_slice(shift, 64))
        for shift in (0, 6, 12)
    )
    return (
        hash_slice(32, _BLOCKS),
        hash_slice(18, _WORDS),
        bit1.bitwiseOR(bit2).bitwiseOR(bit3),
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for the given keys, without shuffling it.

    The keys are broadcast as a Bloom filter, so the possible matches include false positives and need an exact
    check downstream. False positives increase at tens of millions of keys, which costs time but never loses rows.
    """
    if (
        df.select(keys_df.columns).dtypes != keys_df.dtypes
    ):  # equal values of different types hash differently
        return df, df.limit(0)
    block_index, word_index, mask = _bloom_filter_position(keys_df.columns)
    words = F.array(
        *(F.bit_or(F.when(F.col("word") == i, F.col("bits"))) for i in range(_WORDS))
    )
    # Aggregate only after the shuffle, since a key is much smaller than a partially aggregated block.
    keys_by_block = (
        keys_df.distinct().withColumn("_block", block_index).repartition("_block")
    )
    positions = keys_by_block.select(
        "_block", word_index.alias("word"), mask.alias("bits")
    )
    bitmap = positions.groupBy("_block").agg(words.alias("_words"))

    joined = df.join(F.broadcast(bitmap), block_index == F.col("_block"), "left")
    might_match = (
        F.coalesce(F.get("_words", word_index), F.lit(0)).bitwiseAND(mask) == mask
    )
    return joined.filter(might_match).select(df.columns), joined.filter(
        ~might_match
    ).select(df.columns)
