"""Bloom filter joins for wide tables where few rows match, to avoid shuffling the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BLOOM_FILTER_WORDS = 1 << 20
BITS_PER_KEY = 16


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches with ``lookup_df`` on ``key``.

    ``lookup_df`` should be materialized. Its keys are hashed into a bitmap of at most
    ``MAX_BLOOM_FILTER_WORDS`` 64-bit words, and only the bitmap is broadcast. Once it reaches that
    cap, additional keys just raise the false positive rate.
    """
    n_words = min(lookup_df.count() * BITS_PER_KEY // 64 + 1, MAX_BLOOM_FILTER_WORDS)
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(n_words))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("BIGINT"), (F.xxhash64(key) % 64).cast("INT")
    )
    bitmap = lookup_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    probed_df = df.join(F.broadcast(bitmap), word_index == F.col("sieve_word"), "left")
    may_match = F.coalesce("sieve_bits", F.lit(0)).bitwiseAND(mask) != 0
    return probed_df.filter(may_match).select(df.columns), probed_df.filter(
        ~may_match
    ).select(df.columns)


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Perform an ``inner``, ``left`` or ``left_anti`` join, shuffling only rows that may match."""
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, key)
    joined_df = candidates_df.join(lookup_df, key, how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )
