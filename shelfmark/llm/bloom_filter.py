"""Bloom filter pre-filtering to avoid shuffling wide rows in a selective join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, lit, pmod, xxhash64

MAX_WORDS = 1 << 21

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    rows: DataFrame, key: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``keys`` and those whose key is definitely not.

    ``keys`` must be a materialized, single-column DataFrame of integers. Only a blocked Bloom filter of at most
    ``MAX_WORDS`` 64-bit words is broadcast. Exceeding its capacity raises the false positive rate but never causes
    false negatives.
    """
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, MAX_WORDS)

    def hash_to_word_and_mask(value: Column) -> tuple[Column, Column]:
        hashes = [
            xxhash64(value.cast("long"), lit(seed)) for seed in range(1 + _BITS_PER_KEY)
        ]
        mask = lit(0).cast("long")
        for bit_hash in hashes[1:]:
            mask = mask.bitwiseOR(
                call_function(
                    "shiftleft", lit(1).cast("long"), pmod(bit_hash, 64).cast("int")
                )
            )
        return pmod(hashes[0], num_words), mask

    word_index, mask = hash_to_word_and_mask(keys[0])
    bloom_df = broadcast(
        keys.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    word_index, mask = hash_to_word_and_mask(rows[key])
    might_contain = (bloom_df["word"] == word_index) & (
        bloom_df["bits"].bitwiseAND(mask) == mask
    )
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )
