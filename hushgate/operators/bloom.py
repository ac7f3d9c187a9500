"""A Bloom filter stored as a DataFrame, so that it does not have to fit on a single machine.

Each key sets six bits in one 64-bit word. At 16 bits per key, the false positive rate is about 1 in 200.
See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from hushgate.operators.joins import skew_aware_join

_BITS_PER_KEY = 16
_BITS_SET_PER_KEY = 6
_WORD_BITS = 64
_PAGE_WORDS = 64


def _with_bit_positions(
    df: DataFrame, keys: Sequence[str], num_pages: int
) -> DataFrame:
    def hash_bucket(salt: int, num_buckets: int) -> Column:
        return pmod(xxhash64("_hash", lit(salt)), lit(num_buckets))

    one = lit(1).cast("bigint")
    bit_masks = (
        call_function("shiftleft", one, hash_bucket(i, _WORD_BITS).cast("int"))
        for i in range(_BITS_SET_PER_KEY)
    )
    return df.withColumn("_hash", xxhash64(*keys)).withColumns(
        {
            "page": hash_bucket(-1, num_pages),
            "_word": hash_bucket(-2, _PAGE_WORDS).cast("int"),
            "_bits": reduce(Column.bitwiseOR, bit_masks),
        }
    )


def build_bloom_filter(
    df: DataFrame, keys: Sequence[str], expected_keys: int
) -> DataFrame:
    """Build a filter for about `expected_keys` distinct keys, as rows of `page`, its `words`, and total `pages`."""
    num_pages = max(
        1, math.ceil(expected_keys * _BITS_PER_KEY / (_PAGE_WORDS * _WORD_BITS))
    )
    words = (
        _with_bit_positions(df, keys, num_pages)
        .groupBy("page", "_word")
        .agg(bit_or("_bits").alias("_bits"))
    )
    sparse_pages = words.groupBy("page").agg(
        map_from_entries(collect_list(struct("_word", "_bits"))).alias("used")
    )
    word_indices = sequence(lit(0), lit(_PAGE_WORDS - 1))
    dense_words = transform(word_indices, lambda i: coalesce(col("used")[i], lit(0)))
    return sparse_pages.select(
        "page", dense_words.alias("words"), lit(num_pages).cast("bigint").alias("pages")
    )


def with_might_contain(
    df: DataFrame, bloom_filter: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a flag that is true for every key in the Bloom filter and, apart from rare false positives, no others."""
    first_row = bloom_filter.select("pages").first()
    joined = skew_aware_join(
        _with_bit_positions(df, keys, first_row["pages"] if first_row else 1),
        bloom_filter,
        ["page"],
    )
    all_bits_set = get("words", "_word").bitwiseAND(col("_bits")) == col("_bits")
    return joined.select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias(output_col)
    )
