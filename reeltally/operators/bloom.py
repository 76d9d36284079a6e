"""A Bloom filter stored as a small DataFrame, used to drop most unmatched rows before a join's shuffle.

A key sets a few bits of one 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters",
2007). The words are built by an aggregation, several per row, and probed with a broadcast join.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BYTES = 64 << 20
# Gives a false positive rate of about 1 in 250.
BITS_PER_KEY = 16
CAPACITY = 8 * MAX_BYTES // BITS_PER_KEY

_WORDS_PER_ROW = 16
_WORD_INDEX_EXPR = f"int(shiftright(bloom_hash, 36) & {_WORDS_PER_ROW - 1})"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(bloom_hash, {6 * i}) & 63))" for i in range(6)
)


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], num_keys: int
) -> DataFrame:
    """Return the rows whose `key` is in `keys_df` (at most `num_keys` distinct keys), plus a few false positives.

    The bitset is capped at `MAX_BYTES`. Above `CAPACITY` keys, false positives increase but no match is ever dropped.
    """
    num_filter_rows = max(
        ceil(min(num_keys, CAPACITY) * BITS_PER_KEY / (64 * _WORDS_PER_ROW)), 1
    )

    def with_bloom_columns(input_df: DataFrame) -> DataFrame:
        row_expr = f"shiftrightunsigned(bloom_hash, 40) % {num_filter_rows}"
        hashed_df = input_df.withColumn("bloom_hash", F.xxhash64(*key))
        return hashed_df.selectExpr(
            "*",
            f"{row_expr} AS bloom_row",
            f"{_WORD_INDEX_EXPR} AS bloom_word",
            f"{_BIT_MASK_EXPR} AS bloom_bits",
        )

    words_sql = ", ".join(
        f"bit_or(if(bloom_word = {i}, bloom_bits, 0))" for i in range(_WORDS_PER_ROW)
    )
    bloom_df = (
        with_bloom_columns(keys_df.select(*key))
        .groupBy("bloom_row")
        .agg(F.expr(f"array({words_sql}) AS bloom_words"))
    )
    filtered_df = (
        with_bloom_columns(df)
        .join(F.broadcast(bloom_df), "bloom_row")
        .filter("(bloom_bits & ~bloom_words[bloom_word]) = 0")
    )
    return filtered_df.select(*df.columns)
