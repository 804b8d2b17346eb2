"""A Bloom filter that separates possible key matches from non-matches without shuffling them."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from shelfmill.operators.frames import summarise
from shelfmill.operators.joins import estimate_hash_table_bytes

# A key sets one bit in each word of its block. Each bit index comes from six bits of its hash.
_WORD_COLUMNS = [f"_word_{index}" for index in range(4)]
_BIT_INDEX_WIDTH = 6
# The false positive rate is about 1% at the target load and about 50% at the maximum.
_KEYS_PER_BLOCK = 20
_MAX_KEYS_PER_BLOCK = 120


def split_by_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    key_columns: Sequence[str],
    key_count: int,
    max_bytes: float,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key definitely is not.

    Every row is in exactly one part, and there are no false negatives. The first part may contain
    false positives, so an exact join or comparison must follow. Each part re-evaluates ``df`` and
    ``keys_df``, and the key columns must have the same types in both.

    The keys, about ``key_count`` of them, are broadcast as a Bloom filter of at most ``max_bytes``.
    If that is too small for an effective filter, all rows are returned in the first part.
    """
    max_blocks = int(
        max_bytes // estimate_hash_table_bytes(1, 1 + len(_WORD_COLUMNS), 0)
    )
    block_count = min(ceil(max(key_count, 1) / _KEYS_PER_BLOCK), max_blocks)
    if key_count >= block_count * _MAX_KEYS_PER_BLOCK:
        return df, df.filter("false")

    def assign_blocks(table: DataFrame) -> DataFrame:
        block = f"pmod(shiftright(_key_hash, {_BIT_INDEX_WIDTH * len(_WORD_COLUMNS)}), {block_count})"
        return table.withColumn("_key_hash", xxhash64(*key_columns)).withColumn(
            "_block", expr(block)
        )

    bit_exprs = {
        word: f"shiftleft(1L, int(shiftright(_key_hash, {_BIT_INDEX_WIDTH * index}) & 63))"
        for index, word in enumerate(_WORD_COLUMNS)
    }
    word_aggs = {word: f"bit_or({bit})" for word, bit in bit_exprs.items()}
    blocks = summarise(assign_blocks(keys_df), ["_block"], **word_aggs)
    probed = assign_blocks(df).join(broadcast(blocks), "_block", "left")
    all_bits_set = " AND ".join(
        f"({word} & {bit}) != 0" for word, bit in bit_exprs.items()
    )
    temp_columns = ("_key_hash", "_block", *_WORD_COLUMNS)
    return (
        probed.filter(f"({all_bits_set}) IS TRUE").drop(*temp_columns),
        probed.filter(f"({all_bits_set}) IS NOT TRUE").drop(*temp_columns),
    )
