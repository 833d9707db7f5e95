"""Bloom filter for selecting documents by id without shuffling their text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhouse.llm.columns import spare_name
from tallyhouse.sources.scratch import materialize

MAX_BITMAP_WORDS = 2**20


class DocIdBloomFilter:
    """A single-hash Bloom filter over a set of ``doc_id`` values.

    The bitmap is capped at ``most_words`` 64-bit words regardless of input size, so it is safe to
    broadcast. There are no false negatives, but the false positive rate grows as the bitmap fills,
    so use it only as a prefilter before an exact check.
    """

    def __init__(self, ids: DataFrame, most_words: int = MAX_BITMAP_WORDS):
        slot = pmod(xxhash64(col("doc_id").cast("long")), lit(64 * most_words))
        word_idx = shiftright(slot, 6)
        bit_idx = (slot % 64).cast("int")
        index_col = spare_name("word")
        bits_col = spare_name("bits")
        mask = call_function("shiftleft", lit(1).cast("long"), bit_idx)
        self._words = materialize(
            ids.groupBy(word_idx.alias(index_col)).agg(bit_or(mask).alias(bits_col))
        )
        self._is_set: Column = (col(index_col) == word_idx) & (
            bit_get(bits_col, bit_idx) == 1
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return rows whose id may be in the set."""
        return df.join(broadcast(self._words), self._is_set, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return rows whose id is definitely not in the set (the complement of ``passed``)."""
        return df.join(broadcast(self._words), self._is_set, "left_anti")

    def marked(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's id may be in the set."""
        joined = df.join(broadcast(self._words), self._is_set, "left")
        index_col, bits_col = self._words.columns
        return joined.withColumn(flag_col, isnotnull(index_col)).drop(
            index_col, bits_col
        )
