"""Blocked Bloom filter for dropping non-matching rows before a join shuffles them.

Each key sets three bits in one of a fixed number of words, so the broadcast size is bounded regardless of the
key count. There are no false negatives. The false positive rate is a few percent with millions of keys and
exceeds half with tens of millions, so the exact join is still required.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from duecast.sources.storage import reliable_checkpoint

WORD_INDEX_BITS = 19


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter on the integer column ``key``, with its bit array stored in ``words``."""

    key: str
    words: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame, key: str) -> BloomFilter:
        """Build the filter in a single scan of ``keys_df``."""
        word_index, bitmask = _place(key)
        return cls(
            key,
            reliable_checkpoint(
                keys_df.groupBy(word_index.alias("_word_no")).agg(
                    bit_or(bitmask).alias("_word")
                )
            ),
        )

    def sift(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the filter, plus false positives, without a shuffle."""
        word_index, bitmask = _place(self.key)
        might_contain = (word_index == col("_word_no")) & (
            col("_word").bitwiseAND(bitmask) == bitmask
        )
        return df.join(broadcast(self.words), might_contain, "left_semi")


def _place(key: str) -> tuple[Column, Column]:
    """Return a key's word index and its bitmask within that word."""
    key_hash = xxhash64(col(key).cast("bigint"))
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    masks = [call_function("shiftleft", one, position) for position in positions]
    return shiftrightunsigned(key_hash, 64 - WORD_INDEX_BITS), masks[0].bitwiseOR(
        masks[1]
    ).bitwiseOR(masks[2])
