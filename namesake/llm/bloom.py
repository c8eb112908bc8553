"""A blocked Bloom filter (Putze, Sanders and Singler 2007) as a table, built and probed with column expressions.

A key sets one bit in each of the eight words of a single 512-bit block. Building is therefore a single ``bit_or``
aggregation, and probing is a single block lookup.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from namesake.operators.joins import BROADCAST_ROWS
from namesake.runtime import checkpoint_to_parquet

_WORD_COLUMNS = [f"_word{word_index}" for word_index in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)
# At this key count the largest filter has four bits per key and a false positive rate of about one third.
MOST_USEFUL_KEYS = BROADCAST_ROWS * _BLOCK_BITS // 4


@dataclass(frozen=True)
class BlockedBloomFilter:
    blocks: DataFrame
    """The blocks that have at least one bit set."""
    block_count: int

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        column: str,
        bits_per_key: float = 16,
        max_blocks: int = BROADCAST_ROWS,
    ) -> BlockedBloomFilter:
        """Build a filter from the values in ``column``. At 16 bits per key, the false positive rate is about 0.1%.

        The filter is capped at ``max_blocks`` blocks of 64 bytes, so it can be broadcast. If the cap leaves fewer bits
        per key, the false positive rate rises, but there are never false negatives.
        """
        block_count = min(
            max(1, math.ceil(keys.count() * bits_per_key / _BLOCK_BITS)), max_blocks
        )
        words = (
            bit_or(mask).alias(word)
            for word, mask in zip(_WORD_COLUMNS, _bit_masks(column))
        )
        return cls(
            checkpoint_to_parquet(
                keys.groupBy(_block_index(column, block_count).alias("_block")).agg(
                    *words
                )
            ),
            block_count,
        )

    def possible_hits(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` may be in the filter, without a shuffle."""
        return self._probe(df, column, "left_semi")

    def misses(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` is definitely not in the filter: the complement of :meth:`possible_hits`."""
        return self._probe(df, column, "left_anti")

    def _probe(self, df: DataFrame, column: str, how: str) -> DataFrame:
        bits_set = (
            col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_WORD_COLUMNS, _bit_masks(column))
        )
        same_block = col("_block") == _block_index(column, self.block_count)
        return df.join(broadcast(self.blocks), reduce(and_, bits_set, same_block), how)


def _block_index(column: str, block_count: int) -> Column:
    return pmod(xxhash64(column), lit(block_count))


def _bit_masks(column: str) -> list[Column]:
    """Return a single-bit mask for each word, selected by six bits of a second hash."""
    return [
        expr(
            f"shiftleft(1L, CAST((xxhash64(1, {column}) >> {6 * word_index}) & 63 AS INT))"
        )
        for word_index in range(8)
    ]
