"""Longest common extension (LCE) queries using difference-cover suffix sampling (Burkhardt and Kärkkäinen 2003).

Only suffixes that start at a position in the cover are sorted, about one in eight. For any two positions, some offset
smaller than :data:`MODULUS` shifts both to sampled positions. A query therefore compares a few symbols directly, gets
the number of matching full blocks from a range minimum query over the sorted samples, then compares a few more symbols.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from namesake.runtime import ship_to_executors

# A perfect difference set: every nonzero residue is the difference of exactly one pair of its elements.
MODULUS = 73
COVER = (0, 1, 3, 7, 15, 31, 36, 54, 63)

_IN_DIFFERENCE_COVER = np.isin(
    np.add.outer(np.arange(MODULUS), np.arange(MODULUS)) % MODULUS, COVER
)
# For each pair of residues, the smallest offset that shifts both into the cover.
_COVER_OFFSETS = (_IN_DIFFERENCE_COVER[:, None] & _IN_DIFFERENCE_COVER[None, :]).argmax(
    axis=2
)


@ship_to_executors
class LongestCommonExtensionIndex:
    """Index for batched longest common extension queries over an array of non-negative integer ``symbols``."""

    def __init__(self, symbols: np.ndarray) -> None:
        # Pad with unique sentinel values so that every comparison terminates.
        self._symbols = np.append(symbols, -1 - np.arange(2 * MODULUS)).astype(np.int32)
        sample_positions = np.add.outer(
            np.arange(0, len(symbols) + 1, MODULUS), COVER
        ).ravel()
        *prefix_ranks, self._ranks = _rank_by_prefix_doubling(
            sliding_window_view(self._symbols, MODULUS)[sample_positions]
        )
        self._minima = _build_sparse_table(
            _compute_block_lcp(np.argsort(self._ranks), prefix_ranks)
        )

    def lengths(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of positions. The two must differ; either may be the end of the array."""
        offsets = _COVER_OFFSETS[first % MODULUS, second % MODULUS]
        lengths = self._compare(first, second, offsets)
        aligned = np.flatnonzero(lengths == offsets)
        first, second = (
            positions[aligned] + offsets[aligned] for positions in (first, second)
        )
        skipped = MODULUS * self._shared_blocks(first, second)
        lengths[aligned] += skipped + self._compare(
            first + skipped, second + skipped, np.full(len(aligned), MODULUS)
        )
        return lengths

    def _compare(
        self, first: np.ndarray, second: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        lengths = np.zeros(len(first), np.int64)
        active = np.flatnonzero(limits)
        offset = 0
        while len(active):
            active = active[
                self._symbols[first[active] + offset]
                == self._symbols[second[active] + offset]
            ]
            lengths[active] = offset = offset + 1
            active = active[limits[active] > offset]
        return lengths

    def _shared_blocks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        positions = np.stack([first, second])
        ranks = self._ranks[
            positions // MODULUS * len(COVER)
            + np.searchsorted(COVER, positions % MODULUS)
        ]
        low, high = ranks.min(axis=0), ranks.max(axis=0)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        ).astype(np.int64)


def _rank_by_prefix_doubling(blocks: np.ndarray) -> list[np.ndarray]:
    """Rank the sampled suffixes by their first 1, 2, 4, ... blocks until all ranks are unique."""
    ranks = [
        np.unique(blocks.view(f"S{blocks[0].nbytes}").ravel(), return_inverse=True)[1]
    ]
    count, stride = len(blocks), len(COVER)
    while ranks[-1].max() + 1 < count:
        sort_keys = ranks[-1] * (count + 1)
        sort_keys[:-stride] += ranks[-1][stride:] + 1
        ranks.append(np.unique(sort_keys, return_inverse=True)[1])
        stride *= 2
    return ranks


def _compute_block_lcp(suffix_array: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    lcp = np.zeros(len(suffix_array) - 1, np.int64)
    for level in reversed(range(len(ranks))):
        offsets = lcp * len(COVER)
        lcp[
            ranks[level][suffix_array[:-1] + offsets]
            == ranks[level][suffix_array[1:] + offsets]
        ] += (1 << level)
    return lcp


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum table whose row k holds the minimum of the 2^k values starting at each position."""
    table = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << level - 1
        table[level, :-half] = np.minimum(
            table[level - 1, :-half], table[level - 1, half:]
        )
    return table
