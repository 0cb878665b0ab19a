"""An FM-index over integer symbols with vectorized backward search.

Matching statistics follow Ohlebusch, Gog and Kügel (2010): extend the match to the left while the index allows it,
and otherwise shorten it on the right by moving to the parent interval.
"""

from __future__ import annotations

import numpy as np

from duecast.llm.suffix_array import sort_suffixes

END_SYMBOL = 0
_FAN_OUT = 16


class WaveletTree:
    """A pointerless wavelet tree (wavelet matrix), stored level by level with one bit per symbol per level."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.levels = []
        for level in range((n_symbols - 1).bit_length()):
            is_set = (symbols >> level & 1).astype(bool)
            padded = np.concatenate((is_set, np.zeros(64 - len(is_set) % 64, bool)))
            bits = np.packbits(padded, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(bits)
            self.levels.append(
                (
                    bits,
                    np.cumsum(popcounts, dtype=np.int32) - popcounts,
                    len(symbols) - int(is_set.sum()),
                )
            )
            symbols = np.concatenate((symbols[~is_set], symbols[is_set]))

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the smaller symbols in the whole sequence plus the equal symbols before each position.

        Levels start at the least significant bit, as in a radix sort, so no count table is needed after the last level.
        """
        for level, (bits, block_ranks, n_zeros) in enumerate(self.levels):
            block = positions >> 6
            prefix_mask = (
                np.uint64(1) << (positions & 63).view(np.uint64)
            ) - np.uint64(1)
            n_ones = block_ranks[block].astype(np.int64) + np.bitwise_count(
                bits[block] & prefix_mask
            )
            positions = np.where(
                symbols >> level & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions


class MinimumTree:
    """A tree of block minima for next-smaller-value queries. The last value must be 0."""

    def __init__(self, values: np.ndarray) -> None:
        padded = np.concatenate(
            (values, np.zeros(_FAN_OUT - len(values) % _FAN_OUT, values.dtype))
        )
        self.blocks = padded.reshape(-1, _FAN_OUT)
        self.above = (
            MinimumTree(self.blocks.min(axis=1)) if len(self.blocks) > 1 else None
        )

    def next_below(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the first position at or after each start whose value is below the corresponding positive threshold."""
        block, offset = np.divmod(starts, _FAN_OUT)
        is_below = (self.blocks[block] < thresholds[:, None]) & (
            np.arange(_FAN_OUT) >= offset[:, None]
        )
        if (not_found := ~is_below.any(axis=1)).any():
            block[not_found] = self.above.next_below(
                block[not_found] + 1, thresholds[not_found]
            )
            is_below[not_found] = (
                self.blocks[block[not_found]] < thresholds[not_found, None]
            )
        return block * _FAN_OUT + is_below.argmax(axis=1)


class FMIndex:
    """An index of positive ``symbols`` for matches up to length ``longest``. Stores neither text nor suffix array.

    Each position has a tag. For a full-length match, the index also reports the minimum tag among its start positions.
    """

    def __init__(self, symbols: np.ndarray, tags: np.ndarray, longest: int) -> None:
        text = np.append(symbols, END_SYMBOL)
        suffix_array = sort_suffixes(text)
        self.longest = longest
        self.n_rows = len(text)
        self.absent = int(text.max()) + 1
        self.transform = WaveletTree(text[suffix_array - 1], self.absent + 1)
        self.overlaps = _build_lcp_array(text, suffix_array, longest)
        self.forwards, self.backwards = MinimumTree(self.overlaps), MinimumTree(
            self.overlaps[::-1]
        )
        group_bounds = np.flatnonzero(self.overlaps < longest)
        min_tags = np.minimum.reduceat(
            np.append(tags, 0)[suffix_array], group_bounds[:-1]
        )
        self.least_tags = np.repeat(
            min_tags.astype(np.min_scalar_type(min_tags.max())), np.diff(group_bounds)
        )

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match length and its minimum tag at each position of the sequences split by ``bounds``."""
        symbols = np.minimum(symbols, self.absent)
        lengths = np.zeros(len(symbols), np.int32)
        rows = np.zeros(len(symbols), np.int32)
        starts, pos = bounds[:-1], bounds[1:] - 1
        match_len = np.zeros_like(pos)
        interval = np.tile([[0], [self.n_rows]], len(pos))
        while (active := pos >= starts).any():
            starts = starts[active]
            pos = pos[active]
            match_len = match_len[active]
            interval = interval[:, active]
            extended = self.transform.sorted_rank(symbols[pos], interval)
            found = extended[0] < extended[1]
            interval = np.where(found, extended, interval)
            match_len = np.minimum(match_len + found, self.longest)
            lengths[pos], rows[pos] = match_len, interval[0]
            if (retry := ~found & (match_len > 0)).any():
                match_len[retry], interval[:, retry] = self._parents(
                    *interval[:, retry]
                )
            pos = pos - ~retry
        return lengths, self.least_tags[rows]

    def _parents(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and interval of each match's parent: its longest prefix with more occurrences."""
        length = np.maximum(self.overlaps[low], self.overlaps[high])
        thresholds = np.maximum(length, 1)
        low = self.n_rows - self.backwards.next_below(self.n_rows - low, thresholds)
        return length, np.where(
            length > 0,
            [low, self.forwards.next_below(high, thresholds)],
            [[0], [self.n_rows]],
        )


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, longest: int
) -> np.ndarray:
    """Build the longest common prefix (LCP) array of adjacent suffixes, capped at ``longest``, with 0 at both ends."""
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(longest))
    rows = np.arange(1, len(text))
    for offset in range(longest):
        rows = rows[
            text[suffix_array[rows] + offset] == text[suffix_array[rows - 1] + offset]
        ]
        lcp[rows] += 1
    return lcp
