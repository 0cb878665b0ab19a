"""Variable-length grams (VGRAM) for finding words within edit distance 1 (Li, Wang and Yang, 2007).

The dictionary is a frequency-pruned trie of grams: a gram is extended only until its posting list is short enough.
A word is decomposed into the longest gram at each position. An edit can only affect grams that overlap it or that the
dictionary could extend across it. For each edit position, this determines which of a word's grams a neighbour must
share and the maximum number it can be missing.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    desc,
    explode,
    left,
    lit,
    regexp_extract_all,
)

ENTRY_TYPE = "struct<grams: array<string>, n_affected: int, probed: array<string>, posted: array<string>>"

# Pad words so that their first and last characters appear in as many grams as interior characters.
_BEFORE, _AFTER = "\x02", "\x03"
# In longer words, adjacent edit positions are grouped into zones to bound the number of posting lists per word.
_MAX_ZONES = 32


class GramIndexConfig(NamedTuple):
    """Tuning parameters for the index. They do not affect which words are found.

    Attributes:
        shortest, longest: Minimum and maximum gram length.
        max_list: Posting list size above which a gram is extended. If the list is still too long, it is split.
        max_grams: Number of most frequent grams kept in the dictionary, which is sent to every task.
    """

    shortest: int = 2
    longest: int = 5
    max_list: int = 64
    max_grams: int = 100_000


class GramIndexEntry(NamedTuple):
    """The index entry for one word.

    Attributes:
        grams: The word's distinct grams.
        n_affected: Maximum number of grams that a single edit can change.
        probed: Keys of the posting lists containing all neighbours of equal or shorter length, and the word itself.
        posted: Keys of the posting lists that longer neighbours probe to find the word.
    """

    grams: list[str]
    n_affected: int
    probed: list[str]
    posted: list[str]


class GramDictionary:
    """Grams with estimated posting list sizes: the number of words containing a gram but none of its extensions."""

    def __init__(self, frequencies: Mapping[str, int], plan: GramIndexConfig) -> None:
        self.plan = plan
        self.rarest = min(frequencies.values(), default=0)
        self.beginnings = {
            gram[:end]
            for gram in frequencies
            for end in range(plan.shortest, len(gram))
        }
        self.endings = {
            gram[start:]
            for gram in (*frequencies, *self.beginnings)
            for start in range(1, len(gram))
        }
        self.list_sizes = dict.fromkeys(self.beginnings, 0) | dict(frequencies)
        for gram, n_words in frequencies.items():
            if len(gram) > plan.shortest:
                self.list_sizes[gram[:-1]] -= n_words

    @classmethod
    def fit(cls, words: DataFrame, plan: GramIndexConfig) -> GramDictionary:
        """Count grams across all words, pruning each gram's rarest extensions while its posting list stays short."""
        if not 1 <= plan.shortest <= plan.longest:
            raise ValueError("Grams need a range of positive lengths")
        padded = concat(
            lit(_BEFORE * (plan.longest - 1)), "word", lit(_AFTER * (plan.longest - 1))
        )
        lengths = range(plan.shortest, plan.longest + 1)
        grams = concat(
            *(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))")) for n in lengths)
        )
        counts = (
            words.select(explode(array_distinct(grams)).alias("gram"))
            .groupBy("gram")
            .count()
        )
        prefix_window = Window.partitionBy(left("gram", F.length("gram") - 1)).orderBy(
            "count", "gram"
        )
        should_keep = (F.length("gram") == plan.shortest) | (
            F.sum("count").over(prefix_window) > plan.max_list
        )
        retained_grams = (
            counts.withColumn("stays", should_keep).where("stays").drop("stays")
        )
        return cls(
            dict(retained_grams.orderBy(desc("count"), "gram").take(plan.max_grams)),
            plan,
        )

    def decompose(self, padded: str) -> list[tuple[int, int]]:
        """Return the span of the longest gram at each position, skipping grams contained in an earlier one."""
        spans = [(0, 0)]
        for start in range(len(padded) - self.plan.shortest + 1):
            end = start + self.plan.shortest
            while end < len(padded) and padded[start : end + 1] in self.list_sizes:
                end += 1
            if end > spans[-1][1]:
                spans.append((start, end))
        return spans[1:]

    def entry(self, word: str) -> GramIndexEntry:
        """Build a word's index entry, choosing the shortest posting list among unaffected grams for each edit position.

        Lists are keyed by gram, position and the longer word's length, so a neighbour selects the same list. If that
        list is still too long, as happens with common stems and suffixes, it is split by the rest of the word.
        """
        pad_len = self.plan.longest - 1
        padded = _BEFORE * pad_len + word + _AFTER * pad_len
        spans = self.decompose(padded)
        grams = [padded[start:end] for start, end in spans]
        ends = [end for _, end in spans]
        lookahead_ends = [
            end + (gram in self.beginnings) for gram, end in zip(grams, ends)
        ]
        candidates = [
            (self.list_sizes.get(gram, self.rarest), start, gram)
            for gram, (start, _) in zip(grams, spans)
        ]
        sentinel = (math.inf, 0, "")
        prefix_min = list(accumulate(candidates, min, initial=sentinel))
        suffix_min = list(accumulate(reversed(candidates), min, initial=sentinel))[::-1]

        posting_keys, n_affected = (set(), set()), 0
        for n_inserted in (0, 1):
            length = len(word) + n_inserted
            n_zones = min(length, _MAX_ZONES)
            for zone in range(n_zones):
                low = pad_len + zone * length // n_zones
                high = pad_len + (zone + 1) * length // n_zones - n_inserted
                affected_start = bisect_right(lookahead_ends, low)
                affected_end = bisect_right(ends, self._reach(padded, high))
                n_affected = max(n_affected, affected_end - affected_start)
                size, start, gram = suffix_min[affected_end]
                size, start, gram = min(
                    prefix_min[affected_start], (size, start + n_inserted, gram)
                )
                split_key = (
                    f"{zone}:{padded[:low]}{padded[high:]}"
                    if size > self.plan.max_list
                    else ""
                )
                posting_keys[n_inserted].add(f"{length}:{start}:{gram}:{split_key}")
        return GramIndexEntry(
            sorted(set(grams)), n_affected, *map(sorted, posting_keys)
        )

    def _reach(self, padded: str, pos: int) -> int:
        """Return the maximum end offset of a gram that starts before ``pos``."""
        for length in range(self.plan.longest - 1, self.plan.shortest - 1, -1):
            if padded[pos : pos + length] in self.endings:
                return pos + length
        return pos + self.plan.shortest - 1
