"""Deduplication of byte strings using suffix arrays built by bucket-pointer refinement.

The algorithm follows Schürmann and Stoye (2007). ``repeats`` co-locates all potentially equal occurrences in one
cell, so each suffix array stays small while matches are found across the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length, lit

from duecast.llm import arrays
from duecast.llm.repeats import (
    TokenizedTexts,
    WindowSearch,
    total_span_length,
    split_around_spans,
    with_repeated_spans,
)
from duecast.llm.text import Texts

_BYTE_HASHES = arrays.mix64(np.arange(256))
_BATCH_SUFFIXES = 2**14


class _ByteSequence(TokenizedTexts):
    def __init__(self, texts: Texts) -> None:
        self.texts, self.bounds = texts, texts.bounds

    def hashes(self, start: int, end: int) -> np.ndarray:
        return _BYTE_HASHES.take(self.texts.data[start:end])

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return self.texts.excerpts(starts, ends)


@dataclass(frozen=True)
class SuffixArraySearch(WindowSearch):
    """Finds repeated strings of ``window`` bytes as runs of adjacent entries in a suffix array."""

    window: int = 50
    anchor: int = 30
    passage_windows: int = 4096
    shard_bytes: int = 2**23
    cell_bytes: int = 2**20

    def units(self, texts: Texts) -> _ByteSequence:
        return _ByteSequence(texts)

    def seen_earlier(
        self, passages: _ByteSequence, doc_ids: np.ndarray, n_sources: int
    ) -> np.ndarray:
        suffixes = sort_suffixes(passages.texts.data, self.window)
        suffixes = suffixes[
            arrays.window_start_mask(passages.bounds, self.window)[suffixes]
        ]
        packed_bytes = passages.texts.eights()
        is_run_start = np.zeros(len(suffixes), bool)
        for offset in range(0, self.window, 8):
            excess_bits = np.uint64(8 * max(offset + 8 - self.window, 0))
            is_run_start |= arrays.changes(
                packed_bytes[offset:][suffixes] << excess_bits
            )
        suffix_doc_ids = np.repeat(doc_ids, np.diff(passages.bounds))[suffixes]
        run_starts = np.flatnonzero(is_run_start)
        min_doc_ids = np.repeat(
            np.minimum.reduceat(suffix_doc_ids, run_starts),
            np.diff(run_starts, append=len(suffixes)),
        )
        is_duplicate = np.zeros(passages.bounds[-1], bool)
        is_duplicate[suffixes] = min_doc_ids < suffix_doc_ids
        return is_duplicate


def remove_repeated_bytes(
    docs: DataFrame, search: SuffixArraySearch = SuffixArraySearch()
) -> DataFrame:
    """Remove every substring of ``search.window`` bytes that also occurs in a document with a smaller id.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed byte ranges) and ``kept_bytes``, which is binary
    because a span boundary can fall inside a multi-byte character. Substrings are matched against the original input
    and never cross document boundaries.

    A null text is treated as empty. A row with a null id is excluded from matching. Rows that share an id are all
    returned, and are not deduplicated against each other.
    Texts are never truncated, empty input gives empty output, and other columns are preserved unless an output
    column has the same name.
    """

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept_bytes = (
            b"".join(split_around_spans(text.as_py(), text_spans))
            for text, text_spans in zip(texts, spans.to_pylist())
        )
        return pa.array(kept_bytes, pa.binary(), size=len(texts))

    text_bytes = coalesce("text", lit("")).cast("binary")
    output_cols = {
        "n_bytes": length(text_bytes).cast("long"),
        "n_removed": total_span_length(col("spans")),
        "kept_bytes": arrow_udf(remove_spans, "binary")(text_bytes, "spans"),
    }
    return with_repeated_spans(docs, search).withColumns(output_cols)


def sort_suffixes(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the suffix array. With ``depth``, suffixes that share a prefix of that length are in arbitrary order.

    Suffixes are first bucketed by their leading q-gram. A bucket whose suffixes share a prefix of length ``n`` is then
    sorted by the bucket pointers of the suffixes at offset ``n``, and so are its sub-buckets in turn. Pointers are
    updated in place, so each batch of buckets benefits from all earlier refinement.
    """
    n, depth = len(symbols), depth or len(symbols)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    q = 64 // symbol_bits
    padded = np.concatenate(
        (symbols.astype(np.uint64) + np.uint64(1), np.zeros(q, np.uint64))
    )
    grams = np.zeros(n, np.uint64)
    for offset in range(q):
        grams <<= np.uint64(symbol_bits)
        grams |= padded[offset : offset + n]
    order = np.argsort(grams)

    # Per suffix: the 1-based start position of its bucket, and that bucket's known common prefix length.
    pointers = np.zeros(n + 1, np.int32)
    prefix_lengths = np.full(n + 1, q, np.int32)

    def split_buckets(
        positions: np.ndarray, suffixes: np.ndarray, sorted_keys: np.ndarray
    ) -> np.ndarray:
        """Create a bucket for each run of equal keys, and return the positions that need further refinement."""
        is_bucket_start = arrays.changes(sorted_keys)
        pointers[suffixes] = np.maximum.accumulate((positions + 1) * is_bucket_start)
        return positions[
            ~(is_bucket_start & np.roll(is_bucket_start, -1))
            & (prefix_lengths[suffixes] < depth)
        ]

    def refine_buckets(positions: np.ndarray) -> np.ndarray:
        suffixes = order[positions]
        offset_suffixes = suffixes + prefix_lengths[suffixes]
        keys = pointers[suffixes].astype(np.int64) << 32 | pointers[offset_suffixes]
        prefix_lengths[suffixes] += prefix_lengths[offset_suffixes]
        key_order = np.argsort(keys, kind="stable")
        order[positions] = suffixes = suffixes[key_order]
        return split_buckets(positions, suffixes, keys[key_order])

    unsorted = split_buckets(np.arange(n), order, grams[order])
    while len(unsorted):
        bucket_offsets = np.append(
            np.flatnonzero(arrays.changes(pointers[order[unsorted]])), len(unsorted)
        )
        batches = arrays.iter_batch_ranges(bucket_offsets, _BATCH_SUFFIXES)
        unsorted = np.concatenate(
            [
                refine_buckets(unsorted[bucket_offsets[start] : bucket_offsets[end]])
                for start, end in batches
            ]
        )
    return order
