"""Deduplication of word sequences by streaming documents against one FM-index per cell.

``repeats`` partitions first occurrences into cells and routes each later passage only to the cell that can contain a
match. The passage is matched there by backward search, and a matching statistic that reaches the window length marks
a duplicate.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from duecast.llm import arrays
from duecast.llm.fm_index import END_SYMBOL, FMIndex
from duecast.llm.repeats import (
    TokenizedTexts,
    WindowSearch,
    total_span_length,
    split_around_spans,
    with_repeated_spans,
)
from duecast.llm.text import Texts

_SEPARATOR = END_SYMBOL + 1


class _WordSequence(TokenizedTexts):
    def __init__(self, texts: Texts) -> None:
        self.words = texts.words()
        self.bounds = self.words.bounds
        self.all_hashes = None

    def hashes(self, start: int, end: int) -> np.ndarray:
        if self.all_hashes is None:
            self.all_hashes = np.concatenate(
                [chunk.words().hashes() for _, chunk in self.words.texts.chunks()]
            )
        return self.all_hashes[start:end]

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return self.words.texts.excerpts(
            self.words.starts[starts], self.words.ends[ends - 1]
        )


@dataclass(frozen=True)
class FMIndexSearch(WindowSearch):
    """Finds repeated sequences of ``window`` words using FM-index matching statistics."""

    window: int = 50
    anchor: int = 25
    passage_windows: int = 256
    shard_bytes: int = 2**23
    cell_bytes: int = 2**22

    def units(self, texts: Texts) -> _WordSequence:
        return _WordSequence(texts)

    def seen_earlier(
        self, passages: _WordSequence, doc_ids: np.ndarray, n_sources: int
    ) -> np.ndarray:
        symbols = passages.words.encoded()[0] + _SEPARATOR + 1
        doc_ranks = np.unique(doc_ids, return_inverse=True)[1][
            arrays.offsets_to_segment_ids(passages.bounds)
        ]
        source_ends = passages.bounds[1 : n_sources + 1]
        query_start = passages.bounds[n_sources]
        index = FMIndex(
            np.insert(symbols[:query_start], source_ends, _SEPARATOR),
            np.insert(doc_ranks[:query_start], source_ends, 0),
            self.window,
        )
        match_lengths, first_ranks = index.matching_statistics(
            symbols, passages.bounds[n_sources:]
        )
        return (match_lengths == self.window) & (first_ranks < doc_ranks)


def remove_repeated_words(
    docs: DataFrame, search: FMIndexSearch = FMIndexSearch()
) -> DataFrame:
    """Remove every sequence of ``search.window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Adds ``n_words``, ``n_removed``, ``spans`` (the
    maximal removed word ranges) and ``kept_text`` (the remaining words, joined by single spaces). Windows are
    matched against the original input and never cross document boundaries.

    A null text has no words. A row with a null id is excluded from matching. Rows that share an id are all
    returned, and are not deduplicated against each other.
    Texts are never truncated, empty input gives empty output, and other columns are preserved unless an output
    column has the same name.
    """

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        n_words, kept_texts = [], []
        for text, text_spans in zip(texts, spans.to_pylist()):
            words = (text.as_py() or b"").split()
            n_words.append(len(words))
            kept_texts.append(
                b" ".join(chain.from_iterable(split_around_spans(words, text_spans)))
            )
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(kept_texts, pa.binary())],
            ["n", "kept"],
        )

    deduplicated = arrow_udf(remove_spans, "struct<n: bigint, kept: binary>")(
        col("text").cast("binary"), "spans"
    )
    output_cols = {
        "n_words": deduplicated["n"],
        "n_removed": total_span_length(col("spans")),
        "kept_text": deduplicated["kept"].cast("string"),
    }
    return with_repeated_spans(docs, search).withColumns(output_cols)
