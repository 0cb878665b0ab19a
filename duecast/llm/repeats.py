"""Find windows repeated across documents by co-locating them in partitions (*cells*) small enough to index.

Shuffling every window would multiply the corpus size by the window length. Instead, each window is routed by its
*anchor*, the n-gram within it that has the minimum hash (winnowing: Schleimer, Wilkerson and Aiken, 2003).
Adjacent windows usually share an anchor, and identical windows always do.

1. Each shard of documents emits its distinct anchors, and each anchor is assigned an *owner*: the first document that
   contains it.
2. Passages whose anchors occur in multiple documents are shuffled to the owner's cell, as a *source* if they come from
   the owner and as a *probe* otherwise. A cell with too many probes is split, and its sources are replicated.
3. The operator's index finds the probe windows that occur in an earlier document in the cell.
4. The remaining probe windows do not occur in the owner, but may match each other. They go through the same steps with
   the whole window as the anchor until none remain, which normally takes one more pass.

Hashes only determine where a window is looked up, so a collision costs time but never changes the result. Each shard
emits an anchor once regardless of its frequency, and no step collects all the documents that share a passage.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from duecast.llm import arrays
from duecast.llm.ownership import ANCHOR_LIST_SCHEMA, Exchange, unpack_anchor_lists
from duecast.llm.tables import (
    attach,
    sparse_join,
    choose_group_count,
    select_valid_texts,
    group_by_partition_id,
    hash_bucket,
    stored,
    compute_sum,
)
from duecast.llm.text import Texts
from duecast.operators.frames import union_by_name
from duecast.sources.storage import scratch_folder

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# A segment covers the tokens of a text in ``[start, end)``. ``version`` distinguishes texts that share an id.
_SEGMENT_SCHEMA = "doc_id long, version long, start long, end long, text binary"
_CACHED_UNITS = 2**15


class TokenizedTexts(ABC):
    """A batch of texts split into tokens, the units that form windows. ``bounds`` holds the offsets of the texts."""

    bounds: np.ndarray

    @abstractmethod
    def hashes(self, start: int, end: int) -> np.ndarray:
        """Return a 64-bit hash of each token in a range."""

    @abstractmethod
    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each token range."""


@dataclass(frozen=True)
class WindowSearch(ABC):
    """Base class for strategies that find repeated windows. Only ``window`` affects the result.

    Attributes:
        window: Window length in tokens.
        anchor: Anchor length in tokens. Shorter anchors produce fewer anchors, but more chance matches.
        passage_windows: Maximum number of windows per passage. Longer passages are split.
        shard_bytes: Target size of a shard, the text scanned for anchors at once.
        cell_bytes: Target size of a cell, the text indexed at once.
        fan_out: Maximum number of anchor lists a shard emits. With more shards than this, the lists are relayed.
    """

    window: int
    anchor: int
    passage_windows: int
    shard_bytes: int
    cell_bytes: int
    fan_out: int = 4096

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "An anchor must have at least one unit and fit into a window"
            )
        if self.fan_out < 2:
            raise ValueError("Anchors cannot be routed with a fan-out below 2")

    @abstractmethod
    def units(self, texts: Texts) -> TokenizedTexts:
        """Tokenize the texts."""

    @abstractmethod
    def seen_earlier(
        self, passages: TokenizedTexts, doc_ids: np.ndarray, n_sources: int
    ) -> np.ndarray:
        """Return a mask of the tokens that start a window also found in an earlier document.

        The first ``n_sources`` passages are sources.
        """


def with_repeated_spans(docs: DataFrame, search: WindowSearch) -> DataFrame:
    """Add ``spans``: the sorted, maximal token ranges covered by windows that occur in a document with a smaller id."""
    segments_df = select_valid_texts(docs).select(
        "doc_id",
        xxhash64("text").alias("version"),
        lit(0).cast("long").alias("start"),
        col("text").cast("binary").alias("text"),
    )
    with scratch_folder(docs.sparkSession, "repeats") as scratch_dir:
        repeat_dfs = [docs.sparkSession.createDataFrame([], _SEGMENT_SCHEMA).limit(0)]
        for pass_idx in count():
            if not (n_bytes := compute_sum(segments_df, length("text"))):
                break
            passages_df = stored(
                _AnchorRouter.plan(segments_df, n_bytes, search, pass_idx).passages(
                    segments_df
                ),
                scratch_dir,
            )
            if not (n_bytes := compute_sum(passages_df, "n_bytes")):
                break
            results_df = stored(
                _find_repeats_in_cells(passages_df, n_bytes, search), scratch_dir
            )
            repeat_dfs.append(results_df.where(isnull("text")))
            segments_df = results_df.where(isnotnull("text")).drop("end")
        sorted_ranges = sort_array(collect_set(struct("start", "end"))).alias("covers")
        ranges_df = (
            union_by_name(repeat_dfs).groupBy("doc_id", "version").agg(sorted_ranges)
        )
        spans_df = stored(
            ranges_df.select("doc_id", "version", _merged(col("covers")).alias("spans"))
        )
    joined_df = sparse_join(
        docs, spans_df, {"doc_id": col("doc_id"), "version": xxhash64("text")}
    )
    return joined_df.withColumn("spans", coalesce("spans", array().cast(SPANS_TYPE)))


def split_around_spans(tokens: Sequence, spans: list[dict[str, int]]) -> list[Sequence]:
    """Return the slices of ``tokens`` before, between and after ``spans``."""
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(tokens)]
    return [tokens[start:end] for start, end in zip(starts, ends)]


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    The spans cover disjoint runs of windows, so being sorted by start means they are also sorted by end.
    """
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > get(spans, i - 1)["end"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: coalesce(get(spans, i + 1)["start"] > span["end"], lit(True)),
    )
    return arrays_zip(first_spans["start"], last_spans["end"]).cast(SPANS_TYPE)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    Each run has a key that packs the anchor's bucket and code, a segment row index, and a range of window starts.
    """

    keys: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class _AnchorRouter:
    """Resolves anchor owners and extracts the passages to shuffle (steps 1 and 2 of a pass)."""

    search: WindowSearch
    anchor: int
    n_shards: int
    exchange: Exchange
    seed: int

    @classmethod
    def plan(
        cls, segments_df: DataFrame, n_bytes: int, search: WindowSearch, pass_idx: int
    ) -> _AnchorRouter:
        # Later passes produce one anchor per window, so they use smaller shards.
        anchor_length, size_factor = (
            (search.window, 4) if pass_idx else (search.anchor, 1)
        )
        n_shards = choose_group_count(
            segments_df.sparkSession, size_factor * n_bytes, search.shard_bytes
        )
        return cls(
            search,
            anchor_length,
            n_shards,
            Exchange.among(n_shards, search.fan_out),
            pass_idx,
        )

    def passages(self, segments_df: DataFrame) -> DataFrame:
        sharded_df = segments_df.withColumn(
            "shard", hash_bucket(self.n_shards, "doc_id", "version", "start")
        )
        shards = group_by_partition_id(sharded_df, "shard", self.n_shards)
        shared_anchors_df = self.exchange.answers(
            shards.applyInArrow(
                lambda shard: self._list_anchors(shard), ANCHOR_LIST_SCHEMA
            )
        )
        return shards.cogroup(
            group_by_partition_id(shared_anchors_df, "sender", self.n_shards)
        ).applyInArrow(
            lambda shard, shared_anchors: self._cut_passages(shard, shared_anchors),
            f"{_SEGMENT_SCHEMA}, owner long, is_source boolean, n_bytes long",
        )

    def _anchored(self, tokens: TokenizedTexts) -> _AnchorRuns:
        window = self.search.window
        n_starts = max(tokens.bounds[-1] - self.search.window + 1, 0)
        is_segment_start = np.zeros(tokens.bounds[-1] + 1, bool)
        is_segment_start[tokens.bounds] = True
        starts = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for chunk_start in range(0, n_starts, _CACHED_UNITS):
            chunk_end = min(chunk_start + _CACHED_UNITS, n_starts)
            ngram_hashes = arrays.ngram_hashes(
                tokens.hashes(chunk_start, chunk_end + window - 1), self.anchor
            )
            min_hashes = arrays.sliding_minima(ngram_hashes, window - self.anchor + 1)
            run_starts = np.flatnonzero(
                arrays.changes(min_hashes) | is_segment_start[chunk_start:chunk_end]
            )
            starts.append(chunk_start + run_starts)
            hashes.append(min_hashes[run_starts])
        starts = np.concatenate(starts)
        hashes = arrays.mix64(np.concatenate(hashes) + np.uint64(self.seed))
        keys = self.exchange.keys(hashes)
        rows = arrays.offsets_to_segment_ids(np.searchsorted(starts, tokens.bounds))
        ends = np.minimum(
            np.append(starts, n_starts)[1:], tokens.bounds[rows + 1] - window + 1
        )
        is_nonempty = starts < ends
        return _AnchorRuns(
            keys[is_nonempty], rows[is_nonempty], starts[is_nonempty], ends[is_nonempty]
        )

    def _list_anchors(self, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        runs = self._anchored(self.search.units(Texts.of(shard["text"])))
        return self.exchange.lists(
            shard["shard"][0].as_py(), runs.keys, shard["doc_id"].to_numpy()[runs.rows]
        )

    def _cut_passages(self, shard: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Extract a shard's passages whose anchors occur in multiple documents, splitting where the owner changes."""
        shard = shard.sort_by("doc_id")
        tokens = self.search.units(Texts.of(shard["text"]))
        runs = self._anchored(tokens)
        doc_ids = shard["doc_id"].to_numpy()
        owners, is_shared = _resolve_anchor_owners(
            runs.keys, doc_ids[runs.rows], shared_anchors
        )
        owners, (_, rows, starts, ends) = owners[is_shared], (
            values[is_shared] for values in runs
        )

        is_start = arrays.changes(rows, owners)
        is_start[1:] |= starts[1:] != ends[:-1]
        rows, owners, starts, ends = (
            rows[is_start],
            owners[is_start],
            starts[is_start],
            ends[np.roll(is_start, -1)],
        )

        step = self.search.passage_windows
        n_chunks = -((starts - ends) // step)
        rows, owners, starts, ends = (
            np.repeat(values, n_chunks) for values in (rows, owners, starts, ends)
        )
        starts = starts + step * arrays.concat_ranges(np.zeros_like(n_chunks), n_chunks)
        ends = np.minimum(starts + step, ends) + self.search.window - 1
        text = tokens.excerpts(starts, ends)
        routing_columns = {
            "owner": owners,
            "is_source": owners == doc_ids[rows],
            "n_bytes": np.diff(Texts.of(text).bounds),
        }
        return pa.table(
            _to_document_offsets(shard, tokens, starts, ends)
            | {"text": text}
            | routing_columns
        )


def _resolve_anchor_owners(
    keys: np.ndarray, doc_ids: np.ndarray, shared_anchors: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the owner of each anchor in a shard, and whether the anchor occurs in multiple documents.

    ``doc_ids`` must be sorted in ascending order.
    """
    unique_keys, first_indices, inverse = np.unique(
        keys, return_index=True, return_inverse=True
    )
    owners = doc_ids[first_indices]
    is_shared = np.zeros(len(unique_keys), bool)
    is_shared[inverse[doc_ids != owners[inverse]]] = True
    shared_keys, shared_owners, _ = unpack_anchor_lists(shared_anchors)
    shared_indices = np.searchsorted(unique_keys, shared_keys)
    owners[shared_indices], is_shared[shared_indices] = shared_owners, True
    return owners[inverse], is_shared[inverse]


def _find_repeats_in_cells(
    passages_df: DataFrame, n_bytes: int, search: WindowSearch
) -> DataFrame:
    """Search each cell (step 3), returning repeated segments with null text and unresolved segments with their text."""
    n_cells = choose_group_count(passages_df.sparkSession, n_bytes, search.cell_bytes)
    bucketed_df = passages_df.withColumn("cell", hash_bucket(n_cells, "owner"))
    probes_by_cell = bucketed_df.where(~col("is_source")).groupBy("cell")
    part_counts_df = probes_by_cell.agg(
        ceil(F.sum("n_bytes") / search.cell_bytes).cast("int").alias("n_parts")
    )
    n_parts = coalesce("n_parts", lit(1))
    probe_part = array(hash_bucket(n_parts, "doc_id", "version", "start"))
    parts = when(col("is_source"), sequence(lit(0), n_parts - 1)).otherwise(probe_part)
    salted_df = attach(bucketed_df, part_counts_df, ["cell"], n_cells).select(
        "cell",
        explode(parts).alias("part"),
        "is_source",
        "doc_id",
        "version",
        "start",
        "text",
    )
    return salted_df.groupBy("cell", "part").applyInArrow(
        lambda cell: _find_cell_repeats(cell, search), _SEGMENT_SCHEMA
    )


def _find_cell_repeats(cell: pa.Table, search: WindowSearch) -> pa.Table:
    cell = cell.sort_by([("is_source", "descending")])
    tokens = search.units(Texts.of(cell["text"]))
    n_sources = int(cell["is_source"].to_numpy().sum())
    is_probe = arrays.window_start_mask(tokens.bounds, search.window)
    is_probe[: tokens.bounds[n_sources]] = False
    is_repeat = search.seen_earlier(tokens, cell["doc_id"].to_numpy(), n_sources)

    def build_segments(mask: np.ndarray, with_text: bool) -> pa.Table:
        starts, ends = arrays.find_runs(mask, tokens.bounds)
        ends += search.window - 1
        text = (
            tokens.excerpts(starts, ends)
            if with_text
            else pa.nulls(len(starts), pa.binary())
        )
        return pa.table(
            _to_document_offsets(cell, tokens, starts, ends) | {"text": text}
        )

    return pa.concat_tables(
        [
            build_segments(is_probe & is_repeat, False),
            build_segments(is_probe & ~is_repeat, True),
        ]
    )


def _to_document_offsets(
    segments: pa.Table, tokens: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    """Convert token ranges in a batch of segments to offsets within their documents."""
    rows = np.searchsorted(tokens.bounds, starts, "right") - 1
    shift = segments["start"].to_numpy()[rows] - tokens.bounds[rows]
    doc_ids = segments["doc_id"].to_numpy()[rows]
    versions = segments["version"].to_numpy()[rows]
    return {
        "doc_id": doc_ids,
        "version": versions,
        "start": starts + shift,
        "end": ends + shift,
    }
