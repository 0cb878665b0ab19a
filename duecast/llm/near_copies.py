"""Near-duplicate detection: generate candidates with MinHash LSH, filter with odd sketches, verify on full shingle sets.

Grouping only needs connectivity, not every edge. Each set therefore verifies only its closest sketch matches, the
components are contracted, and the search continues only in posting lists that still span several components and have
unverified pairs.

The first round runs on the LSH band buckets. It resolves the small buckets and connects most of a dense cluster of
near duplicates in linear time. Sets in unresolved buckets are reindexed by their rarest shingles, which prunes most of
the remaining pairs without false negatives (see ``prefix_lists``). Each later round multiplies the search budget for
sets still outside a posting list's largest component, until every list is resolved. No candidate pair is abandoned.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from duecast.llm import arrays, prefix_lists
from duecast.llm.components import connected_components
from duecast.llm.screening import (
    SET_KEY_COLUMNS,
    SearchBudget,
    PairFilter,
    PairSide,
    propose,
)
from duecast.llm.sketches import (
    SKETCH_WORDS,
    Resemblance,
    hamming_distance,
    compute_odd_sketches,
    compute_set_odd_sketches,
)
from duecast.llm.tables import attach, keep_documents, stored, exclude_documents
from duecast.llm.text import Texts, map_text_batches
from duecast.sources.storage import scratch_folder

# Approximate number of sets on each side of a comparison tile.
TILE_ROWS = 256
# A set falls in many buckets and is compared with different members in each, so small tiles suffice to find its cluster.
_BAND_SEARCH_BUDGET = SearchBudget(tile_rows=16, n_tiles=1, quota=2)
_FIRST_QUOTA, _GROWTH = 4, 8

_DIGEST_COLUMNS = ["n_shingles", "set_sum", "set_check"]
_SIGNATURE_SCHEMA = "doc_id long, version long, n_shingles long, set_sum long, set_check long, sketch binary, keys array<long>"
_SHINGLE_SET_SCHEMA = (
    "doc_id long, version long, sketch binary, parities binary, shingles array<long>"
)


def find_near_duplicate_groups(
    docs: DataFrame, rule: Resemblance = Resemblance(), tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Group near-duplicate documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. ``tile_rows``
    only controls task size and does not affect the result.

    Null texts and texts without words match nothing. Rows with a null id match nothing and are kept. Rows that share
    an id are treated as one document with the matches of all its texts, and each row is returned.
    Texts are never truncated, empty input returns no rows, and other columns are ignored.
    """
    versioned_docs = docs.select(
        col("doc_id").cast("long"), xxhash64("text"), col("text").cast("binary")
    ).toDF("doc_id", "version", "text")
    with scratch_folder(docs.sparkSession, "near-copies") as folder:
        signatures = stored(
            map_text_batches(
                versioned_docs,
                lambda texts, rows: _compute_signatures(texts, rows, rule),
                _SIGNATURE_SCHEMA,
            ),
            folder,
        )
        valid_signatures = signatures.where(
            isnotnull("doc_id") & (col("n_shingles") > 0)
        )
        # Deduplicate identical sets so that each is searched once, under its smallest id.
        canonical_ids = valid_signatures.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("doc_id").alias("first_id")
        )
        rows = stored(
            attach(signatures.drop("sketch", "keys"), canonical_ids, _DIGEST_COLUMNS),
            folder,
        )
        canonical_signatures = valid_signatures.join(
            rows.where(col("doc_id") == col("first_id")), SET_KEY_COLUMNS, "left_semi"
        )
        exact_match_edges = rows.select("doc_id", col("first_id").alias("other_id"))
        components = _CandidateSearch(
            versioned_docs, canonical_signatures, rule, folder
        ).components(exact_match_edges, tile_rows)
        component_id = coalesce("component_id", "doc_id")
        groups = attach(rows, components, ["doc_id"]).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            isnull("component_id").alias("kept"),
        )
        return stored(groups)


def drop_near_duplicates(
    docs: DataFrame, rule: Resemblance = Resemblance()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns."""
    return exclude_documents(
        docs, find_near_duplicate_groups(docs, rule).where(~col("kept"))
    )


def _compute_signatures(
    texts: Texts, rows: pa.RecordBatch, rule: Resemblance
) -> pa.RecordBatch:
    """Compute each text's shingle count, 128-bit shingle set digest, odd sketch and LSH band keys."""
    shingles, offsets = rule.shingle_sets(texts)
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    nonempty_offsets = arrays.lengths_to_offsets(is_nonempty)
    minhashes = rule.samples(shingles, starts)
    digests = np.zeros((2, len(texts)), np.uint64)
    digests[:, is_nonempty] = np.add.reduceat(shingles, starts), np.add.reduceat(
        arrays.mix64(shingles), starts
    )
    sketches = Texts(
        compute_odd_sketches(minhashes).ravel().view(np.uint8),
        8 * SKETCH_WORDS * nonempty_offsets,
    )
    columns = {
        "doc_id": rows["doc_id"],
        "version": rows["version"],
        "n_shingles": np.diff(offsets),
        "set_sum": digests[0].view(np.int64),
        "set_check": digests[1].view(np.int64),
        "sketch": sketches.column().cast("binary"),
        "keys": arrays.to_list_array(
            rule.band_keys(minhashes).ravel(), rule.n_bands * nonempty_offsets
        ),
    }
    return pa.record_batch(columns)


def _build_shingle_sets(
    texts: Texts, rows: pa.RecordBatch, rule: Resemblance
) -> pa.RecordBatch:
    shingles, offsets = rule.shingle_sets(texts)
    parities = pa.array(
        [bitmap.tobytes() for bitmap in compute_set_odd_sketches(shingles, offsets)],
        pa.binary(),
    )
    batch = rows.select([*SET_KEY_COLUMNS, "sketch"]).append_column(
        "parities", parities
    )
    return batch.append_column(
        "shingles", arrays.to_list_array(shingles.view(np.int64), offsets)
    )


def _screen_sketches(
    one: PairSide, other: PairSide, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = hamming_distance(one["sketch"], other["sketch"])
    close_indices = np.flatnonzero(
        (distances <= max_bits) & (one["doc_id"] != other["doc_id"])
    )
    return close_indices, distances[close_indices]


def _filter_unresolved_entries(
    entries: DataFrame, unresolved_keys: DataFrame, components: DataFrame
) -> DataFrame:
    """Keep entries of unresolved posting lists that span several components, adding ``component_id`` and ``largest_id``."""
    labeled_entries = attach(
        entries.join(unresolved_keys, "key", "left_semi"), components, ["doc_id"]
    )
    labeled_entries = labeled_entries.withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    component_sizes = labeled_entries.groupBy("key", "component_id").agg(
        count("*").alias("n")
    )
    largest_id = F.max(struct("n", "component_id"))["component_id"]
    largest_by_key = (
        component_sizes.groupBy("key")
        .agg(when(count("*") > 1, largest_id).alias("largest_id"))
        .dropna()
    )
    return attach(labeled_entries, largest_by_key, ["key"]).where(
        isnotnull("largest_id")
    )


class _CandidateSearch:
    """Iterative similarity search over the members of shared LSH ``buckets`` and their shingle ``sets``."""

    def __init__(
        self, texts: DataFrame, signatures: DataFrame, rule: Resemblance, folder: str
    ) -> None:
        self.rule = rule
        self.folder = folder
        self.max_bits = rule.max_differing_bits()
        distinct_signatures = stored(
            signatures.select(*SET_KEY_COLUMNS, "sketch", "keys").distinct(), folder
        )
        band_entries = distinct_signatures.select(
            *SET_KEY_COLUMNS, explode("keys").alias("key")
        )
        bucket_sizes = (
            band_entries.groupBy("key")
            .agg(count("*").alias("n_members"))
            .where(col("n_members") > 1)
        )
        self.buckets = stored(
            attach(band_entries, bucket_sizes, ["key"]).dropna(), folder
        )

        candidates = stored(
            distinct_signatures.drop("keys").join(
                self.buckets.select(*SET_KEY_COLUMNS).distinct(), SET_KEY_COLUMNS
            ),
            folder,
        )
        candidate_texts = (
            keep_documents(texts, candidates)
            .dropDuplicates(SET_KEY_COLUMNS)
            .join(candidates.hint("merge"), SET_KEY_COLUMNS)
        )
        self.sets = stored(
            map_text_batches(
                candidate_texts,
                partial(_build_shingle_sets, rule=rule),
                _SHINGLE_SET_SCHEMA,
            ),
            folder,
        )

    def components(self, known_edges: DataFrame, tile_rows: int) -> DataFrame:
        """Return the connected components of ``known_edges`` combined with all matches among the sets."""
        edges, unresolved_keys = self._round(
            self._band_seats(), partial(_screen_sketches, max_bits=self.max_bits)
        )
        components = connected_components(edges.union(known_edges), self.folder)
        unresolved_sets = (
            _filter_unresolved_entries(self.buckets, unresolved_keys, components)
            .select(*SET_KEY_COLUMNS)
            .distinct()
        )
        entries = prefix_lists.build_prefix_entries(
            self.sets.join(unresolved_sets, SET_KEY_COLUMNS, "left_semi"), self.rule
        )
        entries = stored(entries, self.folder)

        pair_filter = partial(
            prefix_lists.screen, rule=self.rule, max_bits=self.max_bits
        )
        unresolved_keys = entries.select("key").distinct()
        budget = SearchBudget(tile_rows, 1, _FIRST_QUOTA)
        while not unresolved_keys.isEmpty():
            entries = stored(
                _filter_unresolved_entries(entries, unresolved_keys, components),
                self.folder,
            )
            edges, unresolved_keys = self._round(
                self._prefix_seats(entries), pair_filter, budget
            )
            if not edges.isEmpty():
                components = connected_components(edges.union(components), self.folder)
            budget = SearchBudget(
                tile_rows, _GROWTH * budget.n_tiles, _GROWTH * budget.quota
            )
        return components

    def _band_seats(self) -> DataFrame:
        """Build one candidate group per bucket, in which every set is both a probe and a member."""
        return self.buckets.join(self.sets.hint("merge"), SET_KEY_COLUMNS).select(
            "key",
            lit(0).alias("meeting"),
            col("n_members").alias("n_probes"),
            "n_members",
            explode(lit([True, False])).alias("is_probe"),
            struct(*SET_KEY_COLUMNS, "sketch").alias("set"),
        )

    def _prefix_seats(self, entries: DataFrame) -> DataFrame:
        assignments = prefix_lists.assign_candidate_groups(entries, self.folder).join(
            self.sets.hint("merge"), SET_KEY_COLUMNS
        )
        return assignments.withColumn(
            "set", struct(*prefix_lists.ENTRY_FIELDS, "sketch", "parities")
        )

    def _round(
        self,
        seats: DataFrame,
        pair_filter: PairFilter,
        budget: SearchBudget = _BAND_SEARCH_BUDGET,
    ) -> tuple[DataFrame, DataFrame]:
        """Verify each probe's closest candidates, returning the edges and the keys of lists with unverified pairs."""
        distance_window = Window.partitionBy(*SET_KEY_COLUMNS).orderBy(
            "distance", "other_id", "other_version"
        )
        is_within_quota = dense_rank().over(distance_window) <= budget.quota
        proposals = stored(
            propose(seats, pair_filter, budget).withColumn("is_tried", is_within_quota),
            self.folder,
        )
        deferred_keys = proposals.where("NOT is_tried").select("key")
        unresolved_keys = deferred_keys.union(
            seats.where(budget.misses_members()).select("key")
        ).distinct()
        return stored(
            self._confirmed(proposals.where("is_tried")), self.folder
        ), stored(unresolved_keys, self.folder)

    def _confirmed(self, proposals: DataFrame) -> DataFrame:
        """Return the candidate pairs whose full sets match. Pairs are deduplicated before their sets are joined."""
        set_key = struct(*SET_KEY_COLUMNS)
        other_key = struct(
            col("other_id").alias("doc_id"), col("other_version").alias("version")
        )
        pairs = proposals.select(
            least(set_key, other_key).alias("low"),
            greatest(set_key, other_key).alias("high"),
        ).distinct()
        for side in ("low", "high"):
            sets = self.sets.select(
                set_key.alias(side), col("shingles").alias(f"{side}_set")
            )
            pairs = pairs.join(sets.hint("merge"), side)
        total_size = (size("low_set") + size("high_set")).cast("long")
        matches = pairs.where(
            self.rule.allows(
                total_size - 2 * size(array_intersect("low_set", "high_set")),
                total_size,
            )
        )
        return matches.select("low.doc_id", col("high.doc_id").alias("other_id"))
